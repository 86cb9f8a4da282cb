"""Structured Streaming ingestion of order lines into the sales fact."""
