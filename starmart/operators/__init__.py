"""Reusable DataFrame operators of a dimensional load.

Each takes DataFrames and column names and returns DataFrames, so it fits
any star schema: change scans, latest-row reduction, surrogate keys, type 1
and type 2 merges, fact upserts and integrity checks.
"""
