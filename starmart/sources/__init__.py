"""Reading the operational sources and storing the warehouse tables."""
