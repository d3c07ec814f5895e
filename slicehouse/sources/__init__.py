"""Data sources and sinks: Parquet folders, databases and warehouse tables."""
