"""Data quality checks for source tables before loading and staging tables after loading."""
