"""The staging layer: five incremental feeds that load changed source rows into daily partitions."""
