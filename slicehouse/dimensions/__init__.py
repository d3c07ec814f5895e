"""The `dds` layer: SCD Type 2 dimensions with durable keys, and current-state tables."""
