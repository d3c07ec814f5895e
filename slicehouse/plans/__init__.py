"""Multi-job pipelines for a scheduler to call: the daily run and the backfill."""
