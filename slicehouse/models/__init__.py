"""Model training and model selection on the sales data."""
