"""Models trained on warehouse data: predictions, segments, recommendations and forecasts."""
