"""Model training on historical data and forecast generation."""
