"""Wide-to-long reshaping of the inputs and data quality checks."""
