"""Regression models. Each is fitted on a DataFrame with `units_sold` and adds a `prediction` column."""
