"""Retail demand forecasting on Spark: panels, features, models, ensembles and error analysis."""

__version__ = "0.1.0"
