"""Queries on demand drivers: promotions, weather, prices and assortment."""
