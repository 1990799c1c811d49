"""Forecast evaluation against actual sales, model ranking and ensembling."""
