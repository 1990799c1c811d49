"""Key columns that identify rows throughout the library."""

SERIES = ["store_id", "product_id"]
SERIES_DAY = [*SERIES, "date"]
STORE_DAY = ["store_id", "date"]
