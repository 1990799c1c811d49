"""Features per series and day, as individual feature groups and as a combined table."""
