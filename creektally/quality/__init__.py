"""Data quality checks for records that the report would silently drop, miss or double-count."""
