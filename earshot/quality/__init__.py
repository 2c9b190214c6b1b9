"""Data quality reports for tables whose constraints have not been enforced yet."""
