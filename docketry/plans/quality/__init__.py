"""Data quality checks on the extracts, for issues that would drop or duplicate report rows."""
