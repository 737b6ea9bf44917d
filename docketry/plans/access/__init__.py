"""Reports on access-controlled resources: updates, their editors, and overdue resources."""
