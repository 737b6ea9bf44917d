"""Predictive models trained on the extracts, using Spark to aggregate statistics and score rows."""
