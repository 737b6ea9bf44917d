"""Outputs for the reporting tool: published report runs, the link catalogue and the period calendar."""
