"""Generic DataFrame operators, independent of the business tables.

All operators are designed for skewed data, where a single key may account for a large share of the rows.
"""
