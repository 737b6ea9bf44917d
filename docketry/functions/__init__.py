"""Column builders for text, links, periods and deadlines, using only built-in Spark expressions."""
