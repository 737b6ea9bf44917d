"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

*Documents* are a DataFrame with an integer ``doc_id`` and a string ``text``. Each operator selects only the columns
it needs and builds a new result, so extra columns cannot cause name collisions. Functions that filter or sort
documents pass extra columns through unchanged. Null text is treated as empty, text is never truncated, and empty
input produces empty output. Each operator documents how it handles null ids, duplicate rows and ties.

``queries`` applies each operator to a directory of tables.
"""
