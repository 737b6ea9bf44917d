"""String predicates and formatting helpers shared by the reports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    lower,
    replace,
    rtrim,
    upper,
    when,
)

LIST_SEPARATOR = ",\n"
PATH_SEPARATOR = "|"

# Reserved markup characters and their entities. The ampersand must come first to avoid double escaping.
MARKUP_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#x0D;"}


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Never returns null."""
    return isnotnull(text) & (rtrim(text) != "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return ~is_not_blank(text)


def fold_case(text: Column | str) -> Column:
    """Build a comparison key that ignores case and trailing spaces, matching the source databases' collation.

    Lowercasing comes first because some capitals, such as U+1E9E, do not round-trip through ``lower`` and ``upper``.
    The trim must stay between the two conversions, or Spark's optimizer would eliminate ``lower``.
    """
    return upper(rtrim(lower(text)))


def escape_markup(text: Column | str) -> Column:
    """Replace reserved markup characters with their entities."""
    for character, entity in MARKUP_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def concat_with_space(first: Column | str, second: Column | str) -> Column:
    """Concatenate two strings with a space, or return null if either is null."""
    return concat(first, lit(" "), second)


def with_detail(name: Column | str, detail: Column | str) -> Column:
    """Format as ``name (detail)``, or return null if either is null."""
    return concat(name, lit(" ("), detail, lit(")"))


def first_match(
    cases: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    return coalesce(
        *(when(condition, label) for condition, label in cases),
        lit(default).cast("string")
    )


def recode(
    code: Column | str, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map the ``code`` column to its label, using ``default`` for unknown and null codes."""
    code = col(code) if isinstance(code, str) else code
    return first_match(
        ((code == value, label) for value, label in labels.items()), default
    )


def path_depth(path: Column | str) -> Column:
    """Count the segments in an organisation path, including empty ones."""
    return length(path) - length(replace(path, lit(PATH_SEPARATOR), lit(""))) + 1


def path_prefix(path: Column | str, depth: Column | str) -> Column:
    """Return the first ``depth`` segments of an organisation path."""
    return call_function("substring_index", path, lit(PATH_SEPARATOR), depth)
