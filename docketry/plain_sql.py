"""Reference implementations of the jobs in plain DuckDB SQL, used as documentation and as test oracles.

Queries are stored in the ``sql`` directory next to each job and read the extracts as views. A query declares
dependencies on other queries in its first line, ``-- uses: a, b``, and reads them as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a reference query exists. Estimates, samples and predictions have no exact SQL equivalent."""
    return name in _find_sql_files()


def plain_sql(name: str) -> str:
    """Return the reference query for ``name``, with its dependencies inlined as CTEs."""
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    uses_header = re.match(r"-- uses: (.+)\n", query)
    if not uses_header:
        return query
    ctes = ",\n".join(
        f"{dependency} AS (\n{plain_sql(dependency)})"
        for dependency in uses_header[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query[uses_header.end():]})\n"
