"""Reference SQL: an independent statement of each query in DuckDB's dialect.

Each ``spinlog/plans/sql/<query>.sql`` states what one query returns, over the
raw tables registered as views under their own names. Files starting with an
underscore are shared common-table-expression fragments, spliced in where a
query names them in braces (``{clean_plays}``). Tests run these statements
with DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

import functools
import pathlib

SQL_DIR = pathlib.Path(__file__).parent / "plans" / "sql"


@functools.cache
def _fragments() -> dict[str, str]:
    return {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}


def _expand(text: str) -> str:
    frags = _fragments()
    for _ in range(5):
        for name, body in frags.items():
            text = text.replace("{" + name + "}", body)
    return text


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def reference_queries() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
