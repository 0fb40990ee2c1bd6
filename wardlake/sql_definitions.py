"""Reference implementations of the jobs in DuckDB SQL, used to validate their output.

Each `sql/<name>.sql` file next to the jobs contains one SELECT. It can query the source tables and
reference other definitions as tables. `clean_text(column)` and `clean_date(column)` are macros
for the cleaning rules.
"""

import functools
import re
from graphlib import TopologicalSorter
from pathlib import Path

_CLEAN_TEXT = r"""
    nullif(regexp_replace(
        regexp_replace(<value>, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
        '^(NA|N/A|null|None)$', ''
    ), '')"""

_CLEAN_DATE = r"""
    CASE WHEN NOT contains(clean_text(<value>), '0000') AND regexp_full_match(
        clean_text(<value>),
        '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ)?'
        || '|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d-\d\d-\d{4}'
    ) THEN try_strptime(
        left(clean_text(<value>), 10), ['%m/%d/%Y', '%d-%m-%Y', '%Y-%m-%d', '%Y/%m/%d']
    )::DATE END"""


def _expand_macros(statement: str) -> str:
    for name, body in {"clean_date": _CLEAN_DATE, "clean_text": _CLEAN_TEXT}.items():
        for column in set(re.findall(rf"\b{name}\(([\w.]+)\)", statement)):
            statement = statement.replace(
                f"{name}({column})", body.replace("<value>", column)
            )
    return statement


@functools.cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {
        file.stem: _expand_macros(file.read_text(encoding="utf-8").strip())
        for file in files
    }


def list_sql_definitions() -> list[str]:
    """Return the names of all SQL definitions, covering both jobs and shared steps."""
    return sorted(_load_statements())


def build_sql_statement(name: str) -> str:
    """Build a self-contained query for the definition `name`, with its dependencies as CTEs."""
    statements = _load_statements()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = [table for table in tables if table in statements]
        pending.extend(
            table for table in dependencies[current] if table not in dependencies
        )
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]}\n)" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
