"""Sort keys for selecting one record per group with an aggregation.

`min` over such a key is partially aggregated before the shuffle, whereas a ranking window would
send every row of a group to a single task.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def completeness_rank(columns: Iterable[str]) -> Column:
    """Build a struct that has `columns` as fields and sorts records with the fewest nulls first.

    Ties are broken by each column in turn, ascending with nulls last, so the result is
    deterministic regardless of input order.
    """
    columns = list(columns)
    null_count = " + ".join(f"INT(`{name}` IS NULL)" for name in columns)
    tiebreakers = ", ".join(
        f"`{name}` IS NULL AS `no_{name}`, `{name}`" for name in columns
    )
    return F.expr(f"STRUCT({null_count} AS gaps, {tiebreakers})")
