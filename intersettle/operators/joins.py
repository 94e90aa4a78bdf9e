"""Join helpers.

Joins to plain dimension scans carry no hint: Spark's join selection checks
their size against the broadcast threshold from file statistics, and
adaptive execution checks again with runtime sizes, falling back to a
shuffled join for a side that has grown. One-row results are attached as
scalar subqueries (``attach_row``), not joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row result (a global aggregate) to every row.

    The row is read as a scalar subquery, computed once and inlined as a
    value, so no join (and no cross join) is planned.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.withColumn("_attached", packed).select(
        *[F.col(c) for c in df.columns], *[F.col(f"_attached.{c}").alias(c) for c in one_row.columns]
    )
