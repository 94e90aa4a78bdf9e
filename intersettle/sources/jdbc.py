"""Relational database sources.

Callers pass their own JDBC URL and connection properties (user, password,
driver); nothing here names a database. Reads run on the executors through
Spark's JDBC source:

* ``read_table`` reads a whole table with a fetch size.
* ``read_in_ranges`` reads in parallel slices of a numeric column. The bounds
  only decide how the slices are cut: rows below the lower bound fall in the
  first slice, rows above the upper bound in the last, and rows with a null
  value in the first, so nothing is filtered out.
* ``read_query`` runs a query inside the database and reads its result only,
  so a filter or union the database can answer is not shipped to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows fetched per round trip: calls, dimensions.
CALL_FETCH_SIZE = 10_000
DIMENSION_FETCH_SIZE = 500


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    fetch_size: int = DIMENSION_FETCH_SIZE,
) -> DataFrame:
    """A whole database table."""
    props = {**(properties or {}), "fetchsize": str(fetch_size)}
    return spark.read.jdbc(url, table, properties=props)


def read_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = CALL_FETCH_SIZE,
) -> DataFrame:
    """A table read in ``num_partitions`` parallel slices of ``column``."""
    props = {**(properties or {}), "fetchsize": str(fetch_size)}
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    fetch_size: int = DIMENSION_FETCH_SIZE,
) -> DataFrame:
    """The result of ``query``, run inside the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in {**(properties or {}), "fetchsize": str(fetch_size)}.items():
        reader = reader.option(key, value)
    return reader.load()


def excluded_parties_query(
    party_table: str = "settle_party", bureau: int = 1, group_prefix: str = "PRO"
) -> str:
    """SQL, for the database, of the parties excluded from an office's
    billing: group carriers united with parties located elsewhere."""
    return (
        f"SELECT cust_id FROM {party_table} WHERE cust_code LIKE '{group_prefix}%' "
        f"AND cust_id IS NOT NULL "
        f"UNION "
        f"SELECT cust_id FROM {party_table} WHERE cust_location <> {int(bureau)} "
        f"AND cust_id IS NOT NULL"
    )
