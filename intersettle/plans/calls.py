"""Reports over the call store and the party table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intersettle.operators import calls as call_ops
from intersettle.operators import parties as party_ops
from intersettle.sources.tables import CALL_DETAIL, SETTLE_PARTY, read_table


def project_calls(spark: SparkSession, root: str) -> DataFrame:
    """Stored calls in the internal call form."""
    return call_ops.project_calls(read_table(spark, root, CALL_DETAIL))


def settlement_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Settled carrier per direction and trunk pair, under both rules."""
    return call_ops.settlement_carriers(read_table(spark, root, CALL_DETAIL))


def call_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Day, month and year text of every distinct call date."""
    return call_ops.call_date_parts(read_table(spark, root, CALL_DETAIL))


def party_flags(spark: SparkSession, root: str) -> DataFrame:
    """Billing flags per settlement party."""
    return party_ops.party_flags(read_table(spark, root, SETTLE_PARTY))


def excluded_parties(spark: SparkSession, root: str, bureau: int = 1) -> DataFrame:
    """Parties excluded from the office's billing."""
    return party_ops.excluded_parties(read_table(spark, root, SETTLE_PARTY), bureau)


def party_location_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Parties listed more than once, with their offices and codes."""
    return party_ops.party_location_conflicts(read_table(spark, root, SETTLE_PARTY))
