"""Account statement jobs and ledger reports.

``build_statement`` is the entry point for one statement: it clears the
shared statement work table, fills it with the statement's lines and returns
``(1, lines)`` on success or ``(-1, message)`` on failure. Building one
statement narrows headers, items and amounts in turn, so only that statement's
part of the ledger is read and joined; the lines equal those of building every
statement at once, because mirror lines are decided per statement.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intersettle.operators import statement as ops
from intersettle.session import fresh_folder
from intersettle.sinks.parquet import materialize, passing_tables, replace_table
from intersettle.sources.tables import (
    ACCOUNT_TYPE,
    ACCT_ITEM,
    ACCT_ITEM_TYPE,
    BILLING_CYCLE,
    GEN_ITEM,
    ITEM_AMOUNT,
    SETTLE_PARTY,
    read_table,
)

log = logging.getLogger(__name__)


def _in_range(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``column`` lies between the smallest and the largest ``key``."""
    low, high = keys.agg(F.min(key), F.max(key)).first()
    return rows.where(F.col(column).between(F.lit(low), F.lit(high)))


@dataclass
class Ledger:
    """The seven tables a statement reads."""

    amounts: DataFrame
    items: DataFrame
    item_types: DataFrame
    headers: DataFrame
    parties: DataFrame
    cycles: DataFrame
    account_types: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Ledger":
        return cls(
            read_table(spark, root, ITEM_AMOUNT),
            read_table(spark, root, ACCT_ITEM),
            read_table(spark, root, ACCT_ITEM_TYPE),
            read_table(spark, root, GEN_ITEM),
            read_table(spark, root, SETTLE_PARTY),
            read_table(spark, root, BILLING_CYCLE),
            read_table(spark, root, ACCOUNT_TYPE),
        )

    def for_statement(self, ref_no: str, bureau: int) -> "Ledger":
        """The same ledger narrowed to one statement.

        The range of its header ids is passed on to the items and the range of
        their ids to the amounts: two numbers each, which the Parquet scans use to
        skip other statements' rows. Ids are given out in order, so the ranges are
        narrow. The joins then decide exactly.
        """
        headers = self.headers.where(
            (ops.statement_ref(F.col("ref_no")) == F.lit(ref_no))
            & (F.col("bureau_id") == F.lit(bureau))
        )
        items = _in_range(self.items.where(F.col("bureau_id") == F.lit(bureau)), "gen_id", headers, "gen_id")
        items = materialize(items.join(headers.select("gen_id").distinct(), "gen_id", "left_semi"), "statement-items")
        amounts = _in_range(self.amounts, "account_item_id", items, "acct_item_id")
        return replace(self, headers=headers, items=items, amounts=amounts)

    def detail(self) -> DataFrame:
        return ops.detail_lines(
            self.amounts, self.items, self.item_types, self.headers,
            self.parties, self.cycles, self.account_types,
        )

    def sdr(self) -> DataFrame:
        return ops.sdr_lines(self.amounts, self.items, self.item_types, self.headers, self.parties)

    def base(self) -> DataFrame:
        """Detail and SDR lines, joined once and stored under the session's
        checkpoint folder: the mirror step reads them three times."""
        return materialize(ops.base_lines(self.detail(), self.sdr()), "statement-lines")

    def all_lines(self) -> DataFrame:
        return ops.with_mirrors(self.base())


def build_statement(
    spark: SparkSession, ledger: Ledger, ref_no: str, bureau: int, work_table: str
) -> tuple[int, DataFrame | str]:
    """Replace the statement work table with one statement's lines.

    The table is emptied first, so a failed build leaves no other statement in it.

    Returns ``(1, lines)`` with the lines read back from the work table, or
    ``(-1, message)`` when building failed.
    """
    try:
        with passing_tables(spark):
            one = ledger.for_statement(ref_no, bureau)
            schema = ops.base_lines(one.detail(), one.sdr()).drop("bureau_id", "line_type").schema
            replace_table(spark.createDataFrame([], schema), work_table)
            replace_table(one.all_lines().drop("bureau_id", "line_type"), work_table)
        return 1, spark.read.parquet(work_table)
    except Exception as exc:
        log.error("statement %s at bureau %s failed: %s", ref_no, bureau, exc)
        return -1, str(exc)


def first_statement(ledger: Ledger, bureau: int = 1) -> str:
    """The statement number of the office's header with the smallest id."""
    row = (
        ledger.headers.where(F.col("bureau_id") == F.lit(bureau))
        .orderBy("gen_id")
        .select(ops.statement_ref(F.col("ref_no")).alias("ref_no"))
        .first()
    )
    if row is None:
        raise ValueError(f"no statement headers at bureau {bureau}")
    return row["ref_no"]


def account_statement(
    spark: SparkSession, root: str, ref_no: str | None = None, bureau: int = 1
) -> DataFrame:
    """One statement's lines, built through the work table."""
    ledger = Ledger.load(spark, root)
    ref_no = ref_no if ref_no is not None else first_statement(ledger, bureau)
    code, result = build_statement(spark, ledger, ref_no, bureau, fresh_folder(spark, "statement"))
    if code != 1:
        raise RuntimeError(result)
    return result


def all_statements(spark: SparkSession, root: str) -> DataFrame:
    """Detail, SDR and mirror lines of every statement."""
    return Ledger.load(spark, root).all_lines()


def detail_lines(spark: SparkSession, root: str) -> DataFrame:
    """Detail lines of every statement."""
    return Ledger.load(spark, root).detail()


def sdr_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """SDR lines of every statement."""
    return Ledger.load(spark, root).sdr()


def mirror_missing_side(spark: SparkSession, root: str) -> DataFrame:
    """Only the mirror lines of every statement."""
    return ops.mirror_lines(Ledger.load(spark, root).base().drop("line_type"))


def currency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Detail line counts and totals per statement, currency and side."""
    return ops.currency_totals(Ledger.load(spark, root).detail())


def net_position(spark: SparkSession, root: str) -> DataFrame:
    """USD receivable, payable and net per carrier and cycle."""
    ledger = Ledger.load(spark, root)
    return ops.net_position(ledger.amounts, ledger.items, ledger.item_types, ledger.headers)


def statement_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Ledger amounts that reach no detail line, with the reason."""
    ledger = Ledger.load(spark, root)
    return ops.orphans(
        ledger.amounts, ledger.items, ledger.item_types, ledger.headers,
        ledger.parties, ledger.cycles, ledger.account_types,
    )


def replace_statements(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Fill a result table with every statement, replace it with a fresh
    build, and read it back: the table holds one build, not two."""
    table = table or fresh_folder(spark, "statements")
    with passing_tables(spark):
        lines = Ledger.load(spark, root).all_lines()
        replace_table(lines, table)
        replace_table(lines, table)
    return spark.read.parquet(table)
