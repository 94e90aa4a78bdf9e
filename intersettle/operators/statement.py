"""Carrier account statements from the ledger.

A statement is one office (``bureau_id``) with one statement number
(``ref_no`` of the headers, trailing spaces removed); it may span several
headers. Its lines are:

* detail lines: each ledger amount joined to its item, item type, header,
  party, billing cycle and account type; a missing link drops the line and a
  repeated match repeats it;
* SDR lines: per side and item type, the gold-franc amounts converted to
  special drawing rights; this join skips cycle and account type, so it
  counts amounts the detail lines dropped;
* mirror lines: when a currency class (USD, or any other known currency) of
  a statement has lines on one ledger side only, each of them is copied to
  the other side with a null amount.

The growing tables (amounts, items, headers) are joined by shuffle. The
fixed lookups (item types, account types, cycles, parties) are plain scans,
whose size Spark's join selection checks against the broadcast threshold
from file statistics and again at run time, so they are broadcast while
small and shuffled if they ever grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intersettle.rules import DEFAULT_RULES, SettlementRules


LINE_COLUMNS = [
    "bureau_id",
    "gen_id",
    "ref_no",
    "cust_name",
    "acct_item_type_id",
    "name",
    "cycle_begin_date",
    "cycle_end_date",
    "amount",
    "currency",
    "pay_flag",
    "start_date",
    "end_date",
    "sort_id",
    "acct_name",
    "acct_date",
]

LINE_TYPES = {
    "bureau_id": "int",
    "gen_id": "bigint",
    "ref_no": "string",
    "cust_name": "string",
    "acct_item_type_id": "int",
    "name": "string",
    "cycle_begin_date": "int",
    "cycle_end_date": "int",
    "amount": "decimal(36,9)",
    "currency": "string",
    "pay_flag": "string",
    "start_date": "int",
    "end_date": "int",
    "sort_id": "int",
    "acct_name": "string",
    "acct_date": "int",
}

DETAIL = "detail"
SDR = "sdr"
MIRROR = "mirror"


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(LINE_TYPES[c]).alias(c) for c in LINE_COLUMNS])


def statement_ref(ref_no: Column) -> Column:
    """The statement number: the header's ``ref_no`` without trailing spaces."""
    return F.rtrim(ref_no)


def account_type_alias(type_id: Column, rules: SettlementRules = DEFAULT_RULES) -> Column:
    """Current account type id of a renumbered one; other ids are kept."""
    mapping = F.create_map(
        *[F.lit(v) for pair in sorted(rules.account_type_aliases.items()) for v in pair]
    )
    return F.coalesce(F.try_element_at(mapping, type_id), type_id)


def account_name(item_type_name: Column, comments: Column, acct_type: Column, rules: SettlementRules = DEFAULT_RULES) -> Column:
    """Adjustment items are named by their comments, others by their account type."""
    return F.when(
        F.coalesce(item_type_name.contains(rules.adjustment_marker), F.lit(False)), comments
    ).otherwise(acct_type)


def account_sort_id(name: Column, comments: Column, rules: SettlementRules = DEFAULT_RULES) -> Column:
    """Rank of a line by account name: the fixed names first, then a name
    equal to the comments (two nulls are equal), then everything else."""
    rank = None
    for text, value in rules.account_name_ranks.items():
        cond = F.coalesce(name == F.lit(text), F.lit(False))
        rank = F.when(cond, F.lit(value)) if rank is None else rank.when(cond, F.lit(value))
    return rank.when(name.eqNullSafe(comments), F.lit(rules.comment_name_rank)).otherwise(
        F.lit(rules.other_name_rank)
    )


def ledger_lines(
    amounts: DataFrame,
    items: DataFrame,
    item_types: DataFrame,
    headers: DataFrame,
) -> DataFrame:
    """Amounts joined to item, item type and header (the links every line needs)."""
    a = amounts.select("account_item_id", "amount", "currency")
    i = items.select(
        F.col("acct_item_id").alias("account_item_id"),
        F.col("gen_id").alias("_i_gen_id"),
        F.col("acct_item_type_id").alias("_i_type"),
        F.col("billing_cycle_id").alias("_i_cycle"),
        F.col("bureau_id").alias("_i_bureau"),
        F.col("comments"),
    )
    t = item_types.select(
        F.col("acct_item_type_id").alias("_i_type"),
        F.col("account_type_id").alias("_t_account_type"),
        F.col("name"),
        F.col("pay_flag"),
    )
    g = headers.select(
        F.col("gen_id").alias("_i_gen_id"),
        F.col("bureau_id").alias("_i_bureau"),
        "ref_no",
        "cust_id",
        "start_date",
        "end_date",
        "acct_date",
    )
    return (
        g.join(i, ["_i_gen_id", "_i_bureau"])
        .join(t, "_i_type")
        .join(a, "account_item_id")
        .withColumn("ref_no", statement_ref(F.col("ref_no")))
    )


def detail_lines(
    amounts: DataFrame,
    items: DataFrame,
    item_types: DataFrame,
    headers: DataFrame,
    parties: DataFrame,
    cycles: DataFrame,
    account_types: DataFrame,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """One line per joined ledger amount, with account name and sort rank."""
    p = parties.select("cust_id", "cust_name")
    c = cycles.select(
        F.col("billing_cycle_id").alias("_i_cycle"), "cycle_begin_date", "cycle_end_date"
    )
    at = account_types.select(F.col("account_type_id").alias("_at_id"), "acct_type")
    joined = (
        ledger_lines(amounts, items, item_types, headers)
        .join(p, "cust_id")
        .join(c, "_i_cycle")
        .join(at, account_type_alias(F.col("_t_account_type"), rules) == F.col("_at_id"))
    )
    name = account_name(F.col("name"), F.col("comments"), F.col("acct_type"), rules)
    lines = joined.withColumns(
        {
            "bureau_id": F.col("_i_bureau"),
            "gen_id": F.col("_i_gen_id"),
            "acct_item_type_id": F.col("_i_type"),
            "acct_name": name,
        }
    ).withColumn("sort_id", account_sort_id(F.col("acct_name"), F.col("comments"), rules))
    return _typed(lines)


def sdr_lines(
    amounts: DataFrame,
    items: DataFrame,
    item_types: DataFrame,
    headers: DataFrame,
    parties: DataFrame,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Per statement, side and item type: gold-franc amounts converted to SDR.

    The sum is divided in decimals (result scale 9, rounded half up); party
    name and account date are the group minima.
    """
    p = parties.select("cust_id", "cust_name")
    gf = amounts.where(F.col("currency") == F.lit(rules.gold_franc_currency))
    joined = ledger_lines(gf, items, item_types, headers).join(p, "cust_id")
    rate = F.lit(rules.gold_francs_per_sdr).cast("decimal(4,3)")
    grouped = joined.groupBy(
        F.col("_i_bureau").alias("bureau_id"),
        "ref_no",
        "pay_flag",
        F.col("_i_type").alias("acct_item_type_id"),
    ).agg(
        (F.sum("amount") / rate).alias("amount"),
        F.min("cust_name").alias("cust_name"),
        F.min("acct_date").alias("acct_date"),
    )
    lines = grouped.withColumns(
        {
            "gen_id": F.lit(None),
            "name": F.lit("-1"),
            "cycle_begin_date": F.lit(1),
            "cycle_end_date": F.lit(2),
            "currency": F.lit(rules.sdr_currency),
            "start_date": F.lit(None),
            "end_date": F.lit(None),
            "sort_id": F.lit(rules.sdr_rank),
            "acct_name": F.lit(None),
        }
    )
    return _typed(lines)


def currency_class(currency: Column, rules: SettlementRules = DEFAULT_RULES) -> Column:
    """USD, other (any other known currency), or null for a null currency."""
    return F.when(currency.isNull(), F.lit(None)).when(
        currency == F.lit(rules.usd_currency), F.lit("usd")
    ).otherwise(F.lit("other"))


#: Lines of one statement and currency class that one task joins.
LINES_PER_TASK = 1_000_000


def mirror_lines(
    lines: DataFrame, rules: SettlementRules = DEFAULT_RULES, lines_per_task: int = LINES_PER_TASK
) -> DataFrame:
    """Copies that fill a missing ledger side, per statement and currency class.

    Sides present are aggregated per statement and class and joined back, so only
    lines of one-sided classes are copied: pay flag switched, amount null. The
    lines of a class with more than ``lines_per_task`` are dealt over as many
    parts as they fill, each with a copy of the class's row of sides. There is at
    most one such class for every ``lines_per_task`` lines, so this list is sent
    to all tasks.
    """
    keyed = lines.withColumn("_class", currency_class(F.col("currency"), rules))
    keys = ["bureau_id", "ref_no", "_class"]
    sides = (
        keyed.where(F.col("_class").isNotNull())
        .groupBy(*keys)
        .agg(
            F.coalesce(F.bool_or(F.col("pay_flag") == "C"), F.lit(False)).alias("_has_c"),
            F.coalesce(F.bool_or(F.col("pay_flag") == "D"), F.lit(False)).alias("_has_d"),
            F.ceil(F.count(F.lit(1)) / lines_per_task).cast("int").alias("_parts"),
        )
        .where(F.col("_has_c") != F.col("_has_d"))
    )
    large = sides.where("_parts > 1").select(*keys, "_parts")
    # The input partition spreads equal lines; lines are read from a stored table, so a retried task deals alike.
    dealt = F.xxhash64(*lines.columns, F.spark_partition_id())
    parted = keyed.join(F.broadcast(large), keys, "left").withColumn(
        "_part", F.pmod(dealt, F.coalesce("_parts", F.lit(1))).cast("int")
    )
    parts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")
    one_sided = parted.drop("_parts").join(sides.select(*keys, "_has_c", "_has_d", parts), [*keys, "_part"])
    copies = one_sided.where(
        ((F.col("pay_flag") == "C") & F.col("_has_c")) | ((F.col("pay_flag") == "D") & F.col("_has_d"))
    ).withColumns(
        {
            "pay_flag": F.when(F.col("pay_flag") == "C", F.lit("D")).otherwise(F.lit("C")),
            "amount": F.lit(None),
        }
    )
    return _typed(copies)


def base_lines(detail: DataFrame, sdr: DataFrame) -> DataFrame:
    """Detail and SDR lines together, tagged with ``line_type``."""
    return detail.withColumn("line_type", F.lit(DETAIL)).unionByName(
        sdr.withColumn("line_type", F.lit(SDR))
    )


def with_mirrors(base: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """``base_lines`` plus the mirror lines they call for.

    ``base`` is read three times (output, sides present, lines to copy), so
    callers pass a stored or checkpointed frame to join the ledger once.
    """
    mirrors = mirror_lines(base.drop("line_type"), rules).withColumn("line_type", F.lit(MIRROR))
    return base.unionByName(mirrors)


def all_lines(detail: DataFrame, sdr: DataFrame, rules: SettlementRules = DEFAULT_RULES) -> DataFrame:
    """Detail, SDR and mirror lines, tagged with ``line_type``."""
    return with_mirrors(base_lines(detail, sdr), rules)


def currency_totals(detail: DataFrame) -> DataFrame:
    """Per statement, currency and side: number of detail lines and their total."""
    return detail.groupBy("bureau_id", "ref_no", "currency", "pay_flag").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount").cast("decimal(38,9)").alias("total"),
    )


def net_position(
    amounts: DataFrame,
    items: DataFrame,
    item_types: DataFrame,
    headers: DataFrame,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """USD receivable, payable and net per carrier and billing cycle."""
    usd = amounts.where(F.col("currency") == F.lit(rules.usd_currency))
    joined = ledger_lines(usd, items, item_types, headers)

    def side(flag: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("pay_flag") == flag, F.col("amount"))), F.lit(0)
        ).cast("decimal(38,4)")

    totals = joined.groupBy(
        "cust_id", F.col("_i_cycle").alias("billing_cycle_id")
    ).agg(side("C").alias("receivable"), side("D").alias("payable"))
    return totals.withColumn(
        "net", (F.col("receivable") - F.col("payable")).cast("decimal(38,4)")
    )


def orphans(
    amounts: DataFrame,
    items: DataFrame,
    item_types: DataFrame,
    headers: DataFrame,
    parties: DataFrame,
    cycles: DataFrame,
    account_types: DataFrame,
    rules: SettlementRules = DEFAULT_RULES,
) -> DataFrame:
    """Ledger amounts that reach no detail line, with the first missing link.

    Items are followed first, each as far as its links go; of several items with
    one id the one that gets furthest counts. Amounts then meet one row per item
    id, so no amount is multiplied, and an amount is reported only if none of its
    items makes a line.
    """
    links = ["no_item_type", "no_header", "no_party", "no_cycle", "no_account_type"]
    i = items.select(
        F.col("acct_item_id").alias("account_item_id"),
        F.col("gen_id").alias("_gen"),
        F.col("acct_item_type_id").alias("_type"),
        F.col("billing_cycle_id").alias("_cycle"),
        F.col("bureau_id").alias("_bureau"),
    )
    t = item_types.select(
        F.col("acct_item_type_id").alias("_type"),
        account_type_alias(F.col("account_type_id"), rules).alias("_at"),
        F.lit(True).alias("_has_type"),
    ).distinct()
    g = headers.select(
        F.col("gen_id").alias("_gen"),
        F.col("bureau_id").alias("_bureau"),
        F.col("cust_id").alias("_cust"),
        F.lit(True).alias("_has_header"),
    ).distinct()

    def known(table: DataFrame, column: str, key: str, flag: str) -> DataFrame:
        rows = table.where(F.col(column).isNotNull()).select(F.col(column).alias(key)).distinct()
        return rows.withColumn(flag, F.lit(True))

    chained = (
        i.join(t, "_type", "left")
        .join(g, ["_gen", "_bureau"], "left")
        .join(known(parties, "cust_id", "_cust", "_has_party"), "_cust", "left")
        .join(known(cycles, "billing_cycle_id", "_cycle", "_has_cycle"), "_cycle", "left")
        .join(known(account_types, "account_type_id", "_at", "_has_account_type"), "_at", "left")
    )
    reached = F.lit(len(links))
    flags = ["_has_type", "_has_header", "_has_party", "_has_cycle", "_has_account_type"]
    for step, flag in reversed(list(enumerate(flags))):
        reached = F.when(F.col(flag).isNull(), F.lit(step)).otherwise(reached)
    furthest = chained.groupBy("account_item_id").agg(F.max(reached).alias("_reached"))
    reason = F.when(F.col("_reached").isNull(), F.lit("no_item")).otherwise(
        F.get(F.array(*[F.lit(name) for name in links]), F.col("_reached"))
    )
    return (
        amounts.select("account_item_id", "amount", "currency")
        .join(furthest, "account_item_id", "left")
        .select(
            F.col("account_item_id").cast("bigint"),
            F.col("amount").cast("decimal(18,4)"),
            "currency",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
