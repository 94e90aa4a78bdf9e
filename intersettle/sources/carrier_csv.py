"""The carrier master file: headerless CSV, 38 columns.

``read_carriers`` types every column. Bad values are not silently nulled
away: in the default permissive mode the raw line of a row that does not
fit the schema is kept in ``_corrupt_record``; ``strict=True`` fails the read
instead. ``read_carriers_as_text`` reads the same file with every column as
named text, for loading into systems that type it themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intersettle.functions.calls import local_time
from intersettle.sources.switch_files import strip_carriage_return

# Columns of the carrier master file in order, with their types.
CARRIER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("carrier_id", T.IntegerType()),
    ("iss_id", T.IntegerType()),
    ("carrier_name", T.StringType()),
    ("carrier_ename", T.StringType()),
    ("country", T.IntegerType()),
    ("is_direct", T.IntegerType()),
    ("contact_person", T.StringType()),
    ("telephone_no", T.StringType()),
    ("fax_no", T.StringType()),
    ("email_address", T.StringType()),
    ("scale", T.StringType()),
    ("address", T.StringType()),
    ("bank", T.StringType()),
    ("trans_bank", T.StringType()),
    ("bank_account", T.StringType()),
    ("settle_cycle", T.IntegerType()),
    ("settle_date", T.IntegerType()),
    ("corp_name", T.StringType()),
    ("swift", T.StringType()),
    ("beneficiary_name", T.StringType()),
    ("bank_addr", T.StringType()),
    ("trans_bank_addr", T.StringType()),
    ("trans_bank_account", T.StringType()),
    ("connect_person_title", T.StringType()),
    ("connect_person_post", T.StringType()),
    ("edi_code", T.StringType()),
    ("memo", T.StringType()),
    ("update_time", T.TimestampType()),
    ("is_import", T.IntegerType()),
    ("update_by", T.StringType()),
    ("customer_email", T.StringType()),
    ("route_class", T.IntegerType()),
    ("category_id", T.IntegerType()),
    ("customer_name", T.StringType()),
    ("email_subject", T.StringType()),
    ("supplier_abb", T.StringType()),
    ("carrier_am", T.StringType()),
    ("ct_am", T.StringType()),
]

CORRUPT_RECORD = "_corrupt_record"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def carrier_schema(corrupt_column: bool = False) -> T.StructType:
    fields = [T.StructField(name, dtype) for name, dtype in CARRIER_COLUMNS]
    if corrupt_column:
        fields.append(T.StructField(CORRUPT_RECORD, T.StringType()))
    return T.StructType(fields)


def read_carriers(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """The carrier file typed by its schema."""
    reader = (
        spark.read.option("header", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
    )
    if strict:
        return reader.schema(carrier_schema()).csv(path)
    return (
        reader.schema(carrier_schema(corrupt_column=True))
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .csv(path)
    )


def read_carriers_as_text(spark: SparkSession, path: str) -> DataFrame:
    """The carrier file with every column as named text."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name, _ in CARRIER_COLUMNS])
    return spark.read.option("header", False).schema(schema).csv(path)


def parse_carriers(lines: DataFrame) -> DataFrame:
    """The carrier file from a table of its lines: the typed columns, the raw
    line where it does not fit them, and all fields as named text in ``as_text``.
    Blank lines are left out."""
    typed = carrier_schema(corrupt_column=True)
    text = T.StructType([T.StructField(name, T.StringType()) for name, _ in CARRIER_COLUMNS])
    options = {"timestampFormat": TIMESTAMP_FORMAT, "mode": "PERMISSIVE"}
    ddl = lambda schema: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parsed = lines.where(F.trim("line") != "").select(
        F.from_csv("line", ddl(typed), {**options, "columnNameOfCorruptRecord": CORRUPT_RECORD}).alias("typed"),
        F.from_csv("line", ddl(text), options).alias("as_text"),
    )
    return parsed.select("typed.*", "as_text")


#: Types of the checked columns; times are local.
MASTER_TYPES = {
    name: "timestamp_ntz" if isinstance(dtype, T.TimestampType) else dtype.simpleString() for name, dtype in CARRIER_COLUMNS
}
REQUIRED = ["carrier_id", "carrier_ename", "country", "is_direct", "update_time"]
# A field stands wholly in double quotes, with doubled ones inside, or has none.
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def checked_carriers(lines: DataFrame) -> DataFrame:
    """Each carrier line with its typed columns, the ``line`` and why it is invalid.

    ``reason`` is ``fields`` for a wrong number of fields or stray quotes,
    ``missing`` for an empty required field, ``bad_value`` for a number out of
    range or a time that does not exist, else null. Empty fields are null.
    """
    line = F.coalesce(strip_carriage_return(F.col("line")), F.lit(""))
    whole = f"^{_FIELD}(?:,{_FIELD}){{{len(CARRIER_COLUMNS) - 1}}}\\z"
    split = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(f",({_FIELD})"), 1)
    bare = F.transform(
        split, lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )
    fields = lines.select(line.alias("line")).withColumn("_ok", F.col("line").rlike(whole))
    fields = fields.withColumn("_fields", F.when(F.col("_ok"), F.transform(bare, lambda f: F.nullif(f, F.lit("")))))

    typed, missing, bad = {}, F.lit(False), F.lit(False)
    for i, (name, dtype) in enumerate(MASTER_TYPES.items()):
        raw = F.get("_fields", F.lit(i))
        if dtype == "int":
            value = F.when(raw.rlike("^-?[0-9]+\\z"), raw.try_cast("int"))
        elif dtype == "timestamp_ntz":
            digits = F.regexp_replace(raw, "[- :]", "")
            value = F.when(raw.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"), local_time(digits))
        else:
            value = raw
        typed[name] = value
        missing = missing | raw.isNull() if name in REQUIRED else missing
        bad = bad | (raw.isNotNull() & value.isNull()) if dtype != "string" else bad
    reason = F.when(~F.col("_ok"), "fields").when(missing, "missing").when(bad, "bad_value")
    return fields.select(*[value.alias(name) for name, value in typed.items()], "line", reason.alias("reason"))
