"""The carrier master against brute force, over any order and split of deliveries."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from intersettle.plans import carriers
from intersettle.session import fresh_folder
from intersettle.sources.carrier_csv import MASTER_TYPES, REQUIRED
from intersettle.sources.tables import read_table
from tests.conftest import duck_views, scale_dir

FIELD = r'("(?:[^"]|"")*"|[^",]*)'


def entry(line: str) -> tuple | None:
    """The typed fields of a line, or None for an invalid one."""
    if not re.fullmatch(",".join([FIELD] * len(MASTER_TYPES)), line):
        return None
    out = []
    for text, (name, dtype) in zip(re.findall("," + FIELD, "," + line), MASTER_TYPES.items(), strict=True):
        value = text[1:-1].replace('""', '"') if text.startswith('"') else text
        value = value or None
        if value is None and name in REQUIRED:
            return None
        if value is not None and dtype == "int":
            if not re.fullmatch("-?[0-9]+", value) or not -(2**31) <= int(value) < 2**31:
                return None
            value = int(value)
        if value is not None and dtype == "timestamp_ntz":
            try:
                value = dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S") if len(value) == 19 else None
            except ValueError:
                value = None
            if value is None:
                return None
        out.append(value)
    return tuple(out)


def expected(lines: list[str]) -> dict[int, tuple]:
    at = list(MASTER_TYPES).index("update_time")
    newest = {}
    for line in lines:
        line = line.removesuffix("\r")
        fields = entry(line)
        if fields:
            newest[fields[0]] = max(newest.get(fields[0], (dt.datetime.min, b"", ())), (fields[at], line.encode(), fields))
    return {carrier: best[2] for carrier, best in newest.items()}


def made_up_lines() -> list[str]:
    """Made-up entries of one carrier: quotes, ties, bad numbers and times, and missing fields."""
    fields = ["7", "", "Ä \"\"x\"\", y", "EN", "1", "1", *[""] * 21, "2020-01-31 00:00:00", *[""] * 10]
    fields[2] = f'"{fields[2]}"'

    def line(**changes: str) -> str:
        names = list(MASTER_TYPES)
        return ",".join(changes.get(name, value) for name, value in zip(names, fields, strict=True))

    return [
        line(), line() + "\r", line(memo="a"), line(memo="é"), line(update_time="2021-02-29 00:00:00"),
        line(update_time="2022-01-01 00:00:60"), line(country="2147483648"), line(country='""'), line(memo='a"b'),
        line(memo='"open'), line(iss_id="1.5"), line() + ",", "", line(carrier_id="8", iss_id="-5"),
    ]


def test_master_matches_brute_force_however_lines_arrive(spark):
    folder = scale_dir("odd")
    stored = [r[0] for r in duck_views(folder).sql("SELECT line FROM carrier_lines").fetchall()]
    want = expected(stored + made_up_lines())
    assert want[7][2] == 'Ä "x", y' and want[8][1] == -5

    lines = read_table(spark, folder, "carrier_lines").select("line")
    lines = lines.unionByName(spark.createDataFrame([(line,) for line in made_up_lines()], "line string"))
    master, quarantine = fresh_folder(spark, "master"), fresh_folder(spark, "quarantine")
    half = F.pmod(F.xxhash64("line"), F.lit(2))
    for delivery in (lines.where(half == 1), lines.where(half == 0), lines.where(half == 1)):
        carriers.merge_carriers(spark, delivery, master, quarantine)
    rows = carriers.read_master(spark, master).collect()
    assert len(rows) == len(want)
    assert {r["carrier_id"]: tuple(r) for r in rows} == want
    assert {r[0] for r in spark.read.parquet(quarantine).select("reason").distinct().collect()} == {"fields", "missing", "bad_value"}
