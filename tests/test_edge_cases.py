"""Faulty lines, open periods, repeatable samples and failed jobs."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pytest
from pyspark.sql import functions as F
from intersettle.plans import analysis, close, statement
from intersettle.session import fresh_folder
from intersettle.sources.tables import read_table
from tests.conftest import scale_dir


def test_audit_sample_does_not_depend_on_the_split(spark):
    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, analysis.audit_sample_calls(spark, scale_dir()).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and samples[0]


def test_failed_close_is_logged_and_raised(spark, tmp_path):
    (tmp_path / "hour_base").write_text("a file where a folder belongs")
    with pytest.raises(close.CloseError):
        close.monthly_close(spark, scale_dir(), warehouse=str(tmp_path))
    assert spark.read.parquet(os.path.join(tmp_path, close.RUN_LOG)).count() == 1


def test_failed_statement_leaves_an_empty_work_table(spark):
    ledger, work = statement.Ledger.load(spark, scale_dir()), fresh_folder(spark, "statement")
    assert statement.build_statement(spark, ledger, statement.first_statement(ledger), 1, work)[0] == 1
    ledger.amounts = ledger.amounts.withColumn("amount", F.raise_error(F.lit("made-up read fault")).cast("decimal(18,4)"))
    assert statement.build_statement(spark, ledger, statement.first_statement(ledger), 1, work)[0] == -1
    assert spark.read.parquet(work).count() == 0
