"""Carrier traffic settlement on Spark.

The package turns call detail records and ledger tables into the figures a
carrier-settlement office needs each month: day and hour traffic summaries
split into billable and non-billable traffic, the list of settled carriers,
load reconciliations and multi-currency account statements.

Layout:

* ``sources``   readers for stored tables, raw switch files and databases
* ``sinks``     writers that append, replace one slice, or replace a table
* ``functions`` column expressions shared by several operators
* ``operators`` DataFrame-to-DataFrame building blocks
* ``plans``     end-to-end jobs that read tables, run operators and write
* ``streaming`` Structured Streaming versions of the ingest and totals jobs
"""

from intersettle.rules import SettlementRules, DEFAULT_RULES

__all__ = ["SettlementRules", "DEFAULT_RULES"]
