"""Reports over the stored tables against their DuckDB statements."""

from __future__ import annotations

import pytest

from intersettle.operators import detail as detail_ops
from intersettle.operators.parties import party_flags
from intersettle.plans import calls, detail
from intersettle.sources.tables import CALL_DETAIL, SETTLE_PARTY, read_table
from tests.conftest import  rows_of_spark, scale_dir

REPORTS = {
    "detail_day_bill": detail.day_bill,
    "detail_hour_bill": detail.hour_bill,
    "detail_day_nobill": detail.day_nobill,
    "detail_hour_nobill": detail.hour_nobill,
    "detail_day_nobill_once": detail.day_nobill_once,
    "project_calls": calls.project_calls,
    "settlement_carrier": calls.settlement_carrier,
    "call_date_parts": calls.call_date_parts,
    "party_flags": calls.party_flags,
    "excluded_parties": calls.excluded_parties,
    "party_location_conflicts": calls.party_location_conflicts,
}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_detail_job_groups_once_and_matches_direct_summaries(spark, sf):
    root = scale_dir(sf)
    calls = read_table(spark, root, CALL_DETAIL)
    parties = read_table(spark, root, SETTLE_PARTY)
    groups = detail_ops.detail_hour_groups(calls, party_flags(parties))
    from_groups = detail_ops.summaries_from_groups(groups)
    direct = detail.detail_outputs(calls, parties)
    assert set(from_groups) == set(direct)
    for name, df in direct.items():
        assert from_groups[name].columns == df.columns
        assert rows_of_spark(from_groups[name]) == rows_of_spark(df), name
