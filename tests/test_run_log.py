"""The log of a refresh, and versions of replaced tables."""

from __future__ import annotations

import os

import pytest

from proxima.plans.load_jobs import FACILITIES_TABLE, POSTAL_TABLE, SALES_TABLE
from proxima.plans.refresh import FEATURE_TABLE, LOGGED_STEPS, NEAR_PAIRS_TABLE, Refresh, RunLog
from proxima.plans.sources import RawTables
from proxima.plans.tables import Lake


def test_every_step_is_logged_with_its_rows(spark, small, monkeypatch):
    lake, raw = Lake.fresh(spark), RawTables.read(spark, small)
    steps = {r.step: r for r in Refresh(spark, lake, raw).run_logged().steps().collect()}
    assert list(LOGGED_STEPS) == sorted(steps, key=lambda s: steps[s].started_at)
    assert all(r.outcome == "success" and r.started_at <= r.ended_at for r in steps.values())
    ended = [steps[s].ended_at for s in LOGGED_STEPS]
    assert all(steps[s].started_at >= before for s, before in zip(list(LOGGED_STEPS)[1:], ended, strict=False))
    for step, table in (
        ("load_property_sales", SALES_TABLE), ("load_postal_locations", POSTAL_TABLE), ("load_recreation_facilities", FACILITIES_TABLE),
        ("transform_stg_tables", NEAR_PAIRS_TABLE), ("transform_dwh_tables", FEATURE_TABLE),
    ):
        assert steps[step].rows_written == lake.read(table).count() > 0
    for step, rows in (
        ("ingest_property_sales", raw.sale_rows), ("ingest_postal_locations", raw.postal_rows), ("ingest_recreation_facilities", raw.facility_locations),
    ):
        assert steps[step].rows_written == rows.join(raw.landings, "landing_id", "left_semi").count() > 0

    def stop(self):
        raise ConnectionError("stopped")

    monkeypatch.setattr(Refresh, "load_postal", stop)
    with pytest.raises(ConnectionError):
        Refresh(spark, lake, raw).run_logged()
    log = lake.read(RunLog.TABLE).collect()
    assert len({r.run_id for r in log}) == 2
    assert sum(r.outcome == "success" for r in log) == 8 + 4
    (failed,) = [r for r in log if r.outcome == "failed"]
    assert (failed.step, failed.rows_written) == ("load_postal_locations", 0)


def test_replaced_tables_keep_two_versions(spark):
    lake = Lake.fresh(spark)
    for n in range(1, 5):
        previous = lake.read("numbers") if n > 1 else None
        lake.replace_all("numbers", spark.range(n))
        assert lake.read("numbers").count() == lake.rows_written["numbers"] == n
        if previous is not None:
            assert previous.count() in (n - 1, n)
    folder = lake.root.removeprefix("file:")
    assert len([f for f in os.listdir(folder) if f.startswith("numbers-")]) == 2
