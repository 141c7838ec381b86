"""Landings that come late, again or empty; all landed rows are made up."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from proxima.plans.load_jobs import SALES_TABLE, replay_landings, replay_raw_snapshot, store_sales, stored_rows
from proxima.plans.refresh import batch_checks
from proxima.plans.sources import RawTables
from proxima.plans.tables import Lake
from proxima.settings import SALES_DATASET
from proxima.sources.raw import ROWS_OF_DATASET

TAGS = ["20260104T000000", "20260111T000000", "20260118T000000"]
# Landing id, tag, file, day of landing, and the homes in it.
LANDINGS = [
    (1, TAGS[0], "a.zip", 1, "abc"), (2, TAGS[0], "b.zip", 1, "d"), (3, TAGS[2], "a.zip", 3, "ab"), (4, TAGS[1], "a.zip", 4, "bcx"),
    (5, TAGS[0], "a.zip", 5, "bcz"), (6, TAGS[2], "a.zip", 6, ""), (7, TAGS[0], "a.zip", 7, "bc"),
]


@pytest.fixture(scope="module")
def raw(spark, small):
    landed = [(i, SALES_DATASET, tag, name, "m.csv", datetime(2026, 3, day)) for i, tag, name, day, _ in LANDINGS]
    rows = [(i, n + 2, str(n), f"{home} Made Up St Toronto, ON", "Annex", "500000", "43.7", "-79.4") for i, *_, homes in LANDINGS for n, home in enumerate(homes)]
    template = RawTables.read(spark, small)
    return RawTables(
        spark.createDataFrame(landed, "landing_id long, dataset string, extract_tag string, file_name string, member_name string, landed_at timestamp_ntz"),
        spark.createDataFrame(rows, "landing_id long, line_no long, row_label string, address string, area_name string, price string, lat string, lng string"),
        template.postal_rows.limit(0), template.facility_locations.limit(0),
    )


def test_replayed_landings_leave_the_current_ones(spark, raw):
    lake, once = Lake.fresh(spark), Lake.fresh(spark)
    stored = replay_landings(lake, raw)
    assert_same_rows(lake.read(SALES_TABLE).toPandas(), store_sales(once, raw).toPandas())
    counts = {r.extract_tag: r.stored_rows for r in stored_rows(raw.landings, stored).collect()}
    assert counts == {TAGS[0]: 3, TAGS[1]: 3, TAGS[2]: 0}


def test_an_emptied_batch_is_flagged(spark):
    batches = spark.createDataFrame([("x", "1", 100), ("x", "2", 0), ("x", "3", 90), ("x", "4", 500), ("y", "1", 0)], "dataset string, extract_tag string, stored_rows long")
    assert {r.check_name: r.ok for r in batch_checks(batches, 0.5, 2.0).collect()} == {"x/1": True, "x/2": False, "x/3": True, "x/4": False, "y/1": False}


@pytest.mark.parametrize("dataset", sorted(ROWS_OF_DATASET))
def test_every_dataset_is_replayed(spark, small, dataset):
    raw = RawTables.read(spark, small)
    landed = raw.current(dataset)
    tag = landed.agg(F.min("extract_tag")).first()[0]
    rows = getattr(raw, ROWS_OF_DATASET[dataset])
    expected = rows.join(landed.where(F.col("extract_tag") == tag), "landing_id", "left_semi")
    assert not expected.isEmpty()
    assert_same_rows(replay_raw_snapshot(spark, small, dataset, tag).toPandas(), expected.toPandas())
