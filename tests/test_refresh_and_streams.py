"""Refreshes and streams that stop part way, and tables whose replacement fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from proxima.plans.refresh import ADDRESS_TABLE, FEATURE_TABLE, STEPS, Refresh, StoppedAfter
from proxima.plans.load_jobs import SALES_TABLE
from proxima.plans.sources import RawTables
from proxima.plans.tables import Lake
from proxima.settings import DECIMAL_PATTERN


def test_failed_replacement_keeps_the_old_rows(spark):
    lake = Lake.fresh(spark)
    lake.replace_all("numbers", spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        lake.replace_all("numbers", spark.range(9).select(F.raise_error(F.lit("on purpose")).cast("long").alias("id")))
    assert lake.read("numbers").count() == 3
    lake.replace_all("numbers", lake.read("numbers").where("id > 0"))
    assert [r.id for r in lake.read("numbers").orderBy("id").collect()] == [1, 2]


def test_closest_view_has_one_row_per_address(spark, small):
    lake = Lake.fresh(spark)
    spark.createDataFrame([("other work",)], "note string").createOrReplaceTempView("stg_recreation_locations")
    refresh = Refresh(spark, lake, RawTables.read(spark, small))
    with pytest.raises(StoppedAfter):
        refresh.run(stop_after="build_pairs")
    features = refresh.run(start=STEPS[-1])
    addresses = lake.read(SALES_TABLE).select("property_address").distinct().count()
    assert spark.table("dwh_facilities_closest").count() == lake.read(ADDRESS_TABLE).count() == addresses
    assert features.count() == lake.read(SALES_TABLE).count() == lake.read(FEATURE_TABLE).count()


def test_a_number_with_a_line_break_is_no_number(spark):
    found = spark.createDataFrame([("12.5",), ("12.5\n",), ("1e3",)], "x string").where(F.col("x").rlike(DECIMAL_PATTERN))
    assert sorted(r.x for r in found.collect()) == ["12.5", "1e3"]
