"""Batch replacement in tag-partitioned tables."""

from __future__ import annotations

from proxima.plans.tables import SALES_SCHEMA, Lake, writing_by_tag

A, B = "20260101T000000", "20260108T000000"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _addresses(lake):
    return sorted(r.property_address for r in lake.read("sales").collect())


def test_replacing_one_tag_leaves_the_others(spark):
    lake = Lake.fresh(spark)
    lake.declare("sales", SALES_SCHEMA)
    lake.replace_batches("sales", _rows(spark, [("a", "x", 1, 1.0, 1.0, A), ("b", "x", 1, 1.0, 1.0, B)]), [A, B])
    lake.replace_batches("sales", _rows(spark, [("c", "x", 1, 1.0, 1.0, B)]), [B])
    assert _addresses(lake) == ["a", "c"]


def test_reloading_a_tag_never_doubles_it(spark):
    lake = Lake.fresh(spark)
    lake.declare("sales", SALES_SCHEMA)
    batch = _rows(spark, [("a", "x", 1, 1.0, 1.0, A), ("a", "x", 1, 1.0, 1.0, A)])
    lake.replace_batches("sales", batch, [A])
    lake.replace_batches("sales", batch, [A])
    assert _addresses(lake) == ["a", "a"]


def test_empty_reload_clears_only_its_tag(spark):
    lake = Lake.fresh(spark)
    lake.declare("sales", SALES_SCHEMA)
    lake.replace_batches("sales", _rows(spark, [("a", "x", 1, 1.0, 1.0, A), ("b", "x", 1, 1.0, 1.0, B)]), [A, B])
    lake.replace_batches("sales", _rows(spark, []), [A])
    assert _addresses(lake) == ["b"]


def test_rows_are_written_by_tag_without_sorting_them(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with writing_by_tag(spark):
        assert int(spark.conf.get(name)) > 1
    assert spark.conf.get(name) == before
