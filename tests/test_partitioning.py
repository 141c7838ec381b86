"""Results do not depend on how many shuffle partitions a session uses."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_query
from proxima.plans import feature_jobs
from proxima.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("name", ["sales_features", "page_by_price", "ranked_closest_all"])
def test_same_result_for_any_partition_count(spark, small, name, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = getattr(feature_jobs, name)(spark, small).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(got, duck_query(small, REFERENCE_SQL[name]))
