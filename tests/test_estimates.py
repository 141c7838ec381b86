"""Approximate jobs stay inside their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from proxima.plans import audit_jobs, feature_jobs
from proxima.plans.context import Inputs


def test_distinct_addresses_estimate(spark, small):
    got = {r.extract_tag: r.approx_addresses for r in audit_jobs.approx_distinct_addresses_by_tag(spark, small).collect()}
    exact = {r.extract_tag: r.n for r in Inputs(spark, small).sales.groupBy("extract_tag")
             .agg(F.count_distinct("property_address").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for tag, n in exact.items():
        if n < 1000:
            assert got[tag] == n
        else:
            assert abs(got[tag] - n) <= 0.02 * n


def test_closest_estimate_within_fifty_metres(spark, small):
    approx = {r.property_address: r for r in feature_jobs.approx_closest_distance(spark, small).collect()}
    exact = {r.property_address: r for r in feature_jobs.facilities_closest_view(spark, small).collect()}
    assert approx.keys() == exact.keys()
    for address, row in exact.items():
        for col in ("sport_field_proximity", "outdoor_pool_proximity", "outdoor_rink_proximity", "outdoor_track_proximity"):
            a, e = approx[address][col], row[col]
            assert (a is None) == (e is None)
            if e is not None:
                assert abs(a - e) <= 0.05


def test_price_deciles_are_prices_of_their_group(spark, small):
    q = feature_jobs.approx_price_quantiles_by_count(spark, small).collect()
    summary = {(r.facility_category, r.nearby): r for r in feature_jobs.price_by_nearby_count(spark, small).collect()}
    for r in q:
        s = summary[(r.facility_category, r.nearby)]
        assert r.sales == s.sales
        assert s.min_price <= r.price_p10 <= r.price_p50 <= r.price_p90 <= s.max_price
        assert not math.isnan(r.price_p50)
