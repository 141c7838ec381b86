"""The weekly refresh as an ordered list of restartable steps.

Every step replaces what it writes (a tag's batch or a whole derived table),
so running a step twice leaves the same tables; a refresh that stopped after
any step is finished by running again from that step, or from the start.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.operators.features import address_features, count_view, geocode, home_points, near_tuples
from proxima.plans.feature_jobs import FEATURE_TABLE, features_of_sales
from proxima.plans.load_jobs import (
    FACILITIES_TABLE,
    POSTAL_TABLE,
    SALES_TABLE,
    store_facilities,
    store_postal,
    store_sales,
    stored_rows,
)
from proxima.plans.sources import RawTables
from proxima.plans.tables import Lake
from proxima.settings import FACILITIES_DATASET, NEARBY_KM, POSTAL_DATASET, SALES_DATASET
from proxima.sources.raw import rows_of_landings

NEAR_PAIRS_TABLE = "stg_recreation_proximities"
HOME_POINTS_TABLE = "stg_sale_points"
ADDRESS_TABLE = "dwh_address_features"
STEPS = ("load_sales", "load_postal", "load_facilities", "publish_views", "build_pairs", "build_features")

# Raw rows of all landings, by run tag.
RAW_SALES, RAW_POSTAL, RAW_LOCATIONS = "raw_property_sales", "raw_postal_locations", "raw_recreation_facilities"

# What a logged refresh does: the actions of each step, and the table whose rows count as written.
LOGGED_STEPS = {
    "ingest_property_sales": (("ingest_sales",), RAW_SALES),
    "ingest_postal_locations": (("ingest_postal",), RAW_POSTAL),
    "ingest_recreation_facilities": (("ingest_facilities",), RAW_LOCATIONS),
    "load_property_sales": (("load_sales",), SALES_TABLE),
    "load_postal_locations": (("load_postal",), POSTAL_TABLE),
    "load_recreation_facilities": (("load_facilities",), FACILITIES_TABLE),
    "transform_stg_tables": (("publish_views", "build_pairs"), NEAR_PAIRS_TABLE),
    "transform_dwh_tables": (("build_features",), FEATURE_TABLE),
}


class RunLog:
    """The steps of every refresh of a lake, in a table that is only ever added to."""

    TABLE = "refresh_run_log"
    SCHEMA = T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ])

    def __init__(self, lake: Lake):
        self.lake = lake
        self.run_id = uuid.uuid4().hex
        lake.declare(self.TABLE, self.SCHEMA, partitioned=False)

    @contextmanager
    def step(self, name: str, table: str) -> Iterator[None]:
        """Logs one step, a failed one before its error goes on.

        Rows are those that the step's write of ``table`` reported, none if it
        didn't get that far.
        """
        self.lake.rows_written.pop(table, None)
        started, outcome = datetime.now(timezone.utc), "failed"
        try:
            yield
            outcome = "success"
        finally:
            row = (self.run_id, name, started, datetime.now(timezone.utc), self.lake.rows_written.get(table, 0), outcome)
            self.lake.append(self.TABLE, self.lake.spark.createDataFrame([row], self.SCHEMA).coalesce(1))

    def steps(self) -> DataFrame:
        """The steps of this run."""
        return self.lake.read(self.TABLE).where(F.col("run_id") == self.run_id).drop("run_id")


class StoppedAfter(RuntimeError):
    """Raised when a refresh is asked to stop after a step."""


class Refresh:
    """One refresh of a lake from a folder of landed raw tables."""

    def __init__(self, spark: SparkSession, lake: Lake, raw: RawTables, radius_km: float = NEARBY_KM):
        self.spark = spark
        self.lake = lake
        self.raw = raw
        self.radius_km = radius_km

    def _ingest(self, table: str, rows: DataFrame) -> None:
        raw = rows_of_landings(rows, self.raw.landings)
        raw = raw.select(*[c for c in raw.columns if c != "extract_tag"], "extract_tag")
        self.lake.declare(table, raw.schema)
        self.lake.replace_batches(table, raw, [])

    def ingest_sales(self) -> None:
        """Keep the raw rows of every sales landing, superseded ones included."""
        self._ingest(RAW_SALES, self.raw.sale_rows)

    def ingest_postal(self) -> None:
        self._ingest(RAW_POSTAL, self.raw.postal_rows)

    def ingest_facilities(self) -> None:
        self._ingest(RAW_LOCATIONS, self.raw.facility_locations)

    def load_sales(self) -> None:
        store_sales(self.lake, self.raw)

    def load_postal(self) -> None:
        store_postal(self.lake, self.raw)

    def load_facilities(self) -> None:
        store_facilities(self.lake, self.raw)

    def publish_views(self) -> None:
        """Publish the geocoded facilities by name; the views on pairs and features follow with their tables."""
        geo = geocode(self.lake.read(FACILITIES_TABLE), self.lake.read(POSTAL_TABLE))
        geo.createOrReplaceTempView("stg_recreation_locations")

    def build_pairs(self) -> None:
        """Replace the stored sale points and pair table, distinct tuples within the radius, and publish the count view on it."""
        sales = self.lake.read(SALES_TABLE)
        geo = geocode(self.lake.read(FACILITIES_TABLE), self.lake.read(POSTAL_TABLE))
        self.lake.replace_all(HOME_POINTS_TABLE, home_points(sales))
        self.lake.replace_all(NEAR_PAIRS_TABLE, near_tuples(sales, geo, self.radius_km, homes=self.lake.read(HOME_POINTS_TABLE)))
        count_view(self.lake.read(NEAR_PAIRS_TABLE)).createOrReplaceTempView("dwh_facilities_count")

    def build_features(self) -> None:
        """Replace the per-address and per-sale feature tables in full, from the stored points and pairs."""
        sales = self.lake.read(SALES_TABLE)
        geo = geocode(self.lake.read(FACILITIES_TABLE), self.lake.read(POSTAL_TABLE))
        near, homes = self.lake.read(NEAR_PAIRS_TABLE), self.lake.read(HOME_POINTS_TABLE)
        self.lake.replace_all(ADDRESS_TABLE, address_features(sales, geo, radius_km=self.radius_km, near=near, homes=homes))
        features = self.lake.read(ADDRESS_TABLE)
        self.lake.replace_all(FEATURE_TABLE, features_of_sales(sales.select("property_address", "price"), features))
        features.select("property_address", *[c for c in features.columns if c.endswith("_proximity")]).createOrReplaceTempView("dwh_facilities_closest")

    def run(self, start: str = STEPS[0], stop_after: str | None = None) -> DataFrame:
        """Run the steps from ``start``; ``stop_after`` ends the run early."""
        for step in STEPS[STEPS.index(start):]:
            getattr(self, step)()
            if step == stop_after:
                raise StoppedAfter(step)
        return self.lake.read(FEATURE_TABLE)

    def run_logged(self) -> RunLog:
        """Run the whole refresh and log its steps."""
        log = RunLog(self.lake)
        for step, (actions, table) in LOGGED_STEPS.items():
            with log.step(step, table):
                for action in actions:
                    getattr(self, action)()
        return log


def refresh_run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The steps of one whole refresh: when each ran, the rows it stored and how it ended."""
    return Refresh(spark, Lake.fresh(spark), RawTables.read(spark, sf_dir)).run_logged().steps()


def refresh_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole refresh: load three source tables, publish views, build the
    pair and feature tables; running it again leaves every table unchanged."""
    return Refresh(spark, Lake.fresh(spark), RawTables.read(spark, sf_dir)).run()


def restart_refresh_after_stop(spark: SparkSession, sf_dir: str, stop_after: str = "load_facilities") -> DataFrame:
    """A refresh stopped after a step, then started again from that step."""
    lake = Lake.fresh(spark)
    refresh = Refresh(spark, lake, RawTables.read(spark, sf_dir))
    try:
        refresh.run(stop_after=stop_after)
    except StoppedAfter as stopped:
        return refresh.run(start=str(stopped))
    return lake.read(FEATURE_TABLE)


def row_count_threshold_check(spark: SparkSession, sf_dir: str, min_share: float = 0.5,
                              max_share: float = 2.0) -> DataFrame:
    """After a refresh, compare stored and output row counts with expectations.

    One row per check: what was counted, its rows, the expected rows and whether the
    count is ok.  Every landed run tag of every dataset is expected to hold about as
    many rows as the median batch of that dataset that has any, between ``min_share``
    and ``max_share`` times as many; so a tag whose batch was emptied is not ok.  The
    feature table must hold exactly the stored sales rows, and the pair table must
    not be empty when there are sales.
    """
    lake, raw = Lake.fresh(spark), RawTables.read(spark, sf_dir)
    Refresh(spark, lake, raw).run()
    tables = {SALES_DATASET: SALES_TABLE, POSTAL_DATASET: POSTAL_TABLE, FACILITIES_DATASET: FACILITIES_TABLE}
    batches = stored_rows(raw.landings, {dataset: lake.read(table) for dataset, table in tables.items()})
    return batch_checks(batches, min_share, max_share).unionByName(_table_checks(lake))


def batch_checks(batches: DataFrame, min_share: float, max_share: float) -> DataFrame:
    """Whether each dataset's batches (``dataset``, ``extract_tag``, ``stored_rows``) are of a usual size."""
    usual = batches.where("stored_rows > 0").groupBy("dataset").agg(F.percentile_approx("stored_rows", 0.5).alias("usual"))
    rows, expected = F.col("stored_rows"), F.coalesce("usual", F.lit(0))
    return batches.join(usual, "dataset", "left").select(
        F.concat_ws("/", "dataset", "extract_tag").alias("check_name"), rows.alias("rows"), expected.alias("expected_rows"),
        ((rows > 0) & rows.between(expected * min_share, expected * max_share)).alias("ok"),
    )


def _table_checks(lake: Lake) -> DataFrame:
    sales_rows, feature_rows, pair_rows = (lake.read(t).count() for t in (SALES_TABLE, FEATURE_TABLE, NEAR_PAIRS_TABLE))
    return lake.spark.createDataFrame(
        [(FEATURE_TABLE, feature_rows, sales_rows, feature_rows == sales_rows),
         (NEAR_PAIRS_TABLE, pair_rows, 1, pair_rows > 0 or sales_rows == 0)],
        "check_name string, rows long, expected_rows long, ok boolean",
    )
