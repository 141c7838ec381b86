"""Cleaning rules that turn raw landed rows into the three source tables.

Each ``*_checked`` function types the raw text and says, per row, whether it is
incomplete (a null field after missing-value tokens), invalid (a field that
does not type, with a reason) or valid.  The ``clean_*`` functions keep what the
source tables store.  All of it is column expressions plus one de-duplicating
aggregate, so it runs as narrow stages and one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.functions.text import fits_int32, is_decimal, parse_decimal, parse_int32, round_half_away
from proxima.functions.xml import flatten_locations
from proxima.settings import FACILITY_COLUMNS, NULL_TOKENS, POSTAL_PROVINCE, SALES_AREA_TEXT, SURPLUS

SALES_FIELDS = ("address", "area_name", "price", "lat", "lng")
POSTAL_FIELDS = ("postal_code", "city", "province_abbr", "time_zone", "latitude", "longitude")

def _all_present(fields) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in fields])


def _present(c: str) -> F.Column:
    """True when a raw field holds a value: not null and not a missing-value token."""
    return F.col(c).isNotNull() & ~F.col(c).isin(*NULL_TOKENS)


def _fields_fit(rows: DataFrame) -> F.Column:
    """False for a record with surplus fields: its values may have moved to the wrong columns."""
    return F.col(SURPLUS).isNull() if SURPLUS in rows.columns else F.lit(True)


def _checked(rows: DataFrame, complete: F.Column, reason: F.Column, raw_value: F.Column) -> DataFrame:
    """Adds ``status``, ``reason`` and ``raw_value``; surplus fields are a reason of their own."""
    status = F.when(~complete, F.lit("incomplete")).when(reason.isNotNull(), F.lit("invalid")).otherwise(F.lit("valid"))
    reason, raw_value = F.when(complete, reason), F.when(complete & reason.isNotNull(), raw_value)
    if SURPLUS in rows.columns:
        fit = _fields_fit(rows)
        status = F.when(fit, status).otherwise("invalid")
        reason = F.when(fit, reason).otherwise("surplus_fields")
        raw_value = F.when(fit, raw_value).otherwise(F.array_join(SURPLUS, ","))
    return rows.select(*rows.columns, status.alias("status"), reason.alias("reason"), raw_value.alias("raw_value"))


def _sales_rules() -> dict[str, F.Column]:
    """The sales rules as boolean columns over the raw text fields.

    No missing-value token is a decimal number, so the number checks can read
    the raw text directly; keeping each rule a small expression of raw columns
    lets Spark compile the whole filter into one generated function.
    """
    price = parse_decimal(F.col("price"))
    return {
        "complete": reduce(lambda a, b: a & b, [_present(c) for c in SALES_FIELDS]),
        "price_ok": is_decimal(F.col("price")),
        "price_fits": fits_int32(round_half_away(price)),
        "point_ok": is_decimal(F.col("lat")) & is_decimal(F.col("lng")),
    }


def sales_valid(rows: DataFrame) -> DataFrame:
    """Raw sales rows that are complete and type, with their 64-bit values."""
    r = _sales_rules()
    return rows.where(_fields_fit(rows) & r["complete"] & r["price_ok"] & r["price_fits"] & r["point_ok"]).select(
        *rows.columns,
        parse_decimal(F.col("price")).alias("price_value"),
        round_half_away(parse_decimal(F.col("price"))).alias("price_rounded"),
        parse_decimal(F.col("lat")).alias("lat_value"),
        parse_decimal(F.col("lng")).alias("lng_value"),
    )


def sales_checked(rows: DataFrame) -> DataFrame:
    """Raw sales rows with a ``status`` (``incomplete``, ``invalid`` or ``valid``),
    the ``reason`` of an invalid row (``bad_price``, ``price_out_of_range``,
    ``bad_coordinate`` or ``surplus_fields``) and ``raw_value``, the text of its first offending field."""
    r = _sales_rules()
    reason = (
        F.when(~r["price_ok"], F.lit("bad_price"))
        .when(~r["price_fits"], F.lit("price_out_of_range"))
        .when(~r["point_ok"], F.lit("bad_coordinate"))
    )
    raw_value = (
        F.when(~r["price_ok"] | ~r["price_fits"], F.col("price"))
        .when(~is_decimal(F.col("lat")), F.col("lat"))
        .otherwise(F.col("lng"))
    )
    return _checked(rows, r["complete"], reason, raw_value)


def dedupe_sales(valid: DataFrame) -> DataFrame:
    """Distinct valid sales per tag, compared as parsed 64-bit values before rounding."""
    return valid.select(
        "extract_tag", "address", "area_name", "price_value", "price_rounded", "lat_value", "lng_value"
    ).dropDuplicates(["extract_tag", "address", "area_name", "price_value", "lat_value", "lng_value"])


def stored_sales(deduped: DataFrame, area_text: str = SALES_AREA_TEXT) -> DataFrame:
    """The stored columns of de-duplicated sales whose address holds ``area_text``."""
    return deduped.where(F.col("address").contains(area_text)).select(
        F.col("address").alias("property_address"),
        "area_name",
        F.col("price_rounded").cast("int").alias("price"),
        F.col("lat_value").cast("float").alias("latitude"),
        F.col("lng_value").cast("float").alias("longitude"),
        "extract_tag",
    )


def clean_sales(rows: DataFrame, area_text: str = SALES_AREA_TEXT) -> DataFrame:
    """Sales source rows from raw sales rows that carry ``extract_tag``.

    Null tokens become nulls, incomplete and untyped rows go, repeats within a
    tag are removed on their parsed values, and only addresses containing
    ``area_text`` stay.  Prices are rounded half away from zero; coordinates are
    narrowed to 32-bit floats after de-duplication.
    """
    return stored_sales(dedupe_sales(sales_valid(rows)), area_text)


def quarantined_sales(rows: DataFrame) -> DataFrame:
    """Complete raw sales rows that cannot be typed, with the reason and raw text."""
    keep = ["landing_id", "line_no", "reason", "raw_value"] + (["extract_tag"] if "extract_tag" in rows.columns else [])
    return sales_checked(rows).where(F.col("reason").isNotNull()).select(*keep)


def _postal_rules() -> dict[str, F.Column]:
    return {
        "complete": reduce(lambda a, b: a & b, [_present(c) for c in POSTAL_FIELDS]),
        "zone_ok": parse_int32(F.col("time_zone")).isNotNull(),
        "point_ok": is_decimal(F.col("latitude")) & is_decimal(F.col("longitude")),
    }


def postal_checked(rows: DataFrame) -> DataFrame:
    """Raw postal rows with ``status``, ``reason`` and ``raw_value`` as for sales."""
    r = _postal_rules()
    reason = F.when(~r["zone_ok"], F.lit("bad_time_zone")).when(~r["point_ok"], F.lit("bad_coordinate"))
    raw_value = F.when(~r["zone_ok"], F.col("time_zone")).when(
        ~is_decimal(F.col("latitude")), F.col("latitude")
    ).otherwise(F.col("longitude"))
    return _checked(rows, r["complete"], reason, raw_value)


def clean_postal(rows: DataFrame, province: str = POSTAL_PROVINCE) -> DataFrame:
    """Postal source rows: complete, typed rows of one province, no de-duplication.

    Codes keep their case and blanks; coordinates are narrowed to 32-bit floats.
    """
    r = _postal_rules()
    return rows.where(_fields_fit(rows) & r["complete"] & r["zone_ok"] & r["point_ok"] & (F.col("province_abbr") == province)).select(
        "postal_code",
        "city",
        "province_abbr",
        parse_int32(F.col("time_zone")).alias("time_zone"),
        parse_decimal(F.col("latitude")).cast("float").alias("latitude"),
        parse_decimal(F.col("longitude")).cast("float").alias("longitude"),
        "extract_tag",
    )


def quarantined_postal(rows: DataFrame) -> DataFrame:
    """Complete raw postal rows whose time zone or coordinates cannot be typed."""
    keep = ["landing_id", "line_no", "reason", "raw_value"] + (["extract_tag"] if "extract_tag" in rows.columns else [])
    return postal_checked(rows).where(F.col("reason").isNotNull()).select(*keep)


def flatten_facilities(locations: DataFrame) -> DataFrame:
    """One row per Facility child of raw Location rows (``landing_id``, ``doc_pos``,
    ``location_xml``, ``extract_tag``), nothing dropped or merged."""
    return flatten_locations(locations, "location_xml", ["extract_tag", "landing_id", "doc_pos"])


def clean_facilities(flat: DataFrame) -> DataFrame:
    """Facilities source rows from flattened documents.

    Rows with any null field go; then, per document and exact ``facility_id``,
    only the first remaining row in document order (Location position, then
    child position) stays.  The first row is picked with a ``min`` over an
    ordered struct, which aggregates partially before the shuffle, so a very
    common id never gathers into one task.
    """
    complete = flat.where(_all_present(FACILITY_COLUMNS))
    payload = [c for c in FACILITY_COLUMNS if c != "facility_id"]
    first = complete.groupBy("extract_tag", "landing_id", "facility_id").agg(
        F.min(F.struct("doc_pos", "child_pos", *payload)).alias("_first")
    )
    return first.select(
        *[F.col("facility_id") if c == "facility_id" else F.col(f"_first.{c}").alias(c) for c in FACILITY_COLUMNS],
        "extract_tag",
    )
