"""Parsing of facilities XML: one Location element per value, facilities nested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxima.settings import FACILITY_FIELDS, LOCATION_FIELDS

FACILITY_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in FACILITY_FIELDS])

# Declaring Facility as an array makes a single child a one-element list and
# <Facilities/> a null list; elements not named here (Ward, Notes) are ignored.
LOCATION_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in LOCATION_FIELDS]
    + [T.StructField("Facilities", T.StructType([T.StructField("Facility", T.ArrayType(FACILITY_SCHEMA))]))]
)

# Element text is trimmed of surrounding white space and entities are decoded
# by the parser; an empty element reads as null, and 'NA' stays text.
XML_OPTIONS = {"nullValue": "", "ignoreSurroundingSpaces": "true", "mode": "PERMISSIVE"}


def parse_location(xml_text: Column) -> Column:
    """Struct of one <Location> element's fields with its facilities as an array."""
    return F.from_xml(xml_text, LOCATION_SCHEMA, XML_OPTIONS)


def flatten_locations(df: DataFrame, xml_column: str, carry: list[str]) -> DataFrame:
    """One row per Facility child of each Location element, before any cleaning.

    Keeps ``carry`` columns, adds ``child_pos`` (0-based among the element's
    Facility children), the four facility fields and the four location fields.
    A Location with no children yields no row.
    """
    parsed = df.select(*carry, parse_location(F.col(xml_column)).alias("_loc"))
    exploded = parsed.select(
        *carry,
        *[F.col(f"_loc.{src}").alias(dst) for src, dst in LOCATION_FIELDS.items()],
        F.posexplode(F.col("_loc.Facilities.Facility")).alias("child_pos", "_fac"),
    )
    return exploded.select(
        *carry,
        "child_pos",
        *[F.col(f"_fac.{src}").alias(dst) for src, dst in FACILITY_FIELDS.items()],
        *LOCATION_FIELDS.values(),
    )
