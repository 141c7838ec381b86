"""Fixed values of the proximity feature model.

Everything a caller may want to change is a function parameter elsewhere; the
values here are the defaults and the text constants that results depend on.
"""

from __future__ import annotations

# Mean Earth radius in km used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Radius, in km, under which a site counts as nearby (strictly below).
NEARBY_KM = 1.0

# The four facility categories (display names, matched exactly) that get
# pivoted feature columns, in output order.
FEATURE_CATEGORIES = ("Sport Field", "Outdoor Pool", "Outdoor Rink", "Outdoor Track")

# Dataset names used in the landings table.
SALES_DATASET = "property-sales"
POSTAL_DATASET = "postal-locations"
FACILITIES_DATASET = "recreation-facilities"

# Text that counts as a missing value in the raw CSV fields (the pandas
# default missing-value tokens plus "None").
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A plain decimal number: optional sign, digits with an optional point,
# optional exponent, and nothing else.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A plain integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Address text a sale must contain to be kept (case-sensitive).
SALES_AREA_TEXT = "Toronto, ON"

# Province a postal row must have to be kept.
POSTAL_PROVINCE = "ON"

# Header of the sales CSV member, and the stored name of each column. The
# first, unnamed column is a row counter that is dropped.
SALES_CSV_HEADER = ("", "Address", "AreaName", "Price ($)", "lat", "lng")
SALES_RAW_COLUMNS = ("row_label", "address", "area_name", "price", "lat", "lng")

# Header of the postal-code CSV member; stored names are the lower-cased header.
POSTAL_CSV_HEADER = ("POSTAL_CODE", "CITY", "PROVINCE_ABBR", "TIME_ZONE", "LATITUDE", "LONGITUDE")
POSTAL_RAW_COLUMNS = tuple(h.lower() for h in POSTAL_CSV_HEADER)

# XML element names under Location and Facility, and the stored column of each.
LOCATION_FIELDS = {
    "LocationID": "location_id",
    "LocationName": "location_name",
    "Address": "location_address",
    "PostalCode": "postal_code",
}
FACILITY_FIELDS = {
    "FacilityID": "facility_id",
    "FacilityType": "facility_type",
    "FacilityName": "facility_name",
    "FacilityDisplayName": "facility_display_name",
}

# Column order of the stored facilities table.
FACILITY_COLUMNS = (
    "facility_id",
    "facility_type",
    "facility_name",
    "facility_display_name",
    "location_id",
    "location_address",
    "location_name",
    "postal_code",
)


def category_prefix(category: str) -> str:
    """Column prefix for a category: 'Outdoor Pool' -> 'outdoor_pool'."""
    return "_".join(category.lower().split())

#: Column of landed CSV rows with the fields that a record has beyond the named ones.
SURPLUS = "surplus"
