"""Cleaning rules on small rows built here, odd ones included."""

from __future__ import annotations

from proxima.operators.cleaning import clean_facilities, clean_sales, flatten_facilities, quarantined_sales
from proxima.plans.landing_jobs import scan_csv_folder
from proxima.settings import SALES_RAW_COLUMNS

SALES_COLS = "landing_id long, line_no long, extract_tag string, row_label string, address string, area_name string, price string, lat string, lng string"
TAG = "20260104T000000"


def test_sales_rules(spark):
    rows = spark.createDataFrame([
        (1, 2, TAG, "0", "1 A St Toronto, ON", "West", "699000.0", "43.5", "-79.5"),
        (1, 3, TAG, "1", "1 A St Toronto, ON", "West", "699000", "43.5", "-79.5"),
        (1, 4, TAG, "2", "2 B St Toronto, ON", "West", "12.5", "43.5", "-79.5"),
        (1, 5, TAG, "3", "3 C St Toronto, ON", "NA", "1", "43.5", "-79.5"),
        (1, 6, TAG, "4", "4 D St Toronto, ON", "West", "$699,000", "43.5", "-79.5"),
        (1, 7, TAG, "5", "5 E St Toronto, ON", "West", "3100000000", "43.5", "-79.5"),
        (1, 8, TAG, "6", "6 F St Toronto, ON", "West", "1.25e+06", "43.5", "x"),
        (1, 9, TAG, "7", "7 G St toronto, on", "West", "1", "43.5", "-79.5"),
        (1, 10, TAG, "8", "8 H St New Toronto, ON", "West", "-12.5", "43.5", "-79.5"),
    ], SALES_COLS)
    got = sorted((r.property_address, r.price) for r in clean_sales(rows).collect())
    assert got == [("1 A St Toronto, ON", 699000), ("2 B St Toronto, ON", 13), ("8 H St New Toronto, ON", -13)]
    reasons = sorted((r.line_no, r.reason, r.raw_value) for r in quarantined_sales(rows).collect())
    assert reasons == [(6, "bad_price", "$699,000"), (7, "price_out_of_range", "3100000000"), (8, "bad_coordinate", "x")]


def test_facilities_keep_first_complete_occurrence(spark):
    xml = [
        (0, "<Location><LocationID>1</LocationID><LocationName>Alpha</LocationName><Address>1 Rd</Address>"
            "<PostalCode>P1</PostalCode><Facilities><Facility><FacilityID>04</FacilityID><FacilityType>Pool"
            "</FacilityType><FacilityName/><FacilityDisplayName>Outdoor Pool</FacilityDisplayName></Facility>"
            "</Facilities></Location>"),
        (1, "<Location><LocationID>2</LocationID><LocationName>Beta &amp; Co</LocationName><Address>2 Rd</Address>"
            "<PostalCode>NA</PostalCode><Ward>3</Ward><Facilities><Facility><FacilityID>04</FacilityID>"
            "<FacilityType> Rink </FacilityType><FacilityName>R</FacilityName><FacilityDisplayName>Outdoor Rink"
            "</FacilityDisplayName><Notes>n</Notes></Facility></Facilities></Location>"),
        (2, "<Location><LocationID>3</LocationID><Facilities/></Location>"),
    ]
    locs = spark.createDataFrame([(TAG, 9, p, x) for p, x in xml], "extract_tag string, landing_id long, doc_pos long, location_xml string")
    flat = flatten_facilities(locs)
    assert flat.count() == 2
    kept = clean_facilities(flat).collect()
    assert [(r.facility_id, r.facility_type, r.location_name, r.postal_code) for r in kept] == [("04", "Rink", "Beta & Co", "NA")]


def test_records_with_surplus_fields_are_quarantined(spark, tmp_path):
    """The second record has an unquoted comma, put there on purpose, that moves its price."""
    (tmp_path / "sales.csv").write_text(
        "n,address,area,price,lat,lng\n"
        '0,"1 A St Toronto, ON",West,699000,43.5,-79.5\n'
        "1,2 B St Toronto, 5,700000,43.6,-79.6,-79.7\n"
    )
    rows = scan_csv_folder(spark, str(tmp_path), list(SALES_RAW_COLUMNS)).selectExpr("*", "1L as landing_id", f"'{TAG}' as extract_tag")
    assert [r.surplus for r in rows.orderBy("line_no").collect()] == [None, ["-79.7"]]
    assert [r.property_address for r in clean_sales(rows).collect()] == ["1 A St Toronto, ON"]
    assert [(r.line_no, r.reason, r.raw_value) for r in quarantined_sales(rows).collect()] == [(3, "surplus_fields", "-79.7")]
