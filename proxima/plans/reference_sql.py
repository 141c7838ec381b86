"""Plain SQL statements of what the main jobs return, for cross-checking.

Each constant is one standalone SELECT over the raw tables registered as
views named ``landings``, ``sale_rows``, ``postal_rows`` and
``facility_locations``.  They are written in portable SQL (run with DuckDB in
the tests), state the rules directly -- including the full pair table that the
Spark jobs never form -- and share building blocks through the ``WITH``
clauses below.
"""

from __future__ import annotations

from proxima.settings import DECIMAL_PATTERN, INTEGER_PATTERN, NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nul(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{DECIMAL_PATTERN}') THEN TRY_CAST({c} AS DOUBLE) END"


_CURRENT = """
current_landings AS (
  SELECT landing_id, dataset, extract_tag FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, extract_tag, file_name
                                 ORDER BY landed_at DESC, landing_id DESC) AS rn
    FROM landings) WHERE rn = 1)"""

_SALES = f"""
sale_text AS (
  SELECT c.extract_tag, r.landing_id, r.line_no,
         {_nul('address')}, {_nul('area_name')}, {_nul('price')}, {_nul('lat')}, {_nul('lng')}
  FROM sale_rows r JOIN current_landings c ON r.landing_id = c.landing_id AND c.dataset = 'property-sales'),
sale_typed AS (
  SELECT *, {_dec('price')} AS pv, {_dec('lat')} AS latv, {_dec('lng')} AS lngv
  FROM sale_text
  WHERE address IS NOT NULL AND area_name IS NOT NULL AND price IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL),
sale_valid AS (
  SELECT * FROM sale_typed
  WHERE pv IS NOT NULL AND round(pv) BETWEEN -2147483648 AND 2147483647 AND latv IS NOT NULL AND lngv IS NOT NULL),
sales AS (
  SELECT address AS property_address, area_name, CAST(round(pv) AS INTEGER) AS price,
         CAST(latv AS FLOAT) AS latitude, CAST(lngv AS FLOAT) AS longitude, extract_tag
  FROM (SELECT DISTINCT extract_tag, address, area_name, pv, latv, lngv FROM sale_valid)
  WHERE contains(address, 'Toronto, ON'))"""

_POSTAL_FIELDS = ("postal_code", "city", "province_abbr", "time_zone", "latitude", "longitude")

_POSTAL = f"""
postal_text AS (
  SELECT c.extract_tag, {', '.join(_nul(f) for f in _POSTAL_FIELDS)}
  FROM postal_rows r JOIN current_landings c ON r.landing_id = c.landing_id AND c.dataset = 'postal-locations'),
postal AS (
  SELECT postal_code, city, province_abbr, CAST(time_zone AS INTEGER) AS time_zone,
         CAST({_dec('latitude')} AS FLOAT) AS latitude, CAST({_dec('longitude')} AS FLOAT) AS longitude, extract_tag
  FROM postal_text
  WHERE {' AND '.join(f + ' IS NOT NULL' for f in _POSTAL_FIELDS)}
    AND province_abbr = 'ON'
    AND regexp_matches(time_zone, '{INTEGER_PATTERN}') AND TRY_CAST(time_zone AS INTEGER) IS NOT NULL
    AND {_dec('latitude')} IS NOT NULL AND {_dec('longitude')} IS NOT NULL)"""


def _xml_text(expr: str) -> str:
    """Decode the five predefined entities, trim white space, empty -> NULL."""
    decoded = expr
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")):
        decoded = f"replace({decoded}, '{ent}', '{ch}')"
    return f"NULLIF(trim({decoded}, ' ' || chr(9) || chr(10) || chr(13)), '')"


def _xml_field(src: str, tag: str) -> str:
    return _xml_text(f"regexp_extract({src}, '<{tag}>([^<]*)</{tag}>', 1)")


_FACILITIES = f"""
location_rows AS (
  SELECT c.extract_tag, f.landing_id, f.doc_pos, f.location_xml
  FROM facility_locations f JOIN current_landings c
    ON f.landing_id = c.landing_id AND c.dataset = 'recreation-facilities'),
facility_children AS (
  SELECT extract_tag, landing_id, doc_pos,
         {_xml_field("regexp_replace(location_xml, '(?s)<Facilities>.*', '')", 'LocationID')} AS location_id,
         {_xml_field("regexp_replace(location_xml, '(?s)<Facilities>.*', '')", 'LocationName')} AS location_name,
         {_xml_field("regexp_replace(location_xml, '(?s)<Facilities>.*', '')", 'Address')} AS location_address,
         {_xml_field("regexp_replace(location_xml, '(?s)<Facilities>.*', '')", 'PostalCode')} AS postal_code,
         regexp_extract_all(location_xml, '(?s)<Facility>(.*?)</Facility>', 1) AS children
  FROM location_rows),
flat_facilities AS (
  SELECT extract_tag, landing_id, doc_pos, CAST(child_pos AS INTEGER) AS child_pos,
         {_xml_field('child', 'FacilityID')} AS facility_id,
         {_xml_field('child', 'FacilityType')} AS facility_type,
         {_xml_field('child', 'FacilityName')} AS facility_name,
         {_xml_field('child', 'FacilityDisplayName')} AS facility_display_name,
         location_id, location_name, location_address, postal_code
  FROM (SELECT *, unnest(children) AS child, unnest(range(len(children))) AS child_pos
        FROM facility_children)),
facilities AS (
  SELECT facility_id, facility_type, facility_name, facility_display_name, location_id, location_address,
         location_name, postal_code, extract_tag
  FROM (SELECT *, row_number() OVER (PARTITION BY landing_id, facility_id ORDER BY doc_pos, child_pos) AS rn
        FROM flat_facilities
        WHERE facility_id IS NOT NULL AND facility_type IS NOT NULL AND facility_name IS NOT NULL
          AND facility_display_name IS NOT NULL AND location_id IS NOT NULL AND location_address IS NOT NULL
          AND location_name IS NOT NULL AND postal_code IS NOT NULL)
  WHERE rn = 1)"""

_GEOCODED = """
geocoded AS (
  SELECT f.facility_id, f.facility_type, f.facility_name, f.facility_display_name, f.location_id,
         f.location_address, f.location_name, f.postal_code, p.latitude, p.longitude
  FROM facilities f JOIN postal p ON f.postal_code = p.postal_code)"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    p1, p2 = f"radians(CAST({lat1} AS DOUBLE))", f"radians(CAST({lat2} AS DOUBLE))"
    dp = f"sin(({p2} - {p1}) / 2)"
    dl = f"sin((radians(CAST({lon2} AS DOUBLE)) - radians(CAST({lon1} AS DOUBLE))) / 2)"
    h = f"({dp} * {dp} + cos({p1}) * cos({p2}) * {dl} * {dl})"
    return f"2 * 6371.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END))"


_PAIRS = f"""
proximities AS (
  SELECT DISTINCT s.property_address, g.location_name AS facility_location,
         g.facility_display_name AS facility_category, g.facility_type,
         {_haversine('s.latitude', 's.longitude', 'g.latitude', 'g.longitude')} AS facility_proximity
  FROM sales s CROSS JOIN geocoded g)"""

_CATS = (("Sport Field", "sport_field"), ("Outdoor Pool", "outdoor_pool"),
         ("Outdoor Rink", "outdoor_rink"), ("Outdoor Track", "outdoor_track"))

_VIEWS = f"""
count_view AS (
  SELECT property_address,
         {', '.join(f"SUM(CASE WHEN facility_category = '{c}' THEN 1 END) AS {p}_count" for c, p in _CATS)}
  FROM proximities WHERE facility_proximity < 1 GROUP BY property_address),
closest_view AS (
  SELECT property_address,
         {', '.join(f"MIN(CASE WHEN facility_category = '{c}' THEN facility_proximity END) AS {p}_proximity" for c, p in _CATS)}
  FROM proximities GROUP BY property_address),
features AS (
  SELECT s.property_address, s.price AS sales_price,
         {', '.join(f"CAST(COALESCE(n.{p}_count, 0) AS INTEGER) AS {p}_nearby" for _, p in _CATS)},
         {', '.join(f"c.{p}_proximity" for _, p in _CATS)}
  FROM sales s LEFT JOIN count_view n ON s.property_address = n.property_address
               LEFT JOIN closest_view c ON s.property_address = c.property_address)"""


def _with(*blocks: str) -> str:
    return "WITH" + ",".join(blocks)


SALES_SOURCE_SQL = _with(_CURRENT, _SALES) + "\nSELECT * FROM sales"

POSTAL_SOURCE_SQL = _with(_CURRENT, _POSTAL) + "\nSELECT * FROM postal"

FACILITIES_SOURCE_SQL = _with(_CURRENT, _FACILITIES) + "\nSELECT * FROM facilities"

FLAT_FACILITIES_SQL = _with(_CURRENT, _FACILITIES) + """
SELECT extract_tag, doc_pos, child_pos, facility_id, facility_type, facility_name, facility_display_name,
       location_id, location_name, location_address, postal_code FROM flat_facilities"""

GEOCODED_FACILITIES_SQL = _with(_CURRENT, _POSTAL, _FACILITIES, _GEOCODED) + "\nSELECT * FROM geocoded"

_ALL = (_CURRENT, _SALES, _POSTAL, _FACILITIES, _GEOCODED, _PAIRS, _VIEWS)

FACILITIES_COUNT_VIEW_SQL = _with(*_ALL) + "\nSELECT * FROM count_view"

FACILITIES_CLOSEST_VIEW_SQL = _with(*_ALL) + "\nSELECT * FROM closest_view"

SALES_FEATURES_SQL = _with(*_ALL) + "\nSELECT * FROM features"

PAGE_BY_PRICE_SQL = _with(*_ALL) + """
SELECT property_address, sales_price, outdoor_pool_nearby, outdoor_pool_proximity FROM features
ORDER BY sales_price DESC NULLS FIRST, property_address ASC NULLS LAST, outdoor_pool_nearby ASC NULLS LAST,
         outdoor_pool_proximity ASC NULLS LAST
LIMIT 5 OFFSET 500"""

COUNT_BY_CATEGORY_LONG_SQL = _with(*_ALL) + """
SELECT property_address, facility_category, COUNT(*) AS nearby FROM proximities
WHERE facility_proximity < 1 GROUP BY property_address, facility_category"""

PAIRS_WITHIN_RADIUS_SQL = _with(_CURRENT, _SALES, _POSTAL, _FACILITIES, _GEOCODED) + f"""
, points AS (SELECT DISTINCT property_address, latitude, longitude FROM sales),
sites AS (SELECT DISTINCT location_name, facility_display_name, facility_type, latitude, longitude FROM geocoded),
pairs AS (
  SELECT p.property_address, p.latitude AS sale_latitude, p.longitude AS sale_longitude,
         s.location_name AS facility_location, s.facility_display_name AS facility_category, s.facility_type,
         s.latitude AS site_latitude, s.longitude AS site_longitude,
         {_haversine('p.latitude', 'p.longitude', 's.latitude', 's.longitude')} AS distance_km
  FROM points p CROSS JOIN sites s)
SELECT * FROM pairs WHERE distance_km < 1"""

MULTI_RADIUS_COUNTS_SQL = _with(*_ALL) + f"""
SELECT a.property_address, r.radius_km,
       {', '.join(f"COUNT(CASE WHEN x.facility_category = '{c}' AND x.facility_proximity < r.radius_km THEN 1 END) AS {p}_nearby" for c, p in _CATS)}
FROM (SELECT DISTINCT property_address FROM sales) a
CROSS JOIN (SELECT unnest([1, 2, 5]) AS radius_km) r
LEFT JOIN proximities x ON x.property_address = a.property_address
GROUP BY a.property_address, r.radius_km"""

RANKED_CLOSEST_ALL_SQL = _with(*_ALL) + """
SELECT property_address, facility_category, CAST(closest_rank AS INTEGER) AS closest_rank,
       facility_location, facility_type, facility_proximity
FROM (SELECT *, row_number() OVER (PARTITION BY property_address, facility_category
                                   ORDER BY facility_proximity NULLS LAST, facility_location, facility_type) AS closest_rank
      FROM proximities
      WHERE facility_category IN ('Sport Field', 'Outdoor Pool', 'Outdoor Rink', 'Outdoor Track'))
WHERE closest_rank <= 3"""

BATCH_QUALITY_REPORT_SQL = _with(_CURRENT, _SALES) + """
, tags AS (SELECT DISTINCT extract_tag FROM landings WHERE dataset = 'property-sales'),
raw AS (SELECT extract_tag, COUNT(*) AS raw_rows FROM sale_text GROUP BY 1),
complete AS (SELECT extract_tag, COUNT(*) AS complete_rows FROM sale_typed GROUP BY 1),
valid AS (SELECT extract_tag, COUNT(*) AS valid_rows FROM sale_valid GROUP BY 1),
dist AS (SELECT extract_tag, COUNT(*) AS distinct_rows,
                COUNT(CASE WHEN contains(address, 'Toronto, ON') THEN 1 END) AS stored_rows
         FROM (SELECT DISTINCT extract_tag, address, area_name, pv, latv, lngv FROM sale_valid) GROUP BY 1)
SELECT t.extract_tag,
       COALESCE(raw_rows, 0) AS raw_rows,
       COALESCE(raw_rows, 0) - COALESCE(complete_rows, 0) AS incomplete_rows,
       COALESCE(complete_rows, 0) - COALESCE(valid_rows, 0) AS invalid_rows,
       COALESCE(valid_rows, 0) - COALESCE(distinct_rows, 0) AS duplicate_rows,
       COALESCE(distinct_rows, 0) - COALESCE(stored_rows, 0) AS outside_rows,
       COALESCE(stored_rows, 0) AS stored_rows
FROM tags t LEFT JOIN raw USING (extract_tag) LEFT JOIN complete USING (extract_tag)
            LEFT JOIN valid USING (extract_tag) LEFT JOIN dist USING (extract_tag)"""

ADDRESS_MULTI_COORDINATE_SQL = _with(_CURRENT, _SALES) + """
SELECT property_address, COUNT(DISTINCT (latitude, longitude)) AS points, COUNT(*) AS sale_rows,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM sales GROUP BY property_address HAVING COUNT(DISTINCT (latitude, longitude)) > 1"""

POSTAL_CODE_MULTI_LOCATION_SQL = _with(_CURRENT, _POSTAL) + """
SELECT postal_code, COUNT(DISTINCT (latitude, longitude)) AS points, COUNT(*) AS postal_rows,
       COUNT(DISTINCT city) AS cities
FROM postal GROUP BY postal_code HAVING COUNT(DISTINCT (latitude, longitude)) > 1"""

UNMATCHED_FACILITY_POSTAL_CODES_SQL = _with(_CURRENT, _POSTAL, _FACILITIES) + """
SELECT postal_code, COUNT(*) AS facilities, COUNT(DISTINCT location_id) AS locations
FROM facilities f WHERE NOT EXISTS (SELECT 1 FROM postal p WHERE p.postal_code = f.postal_code)
GROUP BY postal_code"""

DUPLICATE_FACILITY_IDS_SQL = _with(_CURRENT, _FACILITIES) + """
SELECT extract_tag, facility_id, COUNT(*) AS occurrences, COUNT(DISTINCT location_id) AS locations,
       MIN(doc_pos) AS first_doc_pos
FROM flat_facilities WHERE facility_id IS NOT NULL
GROUP BY extract_tag, facility_id HAVING COUNT(*) > 1"""

NULL_TOKEN_PROFILE_SQL = _with(_CURRENT) + f"""
, rows AS (SELECT c.extract_tag, r.* FROM sale_rows r JOIN current_landings c
           ON r.landing_id = c.landing_id AND c.dataset = 'property-sales'),
long AS (
  SELECT extract_tag, 'address' AS column_name, address AS value FROM rows UNION ALL
  SELECT extract_tag, 'area_name', area_name FROM rows UNION ALL
  SELECT extract_tag, 'price', price FROM rows UNION ALL
  SELECT extract_tag, 'lat', lat FROM rows UNION ALL
  SELECT extract_tag, 'lng', lng FROM rows)
SELECT extract_tag, column_name, value AS token, COUNT(*) AS occurrences FROM long
WHERE value IS NULL OR value IN ({_TOKENS})
GROUP BY extract_tag, column_name, value"""

QUARANTINE_SALE_ROWS_SQL = _with(_CURRENT, _SALES) + f"""
, checked AS (
  SELECT landing_id, line_no, price, lat, lng, pv, latv, lngv FROM sale_typed)
SELECT landing_id, line_no,
       CASE WHEN pv IS NULL THEN 'bad_price'
            WHEN round(pv) NOT BETWEEN -2147483648 AND 2147483647 THEN 'price_out_of_range'
            ELSE 'bad_coordinate' END AS reason,
       CASE WHEN pv IS NULL OR round(pv) NOT BETWEEN -2147483648 AND 2147483647 THEN price
            WHEN latv IS NULL THEN lat ELSE lng END AS raw_value
FROM checked
WHERE pv IS NULL OR round(pv) NOT BETWEEN -2147483648 AND 2147483647 OR latv IS NULL OR lngv IS NULL"""

SITE_DEMAND_WITHIN_RADIUS_SQL = _with(_CURRENT, _SALES, _POSTAL, _FACILITIES, _GEOCODED) + f"""
, points AS (SELECT DISTINCT property_address, latitude, longitude FROM sales),
sites AS (SELECT DISTINCT location_name AS facility_location, facility_display_name AS facility_category,
                 facility_type, latitude AS site_latitude, longitude AS site_longitude FROM geocoded),
near AS (
  SELECT s.*, p.property_address, p.latitude, p.longitude
  FROM sites s JOIN points p
    ON {_haversine('p.latitude', 'p.longitude', 's.site_latitude', 's.site_longitude')} < 1)
SELECT s.facility_location, s.facility_category, s.facility_type, s.site_latitude, s.site_longitude,
       COUNT(DISTINCT n.property_address) AS addresses,
       COUNT(DISTINCT CASE WHEN n.property_address IS NOT NULL
                           THEN (n.property_address, n.latitude, n.longitude) END) AS points
FROM sites s LEFT JOIN near n
  ON s.facility_location = n.facility_location AND s.facility_category = n.facility_category
 AND s.facility_type = n.facility_type AND s.site_latitude = n.site_latitude AND s.site_longitude = n.site_longitude
GROUP BY ALL"""

PRICE_CHANGE_BY_ADDRESS_SQL = _with(_CURRENT, _SALES) + """
, span AS (SELECT property_address, MIN(extract_tag) AS first_tag, MAX(extract_tag) AS last_tag
           FROM sales GROUP BY property_address HAVING COUNT(DISTINCT extract_tag) >= 2),
prices AS (
  SELECT s.property_address, first_tag, last_tag,
         MIN(CASE WHEN extract_tag = first_tag THEN price END) AS first_price,
         MIN(CASE WHEN extract_tag = last_tag THEN price END) AS last_price
  FROM sales s JOIN span USING (property_address) GROUP BY ALL)
SELECT *, CAST(last_price AS BIGINT) - first_price AS price_change FROM prices WHERE first_price <> last_price"""

_POINT_MINIMA = f"""
, points AS (SELECT DISTINCT property_address, latitude, longitude FROM sales),
point_minima AS (
  SELECT p.property_address, p.latitude, p.longitude,
         {', '.join(f"MIN(CASE WHEN g.facility_display_name = '{c}' THEN {_haversine('p.latitude', 'p.longitude', 'g.latitude', 'g.longitude')} END) AS {p}_proximity" for c, p in _CATS)}
  FROM points p CROSS JOIN geocoded g GROUP BY ALL)"""

_DIMENSION = f"""
, dimension AS (
  SELECT a.property_address,
         {', '.join(f"CAST(COALESCE(n.{p}_count, 0) AS INTEGER) AS {p}_nearby" for _, p in _CATS)},
         {', '.join(f"c.{p}_proximity" for _, p in _CATS)}
  FROM (SELECT DISTINCT property_address FROM sales) a
  LEFT JOIN count_view n ON a.property_address = n.property_address
  LEFT JOIN closest_view c ON a.property_address = c.property_address)"""

NEAREST_K_FACILITIES_SQL = _with(*_ALL) + """
, busiest AS (SELECT property_address FROM sales GROUP BY property_address
              ORDER BY COUNT(*) DESC, property_address ASC LIMIT 1)
SELECT facility_location, facility_type, facility_proximity FROM proximities
WHERE property_address = (SELECT property_address FROM busiest) AND facility_category = 'Outdoor Rink'
ORDER BY facility_proximity NULLS LAST, facility_location, facility_type
LIMIT 5"""

EXPANDING_RADIUS_CLOSEST_SQL = _with(_CURRENT, _SALES, _POSTAL, _FACILITIES, _GEOCODED) + _POINT_MINIMA + """
SELECT * FROM point_minima"""

K_NEAREST_SITES_PER_POINT_SQL = _with(_CURRENT, _SALES, _POSTAL, _FACILITIES, _GEOCODED) + f"""
, points AS (SELECT DISTINCT property_address, latitude, longitude FROM sales),
sites AS (SELECT DISTINCT location_name, facility_display_name, facility_type, latitude, longitude FROM geocoded),
ranked AS (
  SELECT p.property_address, p.latitude, p.longitude, s.location_name AS facility_location,
         s.facility_display_name AS facility_category, s.facility_type,
         {_haversine('p.latitude', 'p.longitude', 's.latitude', 's.longitude')} AS distance_km,
         s.latitude AS site_lat, s.longitude AS site_lon
  FROM points p CROSS JOIN sites s)
SELECT property_address, latitude, longitude, CAST(site_rank AS INTEGER) AS site_rank, facility_location,
       facility_category, facility_type, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY property_address, latitude, longitude
                                   ORDER BY distance_km NULLS LAST, facility_location, facility_category,
                                            facility_type, site_lat, site_lon) AS site_rank FROM ranked)
WHERE site_rank <= 5"""

ADDRESS_PROXIMITY_DIMENSION_SQL = _with(*_ALL) + _DIMENSION + "\nSELECT * FROM dimension"

APPROX_NEARBY_COUNTS_SQL = _with(*_ALL) + f"""
SELECT a.property_address,
       {', '.join(f"CAST(COALESCE(n.{p}_count, 0) AS BIGINT) AS {p}_nearby" for _, p in _CATS)}
FROM (SELECT DISTINCT property_address FROM sales) a LEFT JOIN count_view n USING (property_address)"""

PRICE_BY_NEARBY_COUNT_SQL = _with(*_ALL) + "\nSELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS facility_category, {p}_nearby AS nearby, COUNT(*) AS sales, AVG(sales_price) AS avg_price, "
    f"MIN(sales_price) AS min_price, MAX(sales_price) AS max_price FROM features GROUP BY {p}_nearby"
    for c, p in _CATS) + ")"

AREA_FACILITY_COVERAGE_SQL = _with(*_ALL) + _DIMENSION + f"""
SELECT s.area_name, COUNT(*) AS sales,
       {', '.join(f"COUNT(CASE WHEN d.{p}_nearby > 0 THEN 1 END) AS with_{p}" for _, p in _CATS)}
FROM sales s JOIN dimension d USING (property_address) GROUP BY s.area_name"""

SALES_WITHOUT_NEARBY_SQL = _with(*_ALL) + _DIMENSION + f"""
SELECT d.property_address,
       CASE WHEN {' AND '.join(f'd.{p}_proximity IS NULL' for _, p in _CATS)} THEN NULL
            ELSE LEAST({', '.join(f'COALESCE(d.{p}_proximity, 1e308)' for _, p in _CATS)}) END AS closest_km,
       (SELECT COUNT(*) FROM sales s WHERE s.property_address = d.property_address) AS sale_rows
FROM dimension d WHERE {' AND '.join(f'd.{p}_nearby = 0' for _, p in _CATS)}"""

FEATURES_BY_TAG_SQL = _with(*_ALL) + f"""
SELECT s.property_address, s.price AS sales_price,
       {', '.join(f"CAST(COALESCE(n.{p}_count, 0) AS INTEGER) AS {p}_nearby" for _, p in _CATS)},
       {', '.join(f"c.{p}_proximity" for _, p in _CATS)},
       s.extract_tag, s.area_name, s.latitude, s.longitude
FROM sales s LEFT JOIN count_view n ON s.property_address = n.property_address
             LEFT JOIN closest_view c ON s.property_address = c.property_address"""

MULTI_RADIUS_CLOSEST_RANK_SQL = _with(*_ALL) + """
, near AS (
  SELECT property_address, facility_category, facility_location, facility_type, MIN(facility_proximity) AS facility_proximity
  FROM proximities WHERE facility_proximity < 5 GROUP BY 1, 2, 3, 4)
SELECT property_address, facility_category, facility_location, facility_type,
       CAST(row_number() OVER (PARTITION BY property_address, facility_category
                               ORDER BY round(facility_proximity, 6), facility_location, facility_type) AS INTEGER) AS closest_rank,
       facility_proximity,
       CASE WHEN facility_proximity < 1 THEN 1 WHEN facility_proximity < 2 THEN 2 ELSE 5 END AS radius_km
FROM near"""

SALES_FEATURES_BY_AREA_SQL = f"""
SELECT extract_tag, upper(trim(area_name)) AS area_name, COUNT(*) AS sales, COUNT(DISTINCT property_address) AS addresses,
       CAST(median(sales_price) AS DOUBLE) AS median_price,
       {', '.join(f"avg({p}_nearby) AS avg_{p}_nearby" for _, p in _CATS)},
       {', '.join(f"median({p}_proximity) AS median_{p}_proximity" for _, p in _CATS)}
FROM ({FEATURES_BY_TAG_SQL}) GROUP BY 1, 2"""

FACILITY_GEOCODE_FANOUT_SQL = _with(_CURRENT, _POSTAL, _FACILITIES, _GEOCODED) + f"""
, points AS (SELECT DISTINCT facility_id, latitude, longitude FROM geocoded),
counts AS (
  SELECT facility_id, COUNT(DISTINCT (latitude, longitude)) AS points, COUNT(*) AS geocoded_rows,
         COUNT(DISTINCT postal_code) AS postal_codes
  FROM geocoded GROUP BY 1),
spreads AS (
  SELECT a.facility_id, MAX({_haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}) AS max_spread_km
  FROM points a JOIN points b ON a.facility_id = b.facility_id GROUP BY 1)
SELECT facility_id, points, geocoded_rows, postal_codes, max_spread_km FROM counts JOIN spreads USING (facility_id) WHERE points > 1"""

LISTING_PERIODS_SQL = _with(_CURRENT, _SALES) + """
, snapshots AS (
  SELECT extract_tag, row_number() OVER (ORDER BY extract_tag) AS no, COUNT(*) OVER () AS latest
  FROM (SELECT DISTINCT extract_tag FROM sales)),
held AS (SELECT property_address, extract_tag, no, latest, MIN(price) AS price FROM sales JOIN snapshots USING (extract_tag) GROUP BY 1, 2, 3, 4),
runs AS (SELECT *, no - row_number() OVER (PARTITION BY property_address ORDER BY no) AS run FROM held)
SELECT property_address, CAST(row_number() OVER (PARTITION BY property_address ORDER BY run) AS INTEGER) AS period_no,
       MIN(extract_tag) AS first_tag, MAX(extract_tag) AS last_tag, COUNT(*) AS snapshots,
       arg_min(price, no) AS first_price, arg_max(price, no) AS last_price, MAX(no) = MAX(latest) AS is_open
FROM runs GROUP BY property_address, run"""

COMPARABLE_SALES_SQL = _with(_CURRENT, _SALES) + f"""
, points AS (SELECT DISTINCT property_address, latitude, longitude FROM sales),
last_tags AS (SELECT property_address, MAX(extract_tag) AS extract_tag FROM sales GROUP BY 1),
prices AS (SELECT property_address, MIN(price) AS price FROM sales JOIN last_tags USING (property_address, extract_tag) GROUP BY 1),
pairs AS (
  SELECT p.property_address, p.latitude, p.longitude, q.property_address AS comparable_address,
         MIN({_haversine('p.latitude', 'p.longitude', 'q.latitude', 'q.longitude')}) AS distance_km
  FROM points p JOIN points q ON p.property_address <> q.property_address GROUP BY 1, 2, 3, 4),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY property_address, latitude, longitude
                               ORDER BY round(distance_km, 6), comparable_address) AS place FROM pairs)
SELECT r.property_address, latitude, longitude, CAST(place AS INTEGER) AS comparable_rank, comparable_address,
       price AS comparable_price, distance_km
FROM ranked r JOIN prices ON comparable_address = prices.property_address WHERE place <= 5"""

LANDING_AUDIT_SQL = """
WITH cur AS (
  SELECT landing_id AS current_id, dataset, extract_tag, file_name FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, extract_tag, file_name
                                 ORDER BY landed_at DESC, landing_id DESC) AS rn FROM landings) WHERE rn = 1),
counts AS (
  SELECT 'property-sales' AS dataset, landing_id, COUNT(*) AS n FROM sale_rows GROUP BY landing_id UNION ALL
  SELECT 'postal-locations', landing_id, COUNT(*) FROM postal_rows GROUP BY landing_id UNION ALL
  SELECT 'recreation-facilities', landing_id, COUNT(*) FROM facility_locations GROUP BY landing_id)
SELECT l.landing_id, l.dataset, l.extract_tag, l.file_name, COALESCE(c.n, 0) AS data_rows,
       cur.current_id = l.landing_id AS is_current,
       CASE WHEN cur.current_id <> l.landing_id THEN cur.current_id END AS superseded_by,
       EXISTS (SELECT 1 FROM landings m WHERE m.dataset = l.dataset AND m.extract_tag > l.extract_tag
               AND m.landed_at < l.landed_at) AS is_late
FROM landings l
LEFT JOIN counts c ON c.landing_id = l.landing_id AND c.dataset = l.dataset
LEFT JOIN cur ON cur.dataset = l.dataset AND cur.extract_tag = l.extract_tag AND cur.file_name = l.file_name"""

SNAPSHOT_DIFF_SALES_SQL = _with(_CURRENT, _SALES) + """
, tags AS (SELECT extract_tag, lag(extract_tag) OVER (ORDER BY extract_tag) AS previous_tag
           FROM (SELECT DISTINCT extract_tag FROM landings WHERE dataset = 'property-sales')),
rows AS (SELECT DISTINCT property_address, area_name, price, latitude, longitude, extract_tag FROM sales)
SELECT t.extract_tag, t.previous_tag,
  (SELECT COUNT(*) FROM (SELECT property_address, area_name, price, latitude, longitude FROM rows WHERE extract_tag = t.extract_tag
                         EXCEPT SELECT property_address, area_name, price, latitude, longitude FROM rows WHERE extract_tag = t.previous_tag)) AS added,
  (SELECT COUNT(*) FROM (SELECT property_address, area_name, price, latitude, longitude FROM rows WHERE extract_tag = t.previous_tag
                         EXCEPT SELECT property_address, area_name, price, latitude, longitude FROM rows WHERE extract_tag = t.extract_tag)) AS removed,
  (SELECT COUNT(*) FROM (SELECT property_address, area_name, price, latitude, longitude FROM rows WHERE extract_tag = t.extract_tag
                         INTERSECT SELECT property_address, area_name, price, latitude, longitude FROM rows WHERE extract_tag = t.previous_tag)) AS kept
FROM tags t WHERE t.previous_tag IS NOT NULL"""

CATEGORY_SITE_INVENTORY_SQL = _with(_CURRENT, _POSTAL, _FACILITIES, _GEOCODED) + """
SELECT f.facility_display_name AS facility_category, f.facility_type,
       COUNT(DISTINCT f.facility_id) AS facilities, COUNT(DISTINCT f.location_id) AS locations,
       COALESCE(MAX(g.geocoded_facilities), 0) AS geocoded_facilities, COALESCE(MAX(g.sites), 0) AS sites
FROM facilities f
LEFT JOIN (SELECT facility_display_name, facility_type, COUNT(DISTINCT facility_id) AS geocoded_facilities,
                  COUNT(DISTINCT (location_name, latitude, longitude)) AS sites
           FROM geocoded GROUP BY ALL) g
  ON g.facility_display_name = f.facility_display_name AND g.facility_type = f.facility_type
GROUP BY f.facility_display_name, f.facility_type"""

COORDINATE_RANGE_CHECK_SQL = _with(_CURRENT, _SALES, _POSTAL) + """
, box AS (SELECT MIN(latitude) lo_lat, MAX(latitude) hi_lat, MIN(longitude) lo_lon, MAX(longitude) hi_lon FROM postal)
SELECT property_address, latitude, longitude, COUNT(*) AS sale_rows
FROM sales, box
WHERE NOT (latitude BETWEEN lo_lat AND hi_lat AND longitude BETWEEN lo_lon AND hi_lon)
GROUP BY property_address, latitude, longitude"""

SALES_STATE_AS_OF_SQL = SALES_SOURCE_SQL.replace(
    "FROM landings) WHERE rn = 1)",
    "FROM landings WHERE landed_at <= (SELECT MAX(landed_at) FROM landings "
    "WHERE dataset = 'property-sales' AND extract_tag = '20260208T000000')) WHERE rn = 1)", 1)

REPLAY_RAW_SNAPSHOT_SQL = _with(_CURRENT) + """
SELECT r.landing_id, r.line_no, r.row_label, r.address, r.area_name, r.price, r.lat, r.lng
FROM sale_rows r JOIN current_landings c ON r.landing_id = c.landing_id
WHERE c.dataset = 'property-sales' AND c.extract_tag = '20260118T000000'"""

BACKFILL_ALL_TAGS_SQL = _with(_CURRENT, _SALES, _POSTAL, _FACILITIES) + """
, stored AS (
  SELECT 'property-sales' AS dataset, extract_tag, COUNT(*) AS n FROM sales GROUP BY 2 UNION ALL
  SELECT 'postal-locations', extract_tag, COUNT(*) FROM postal GROUP BY 2 UNION ALL
  SELECT 'recreation-facilities', extract_tag, COUNT(*) FROM facilities GROUP BY 2)
SELECT t.dataset, t.extract_tag, COALESCE(s.n, 0) AS stored_rows
FROM (SELECT DISTINCT dataset, extract_tag FROM landings) t LEFT JOIN stored s USING (dataset, extract_tag)"""

STREAM_FIRST_SEEN_SALES_SQL = _with(_CURRENT, _SALES) + """
SELECT property_address, area_name, price, latitude, longitude, MIN(extract_tag) AS first_tag,
       MAX(extract_tag) AS last_tag, COUNT(DISTINCT extract_tag) AS tags
FROM sales GROUP BY ALL"""

_FACILITY_FIELDS = ("facility_type", "facility_name", "facility_display_name", "location_id",
                    "location_address", "location_name", "postal_code")

FACILITY_CHANGES_BETWEEN_TAGS_SQL = _with(_CURRENT, _FACILITIES) + f"""
, steps AS (SELECT * FROM (SELECT extract_tag, lag(extract_tag) OVER (ORDER BY extract_tag) AS previous_tag
                           FROM (SELECT DISTINCT extract_tag FROM facilities)) WHERE previous_tag IS NOT NULL),
n AS (SELECT f.*, s.extract_tag AS step FROM facilities f JOIN steps s ON f.extract_tag = s.extract_tag),
o AS (SELECT f.*, s.extract_tag AS step FROM facilities f JOIN steps s ON f.extract_tag = s.previous_tag)
SELECT COALESCE(n.step, o.step) AS extract_tag, COALESCE(n.facility_id, o.facility_id) AS facility_id,
       CASE WHEN o.facility_id IS NULL THEN 'added' WHEN n.facility_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.facility_name AS old_name, n.facility_name AS new_name
FROM n FULL JOIN o ON n.step = o.step AND n.facility_id = o.facility_id
WHERE o.facility_id IS NULL OR n.facility_id IS NULL
   OR {' OR '.join(f'n.{c} IS DISTINCT FROM o.{c}' for c in _FACILITY_FIELDS)}"""

STREAM_LANDING_COUNTS_SQL = _with(_CURRENT) + """
, counts AS (
  SELECT 'property-sales' AS dataset, landing_id, COUNT(*) AS n FROM sale_rows GROUP BY landing_id UNION ALL
  SELECT 'postal-locations', landing_id, COUNT(*) FROM postal_rows GROUP BY landing_id UNION ALL
  SELECT 'recreation-facilities', landing_id, COUNT(*) FROM facility_locations GROUP BY landing_id),
per AS (
  SELECT l.dataset, l.extract_tag, l.landed_at, COALESCE(c.n, 0) AS n,
         l.landing_id IN (SELECT landing_id FROM current_landings) AS is_current
  FROM landings l LEFT JOIN counts c ON c.landing_id = l.landing_id AND c.dataset = l.dataset)
SELECT dataset, extract_tag, COUNT(*) AS landings, CAST(SUM(n) AS BIGINT) AS received_rows,
       CAST(SUM(CASE WHEN is_current THEN n ELSE 0 END) AS BIGINT) AS current_rows, MAX(landed_at) AS last_landed_at
FROM per GROUP BY dataset, extract_tag"""

LAND_SALES_ARCHIVES_SQL = """
SELECT r.landing_id, r.line_no, NULLIF(r.row_label, '') AS row_label, NULLIF(r.address, '') AS address,
       NULLIF(r.area_name, '') AS area_name, NULLIF(r.price, '') AS price, NULLIF(r.lat, '') AS lat,
       NULLIF(r.lng, '') AS lng, l.extract_tag
FROM sale_rows r JOIN landings l ON r.landing_id = l.landing_id AND l.dataset = 'property-sales'"""

LAND_POSTAL_ARCHIVES_SQL = """
SELECT r.landing_id, r.line_no, NULLIF(r.postal_code, '') AS postal_code, NULLIF(r.city, '') AS city,
       NULLIF(r.province_abbr, '') AS province_abbr, NULLIF(r.time_zone, '') AS time_zone,
       NULLIF(r.latitude, '') AS latitude, NULLIF(r.longitude, '') AS longitude, l.extract_tag
FROM postal_rows r JOIN landings l ON r.landing_id = l.landing_id AND l.dataset = 'postal-locations'"""

# Oracle statements keyed by the job each one checks.
REFERENCE_SQL = {
    "load_property_sales": SALES_SOURCE_SQL,
    "load_postal_locations": POSTAL_SOURCE_SQL,
    "load_recreation_facilities": FACILITIES_SOURCE_SQL,
    "flatten_facilities": FLAT_FACILITIES_SQL,
    "geocode_facilities": GEOCODED_FACILITIES_SQL,
    "facilities_count_view": FACILITIES_COUNT_VIEW_SQL,
    "facilities_closest_view": FACILITIES_CLOSEST_VIEW_SQL,
    "sales_features": SALES_FEATURES_SQL,
    "page_by_price": PAGE_BY_PRICE_SQL,
    "count_by_category_long": COUNT_BY_CATEGORY_LONG_SQL,
    "pairs_within_radius": PAIRS_WITHIN_RADIUS_SQL,
    "multi_radius_counts": MULTI_RADIUS_COUNTS_SQL,
    "ranked_closest_all": RANKED_CLOSEST_ALL_SQL,
    "batch_quality_report": BATCH_QUALITY_REPORT_SQL,
    "address_multi_coordinate": ADDRESS_MULTI_COORDINATE_SQL,
    "postal_code_multi_location": POSTAL_CODE_MULTI_LOCATION_SQL,
    "unmatched_facility_postal_codes": UNMATCHED_FACILITY_POSTAL_CODES_SQL,
    "duplicate_facility_ids": DUPLICATE_FACILITY_IDS_SQL,
    "null_token_profile": NULL_TOKEN_PROFILE_SQL,
    "quarantine_sale_rows": QUARANTINE_SALE_ROWS_SQL,
    "site_demand_within_radius": SITE_DEMAND_WITHIN_RADIUS_SQL,
    "price_change_by_address": PRICE_CHANGE_BY_ADDRESS_SQL,
    "nearest_k_facilities": NEAREST_K_FACILITIES_SQL,
    "expanding_radius_closest": EXPANDING_RADIUS_CLOSEST_SQL,
    "k_nearest_sites_per_point": K_NEAREST_SITES_PER_POINT_SQL,
    "address_proximity_dimension": ADDRESS_PROXIMITY_DIMENSION_SQL,
    "approx_nearby_counts": APPROX_NEARBY_COUNTS_SQL,
    "price_by_nearby_count": PRICE_BY_NEARBY_COUNT_SQL,
    "area_facility_coverage": AREA_FACILITY_COVERAGE_SQL,
    "sales_without_nearby": SALES_WITHOUT_NEARBY_SQL,
    "features_by_tag": FEATURES_BY_TAG_SQL,
    "multi_radius_closest_rank": MULTI_RADIUS_CLOSEST_RANK_SQL,
    "landing_audit": LANDING_AUDIT_SQL,
    "snapshot_diff_sales": SNAPSHOT_DIFF_SALES_SQL,
    "category_site_inventory": CATEGORY_SITE_INVENTORY_SQL,
    "coordinate_range_check": COORDINATE_RANGE_CHECK_SQL,
    "sales_state_as_of": SALES_STATE_AS_OF_SQL,
    "replay_raw_snapshot": REPLAY_RAW_SNAPSHOT_SQL,
    "backfill_all_tags": BACKFILL_ALL_TAGS_SQL,
    "reload_same_tag": SALES_SOURCE_SQL,
    "refresh_warehouse": SALES_FEATURES_SQL,
    "restart_refresh_after_stop": SALES_FEATURES_SQL,
    "stream_landing_counts": STREAM_LANDING_COUNTS_SQL,
    "land_sales_archives": LAND_SALES_ARCHIVES_SQL,
    "land_postal_archives": LAND_POSTAL_ARCHIVES_SQL,
    "facility_changes_between_tags": FACILITY_CHANGES_BETWEEN_TAGS_SQL,
}
