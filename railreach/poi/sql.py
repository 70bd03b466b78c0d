"""Reference DuckDB SQL over the raw tables, used by tests to verify the POI queries."""

from railreach.functions.sql import (
    first_per,
    folded,
    in_box,
    instant,
    items,
    number,
    plane_km,
    plane_x,
    plane_y,
    steps,
    trimmed,
    utc,
)

# Categories per family: those used in scoring, and those that only use the family as a label.
# Defined independently of the jobs' mappings so that tests catch a mistake in either copy.
_FAMILIES = """(VALUES
    ('Patrimoine religieux', 'Church, Chapel, ReligiousSite', 'Cathedral'),
    ('Chateaux & monuments', 'Castle, RemarkableBuilding, Monument', 'Palace'),
    ('Musees & culture', 'Museum, CulturalSite, Library', 'ArtGallery'),
    ('Nature & paysage', 'Landform, NaturalHeritage, ViewPoint', 'Cave'),
    ('Plages & littoral', 'Beach', NULL),
    ('Parcs & jardins', 'Park, ParkAndGarden', 'Garden'),
    ('Loisirs & sport', 'SportsAndLeisurePlace, ThemePark', 'Zoo, Aquarium'),
    ('Randonnee & velo', 'WalkingTour, HikingRoute', 'CyclingRoute'),
    ('Patrimoine technique', 'TechnicalHeritage', 'Lighthouse'),
    ('Memoire & histoire', 'CityHeritage', 'RemembranceSite, ArcheologicalSite'),
    ('Vignobles & terroir', 'Winery, Product', 'Farm'),
    ('Evenements & spectacles', 'EntertainmentAndEvent', 'Festival'),
    ('Services touristiques', 'LocalTouristOffice, LocalBusiness', NULL),
    ('Hebergement & restauration', 'Accommodation, Restaurant', 'Hotel, FoodEstablishment')
) families(family, scored, labelled)"""

LISTED_FAMILIES = (
    f"SELECT unnest({items('scored')}) AS categorie, family FROM {_FAMILIES}"
)

LISTED_LABELS = f"""
SELECT unnest(list_concat({items("scored")}, {items("labelled")})) AS categorie, family AS label
FROM {_FAMILIES}
"""

_ADDRESS_PATH = "$.isLocatedAt[0].schema:address[0]"
_DEPARTMENT_PATH = f"{_ADDRESS_PATH}.hasAddressCity.isPartOfDepartment"
_NEWEST_FIRST = "date_maj_datatourisme DESC NULLS LAST, source_file"


def _text(path: str) -> str:
    return f"if(json_type(doc, '{path}') = 'VARCHAR', json_extract_string(doc, '{path}'), NULL)"


def _json_list_sql(path: str, default_sql: str) -> str:
    return f"""CASE
        WHEN coalesce(json_extract(doc, '{path}')::VARCHAR, 'null') IN ('null', '[]') THEN {default_sql}
        WHEN list_distinct(json_type(doc, '{path}[*]')) = ['VARCHAR']
        THEN array_to_string(json_extract_string(doc, '{path}[*]'), '; ') END"""


def _contact_sql(key: str) -> str:
    list_sql = _json_list_sql(f"$.hasContact[0].{key}", "''")
    return f"if(json_type(doc, '$.hasContact[0]') = 'OBJECT', {list_sql}, NULL)"


def _coordinate_sql(key: str) -> str:
    path = f"$.isLocatedAt[0].schema:geo.{key}"
    decimal_sql = f"json_extract_string(doc, '{path}')::DECIMAL(38, 20)::VARCHAR"
    return f"""if(json_type(doc, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
        rtrim(rtrim({decimal_sql}, '0'), '.'), nullif({_text(path)}, ''))"""


_CATEGORIES = f"""[
    entry FOR entry IN [
        replace({trimmed("part")}, 'schema:', '') FOR part IN string_split(type, ';')
    ] IF length(entry) > 2 AND entry NOT IN ('PlaceOfInterest', 'PointOfInterest', 'Thing')
]"""

POI_DOCUMENT_LOAD = f"""
SELECT {_text("$.@id")} AS id, {_text("$.dc:identifier")} AS identifier,
    {_json_list_sql("$.@type", "''")} AS type,
    {_text("$.rdfs:comment.fr[0]")} AS comment_fr, {_text("$.rdfs:label.fr[0]")} AS label_fr,
    {_contact_sql("schema:email")} AS contact_email,
    {_contact_sql("schema:telephone")} AS contact_telephone,
    {_text(f"{_ADDRESS_PATH}.schema:addressLocality")} AS address_locality,
    {_text(f"{_ADDRESS_PATH}.schema:postalCode")} AS address_postalcode,
    {_json_list_sql(f"{_ADDRESS_PATH}.schema:streetAddress", "NULL")} AS address_streetaddress,
    {_text(f"{_DEPARTMENT_PATH}.rdfs:label.fr[0]")} AS department_fr,
    {_text(f"{_DEPARTMENT_PATH}.isPartOfRegion.rdfs:label.fr[0]")} AS region_fr,
    {_coordinate_sql("schema:latitude")} AS latitude, {_coordinate_sql("schema:longitude")} AS longitude,
    {_text("$.lastUpdate")} AS lastupdate,
    {_text("$.lastUpdateDatatourisme")} AS lastupdatedatatourisme, source_file
FROM (SELECT source_file, if(json_valid(body), body, NULL)::JSON AS doc FROM poi_documents)
WHERE json_type(doc) = 'OBJECT'
"""

GEOCODED_POI = f"""
SELECT * FROM (
    SELECT source_file, id AS id_poi, label_fr AS nom_poi, ({_CATEGORIES})[1] AS type_principal,
        address_locality AS commune, address_postalcode AS code_postal,
        department_fr AS departement, region_fr AS region,
        {number("latitude", True)} AS latitude, {number("longitude", True)} AS longitude
    FROM ({POI_DOCUMENT_LOAD})
) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
"""

TYPED_DOCUMENTS = f"""
SELECT id AS poi_id, nullif({trimmed("label_fr")}, 'nan') AS nom_fr, comment_fr AS description_fr,
    contact_email AS email, contact_telephone AS telephone,
    nullif({trimmed("address_locality")}, 'nan') AS commune, address_postalcode AS code_postal,
    nullif({trimmed("address_streetaddress")}, 'nan') AS adresse,
    nullif({trimmed("department_fr")}, 'nan') AS departement,
    nullif({trimmed("region_fr")}, 'nan') AS region,
    {number("latitude", True)} AS latitude, {number("longitude", True)} AS longitude,
    {instant("lastupdate")} AS date_maj,
    {instant("lastupdatedatatourisme")} AS date_maj_datatourisme,
    type, source_file, {utc("landed_at")} AS landed_at
FROM ({POI_DOCUMENT_LOAD}) JOIN poi_documents USING (source_file)
"""

POI_VERSIONS = f"""
SELECT *, row_number() OVER (PARTITION BY poi_id ORDER BY {_NEWEST_FIRST}) AS precedence
FROM ({TYPED_DOCUMENTS}) WHERE poi_id IS NOT NULL AND {in_box("latitude", "longitude")}
"""

SILVER_POI = f"""
SELECT * EXCLUDE (type, source_file, landed_at, precedence) FROM ({POI_VERSIONS})
WHERE precedence = 1
"""

POI_CATEGORIES = f"""
SELECT DISTINCT poi_id, categorie, coalesce(label, categorie) AS categorie_fr
FROM (SELECT poi_id, unnest({_CATEGORIES}) AS categorie FROM ({POI_VERSIONS}) WHERE precedence = 1)
    LEFT JOIN ({LISTED_LABELS}) USING (categorie)
"""

CATEGORY_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY categorie) AS categorie_key, categorie,
    coalesce(family, 'Autre') AS famille
FROM (SELECT DISTINCT categorie FROM ({POI_CATEGORIES}))
    LEFT JOIN ({LISTED_FAMILIES}) USING (categorie)
"""

POI_FAMILIES = f"""
SELECT DISTINCT poi_id, coalesce(famille, 'Autre') AS famille
FROM ({SILVER_POI}) LEFT JOIN (
    FROM ({POI_CATEGORIES}) JOIN ({CATEGORY_DIMENSION}) USING (categorie) WHERE famille <> 'Autre'
) USING (poi_id)
"""

REGION_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY region) AS region_key, region AS region_nom
FROM ({SILVER_POI}) WHERE region IS NOT NULL GROUP BY region
"""

POI_LOAD_REPORT = f"""
{steps(typed=TYPED_DOCUMENTS, versions=POI_VERSIONS)},
files AS (
    SELECT source_file, CASE
        WHEN NOT json_valid(body) THEN 'invalid_json'
        WHEN typed.source_file IS NULL THEN 'not_object'
        WHEN typed.poi_id IS NULL THEN 'no_id'
        WHEN typed.latitude IS NULL OR typed.longitude IS NULL THEN 'no_position'
        WHEN precedence IS NULL THEN 'outside_box'
        WHEN precedence > 1 THEN 'superseded' ELSE 'kept' END AS outcome
    FROM poi_documents LEFT JOIN typed USING (source_file) LEFT JOIN versions USING (source_file)
)
SELECT outcome, count(source_file) AS nb_files, min(source_file) AS first_file
FROM unnest(
    ['invalid_json', 'not_object', 'no_id', 'no_position', 'outside_box', 'superseded', 'kept']
) outcomes(outcome) LEFT JOIN files USING (outcome)
GROUP BY outcome
"""

POI_DELIMITED_EXPORT = rf"""
SELECT file_format,
    nullif(COLUMNS(['poi_id', 'nom_fr', 'description_fr', 'email', 'telephone', 'adresse']), '\N'),
    latitude, longitude, date_maj_datatourisme
FROM ({SILVER_POI}), unnest(['csv', 'tsv']) formats(file_format)
"""

POI_UPSERT = f"""
{steps(versions=POI_VERSIONS)},
delivered AS (
    SELECT *, date_trunc('week', landed_at)::DATE AS week FROM versions
    {first_per("poi_id, week", "precedence")}
),
applied AS (
    FROM delivered QUALIFY precedence = min(precedence) OVER (PARTITION BY poi_id ORDER BY week)
)
SELECT poi_id, nom_fr, latitude, longitude, date_maj_datatourisme, source_file,
    min(week) OVER history AS inserted_week, week AS updated_week,
    (count(*) OVER history - 1)::INTEGER AS nb_updates
FROM applied WINDOW history AS (PARTITION BY poi_id) QUALIFY precedence = 1
"""

POI_HOTSPOTS = f"""
{steps(pois=SILVER_POI)},
placed AS (
    SELECT *, floor({plane_x("longitude")}) AS x, floor({plane_y("latitude")}) AS y FROM pois
),
dense AS (
    SELECT x, y, min(poi_id) AS least_id FROM placed GROUP BY x, y
    HAVING count(*) >= 2 AND count(*) * 20000 >= (SELECT count(*) FROM pois)
),
reached AS (
    SELECT * FROM dense
    UNION SELECT d.x, d.y, r.least_id FROM reached r
        JOIN dense d ON abs(d.x - r.x) <= 1 AND abs(d.y - r.y) <= 1 AND r.least_id < d.least_id
)
SELECT hotspot_id, count(DISTINCT (x, y)) AS nb_cells, count(*) AS nb_poi,
    avg(latitude) AS latitude, avg(longitude) AS longitude
FROM placed JOIN (SELECT x, y, min(least_id) AS hotspot_id FROM reached GROUP BY x, y) USING (x, y)
GROUP BY hotspot_id
"""

POI_DUPLICATE_GROUPS = f"""
{steps(pois=SILVER_POI)},
named AS (SELECT *, {folded("nom_fr")} AS name FROM pois WHERE name <> ''),
links AS (
    SELECT a.poi_id AS src, b.poi_id AS dst FROM named a JOIN named b USING (name)
    WHERE {plane_km("a", "b")} <= 0.1
),
reached AS (
    SELECT * FROM links UNION SELECT r.src, l.dst FROM reached r JOIN links l ON r.dst = l.src
)
SELECT src AS poi_id, min(dst) AS group_id, count(*) AS group_size FROM reached
GROUP BY src HAVING count(*) > 1
"""
