"""DuckDB reference SQL over the raw tables, used to test the station queries."""

from railreach.functions.sql import (
    count,
    embedded_uic,
    first_per,
    folded,
    geodesic_m,
    in_box,
    items,
    month,
    number,
    rounded,
    steps,
    trimmed,
    uic,
    utc,
)
from railreach.timetable.sql import BOXED_STOPS, DATED_DEPARTURES


def _source_records_sql(dataset: str) -> str:
    return f"""(
    SELECT unnest({dataset}) FROM station_sources
    WHERE dataset = '{dataset}' AND {dataset} IS NOT NULL)"""


PASSENGER_STATIONS = f"""
SELECT * FROM (
    SELECT {uic("code_uic")} AS uic, nom_gare, upper({trimmed("trigramme")}) AS trigramme,
        segment_drg, {number("split_part(position_geographique, ',', 1)")} AS latitude,
        {number("split_part(position_geographique, ',', 2)")} AS longitude, code_commune, id_gare
    FROM {_source_records_sql("gares_voyageurs")}
) WHERE uic IS NOT NULL AND {in_box("latitude", "longitude")}
{first_per("uic", "nom_gare, trigramme, segment_drg, latitude, longitude, code_commune, id_gare")}
"""

STATION_REGISTER = f"""
SELECT * FROM (
    SELECT {uic("code_uic")} AS uic, libelle, fret, voyageurs, code_ligne, commune,
        departemen AS departement, {number("y_wgs84", True)} AS latitude,
        {number("x_wgs84", True)} AS longitude
    FROM {_source_records_sql("liste_gare")}
) WHERE uic IS NOT NULL AND {in_box("latitude", "longitude")}
QUALIFY row_number() OVER (
    PARTITION BY uic
    ORDER BY libelle, fret, voyageurs, code_ligne, commune, departement, latitude, longitude
) = 1
"""

RIDERSHIP_LONG = " UNION ALL ".join(
    f"""
    SELECT {uic("code_uic")} AS uic, {year} AS annee,
        {count(f"total_voyageurs_{year}")} AS total_voyageurs
    FROM {_source_records_sql("frequentation")} WHERE total_voyageurs > 0"""
    for year in range(2015, 2025)
)

ASSISTANCE_MONTHLY = f"""
SELECT {uic("code_uic")} AS uic, {month("date_mensuel")} AS date_mensuel,
    coalesce({count("total_prestations")}, 0) AS total_pmr, nom_gare, equipe, aide_simple,
    aide_fauteuil, aide_rampe, {utc("received_at")} AS received_at
FROM assistance_reports
"""

BIKE_PARKING = f"""
SELECT * FROM (
    SELECT upper({trimmed("code_gare")}) AS trigramme, nom_gare,
        coalesce({count("nombre_places_juin_2024")}, 0) AS places_velo_juin2024,
        coalesce({count("nombre_places_dec_2024")}, 0) AS places_velo_dec2024
    FROM {_source_records_sql("stationnement_velo")} WHERE code_gare IS NOT NULL
) {first_per("trigramme", "nom_gare, places_velo_juin2024, places_velo_dec2024")}
"""

STATION_DIMENSION = f"""
{steps(p=PASSENGER_STATIONS, register=STATION_REGISTER, boxed=BOXED_STOPS, bikes=BIKE_PARKING)}
SELECT row_number() OVER (ORDER BY uic) AS gare_key, uic, p.nom_gare, trigramme, segment_drg,
    p.latitude, p.longitude, coalesce(commune, '') AS commune,
    coalesce(departement, '') AS departement,
    (SELECT min(stop_id) FROM boxed WHERE uic_from_parent = p.uic) AS gtfs_stop_id,
    coalesce(places_velo_dec2024, 0) AS places_velo
FROM p LEFT JOIN register USING (uic) LEFT JOIN bikes USING (trigramme)
"""

LINE_SECTIONS = f"""
SELECT dataset, {count("code_ligne")} AS code, valeur FROM line_sources
WHERE {number("code_ligne")} = code AND dataset IN ('region', 'statut', 'type', 'ecartement', 'nom')
"""

LINE_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY code) AS ligne_key, code AS code_ligne,
    coalesce(min(valeur) FILTER (dataset = 'nom'), 'Ligne ' || code) AS nom_ligne,
    string_agg(DISTINCT valeur, ' | ' ORDER BY valeur) FILTER (dataset = 'region') AS region,
    min(valeur) FILTER (dataset = 'statut') AS statut,
    min(valeur) FILTER (dataset = 'type') AS type_ligne,
    min(valeur) FILTER (dataset = 'ecartement') AS categorie_ligne
FROM ({LINE_SECTIONS}) GROUP BY code
"""

PUNCTUALITY_FACT = f"""
SELECT *, year(date_mois)::INTEGER AS annee, month(date_mois)::INTEGER AS mois FROM (
    SELECT {month("date_mois")} AS date_mois,
        if(dataset = 'ter', 'TER', 'Intercites') AS type_service,
        if(dataset = 'ter', region, gare_depart || ' -> ' || gare_arrivee) AS perimetre,
        if(dataset = 'ter', region, NULL) AS region, {number("taux_regularite")} AS taux_regularite,
        {count("trains_programmes")} AS trains_programmes,
        {count("trains_circules")} AS trains_circules
    FROM punctuality_reports WHERE dataset IN ('ter', 'intercites')
)
"""

TIME_DIMENSION = f"""
{steps(assistance=ASSISTANCE_MONTHLY, punctuality=PUNCTUALITY_FACT)},
periods AS (
    SELECT y::INTEGER AS annee, NULL::INTEGER AS mois, 'annee' AS type_grain
    FROM range(2015, 2025) years(y)
    UNION ALL
    SELECT y::INTEGER, m::INTEGER, 'mois' FROM range(2013, 2027) years(y), range(1, 13) months(m)
)
SELECT row_number() OVER (ORDER BY type_grain, annee, mois) AS temps_key, *,
    (
        SELECT count(*) FROM assistance
        WHERE year(date_mensuel) = p.annee AND (p.mois IS NULL OR month(date_mensuel) = p.mois)
    ) AS nb_assistance,
    (
        SELECT count(*) FROM punctuality f
        WHERE f.annee = p.annee AND (p.mois IS NULL OR f.mois = p.mois)
    ) AS nb_punctuality
FROM periods p
"""

RIDERSHIP_FACT = f"""
SELECT uic, annee, total_voyageurs, gare_key, departement
FROM ({RIDERSHIP_LONG}) JOIN ({STATION_DIMENSION}) USING (uic)
"""

ACCESSIBILITY_FACT = f"""
SELECT *, (total_pmr_cumul > 0)::INTEGER AS a_offre_pmr, (places_velo > 0)::INTEGER AS a_velo FROM (
    SELECT gare_key, uic, s.nom_gare, departement, places_velo,
        coalesce(sum(total_pmr), 0)::BIGINT AS total_pmr_cumul
    FROM ({STATION_DIMENSION}) s LEFT JOIN ({ASSISTANCE_MONTHLY}) USING (uic) GROUP BY ALL
)
"""

# Normalized department names and punctuality labels by region. Deliberately duplicated from the
# production mappings so that the tests catch a mistake in either copy.
_REGIONS = """(VALUES
    (1, 'Auvergne-Rhone-Alpes', 'AIN, ALLIER, ARDECHE, CANTAL, DROME, ISERE, LOIRE, HAUTE LOIRE,
        PUY DE DOME, RHONE, SAVOIE, HAUTE SAVOIE', 'Auvergne, Rhône Alpes, Auvergne-Rhône-Alpes'),
    (2, 'Bourgogne-Franche-Comte', 'COTE D OR, DOUBS, JURA, NIEVRE, HAUTE SAONE, SAONE ET LOIRE,
        YONNE, TERRITOIRE DE BELFORT', 'Bourgogne, Franche Comté, Bourgogne-Franche-Comté'),
    (3, 'Bretagne', 'COTES D ARMOR, FINISTERE, ILLE ET VILAINE, MORBIHAN', 'Bretagne'),
    (4, 'Centre-Val de Loire', 'CHER, EURE ET LOIR, INDRE, INDRE ET LOIRE, LOIR ET CHER, LOIRET',
        'Centre, Centre Val-de-Loire'),
    (5, 'Corse', 'CORSE DU SUD, HAUTE CORSE', NULL),
    (6, 'Grand Est', 'ARDENNES, AUBE, MARNE, HAUTE MARNE, MEURTHE ET MOSELLE, MEUSE, MOSELLE,
        BAS RHIN, HAUT RHIN, VOSGES', 'Alsace, Lorraine, Champagne Ardenne, Grand Est'),
    (7, 'Hauts-de-France', 'AISNE, NORD, OISE, PAS DE CALAIS, SOMME', 'Nord Pas de Calais,
        Picardie, Hauts-de-France, Etoile Amiens'),
    (8, 'Ile-de-France', 'PARIS, SEINE ET MARNE, YVELINES, ESSONNE, HAUTS DE SEINE,
        SEINE SAINT DENIS, VAL DE MARNE, VAL D OISE', NULL),
    (9, 'Normandie', 'CALVADOS, EURE, MANCHE, ORNE, SEINE MARITIME', 'Basse Normandie,
        Haute Normandie, Normandie'),
    (10, 'Nouvelle-Aquitaine', 'CHARENTE, CHARENTE MARITIME, CORREZE, CREUSE, DORDOGNE, GIRONDE,
        LANDES, LOT ET GARONNE, PYRENEES ATLANTIQUES, DEUX SEVRES, VIENNE, HAUTE VIENNE',
        'Aquitaine, Limousin, Poitou Charentes, Nouvelle Aquitaine'),
    (11, 'Occitanie', 'ARIEGE, AUDE, AVEYRON, GARD, HAUTE GARONNE, GERS, HERAULT, LOT, LOZERE,
        HAUTES PYRENEES, PYRENEES ORIENTALES, TARN, TARN ET GARONNE', 'Languedoc Roussillon,
        Midi Pyrénées, Occitanie'),
    (12, 'Pays de la Loire', 'LOIRE ATLANTIQUE, MAINE ET LOIRE, MAYENNE, SARTHE, VENDEE',
        'Pays-de-la-Loire, Loire Océan'),
    (13, 'Provence-Alpes-Cote d''Azur', 'ALPES DE HAUTE PROVENCE, HAUTES ALPES, ALPES MARITIMES,
        BOUCHES DU RHONE, VAR, VAUCLUSE', 'Provence Alpes Côte d''Azur, Sud Azur')
) regions(place, region, departments, labels)"""

LISTED_DEPARTMENTS = f"""
SELECT [place, generate_subscripts(names, 1)] AS n, unnest(names) AS listed, region
FROM (SELECT *, {items("departments")} AS names FROM {_REGIONS})
"""

LISTED_LABELS = f"SELECT unnest({items('labels')}) AS label, region FROM {_REGIONS}"

STATION_REGIONS = f"""
SELECT uic, departement, name AS departement_folded, region AS region_admin
FROM (SELECT *, {folded("departement")} AS name FROM ({STATION_DIMENSION}))
    LEFT JOIN ({LISTED_DEPARTMENTS})
    ON name <> '' AND (starts_with(name, listed) OR starts_with(listed, name))
{first_per("uic", "name <> listed, n")}
"""

CURRENT_REGION_RATES = f"""
SELECT labels.region, annee, mois, taux_regularite
FROM ({PUNCTUALITY_FACT}) f JOIN ({LISTED_LABELS}) labels ON f.region = label
WHERE type_service = 'TER' AND taux_regularite IS NOT NULL
"""

REGIONAL_PUNCTUALITY = f"""
SELECT region, avg(taux_regularite) AS taux_moyen, count(*) AS nb_rows, is_recent
FROM (
    SELECT *, coalesce(max(annee) OVER (PARTITION BY region) >= 2018, false) AS is_recent
    FROM ({CURRENT_REGION_RATES})
) WHERE annee >= 2018 OR NOT is_recent GROUP BY ALL
"""

PUNCTUALITY_TREND = f"""
{steps(fact=PUNCTUALITY_FACT)},
months AS (
    SELECT DISTINCT type_service, perimetre, annee, mois FROM fact WHERE date_mois IS NOT NULL
),
reports AS (
    SELECT m.*, taux_regularite AS rate, trains_circules AS run, trains_programmes AS planned,
        (m.annee - f.annee) * 12 + m.mois - f.mois AS age,
        rate IS NOT NULL AND run > 0 AS is_rated,
        age = 0 AND run IS NOT NULL AND planned > 0 AS is_planned
    FROM months m JOIN fact f USING (type_service, perimetre) WHERE age BETWEEN 0 AND 11
)
SELECT type_service, perimetre, annee, mois,
    sum(rate * run) FILTER (is_rated AND age = 0) / sum(run) FILTER (is_rated AND age = 0) AS taux,
    sum(rate * run) FILTER (is_rated) / sum(run) FILTER (is_rated) AS taux_12m,
    1 - sum(run) FILTER (is_planned) / sum(planned) FILTER (is_planned) AS cancelled_share
FROM reports GROUP BY ALL
"""

STATION_YEARLY_TRENDS = f"""
{steps(ridership=RIDERSHIP_FACT, assistance=ASSISTANCE_MONTHLY)},
yearly AS (
    SELECT uic, annee, departement, max(total_voyageurs) AS voyageurs FROM ridership GROUP BY ALL
)
SELECT *, 10000 * total_pmr / voyageurs AS pmr_per_10k FROM (
    SELECT y.*, y.voyageurs / earlier.voyageurs - 1 AS growth,
        rank() OVER (PARTITION BY y.departement, y.annee ORDER BY y.voyageurs DESC)::INTEGER
            AS department_rank,
        (
            SELECT coalesce(sum(total_pmr), 0)::BIGINT FROM assistance a
            WHERE a.uic = y.uic AND year(date_mensuel) = y.annee
        ) AS total_pmr
    FROM yearly y LEFT JOIN yearly earlier ON earlier.uic = y.uic AND earlier.annee = y.annee - 1
)
"""


def _table_counts_sql(table: str, query: str, key: str) -> str:
    return f"""
    SELECT 'silver_{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS key_count
    FROM ({query})"""


def _punctuality_reports_sql(service_type: str) -> str:
    return f"SELECT * FROM ({PUNCTUALITY_FACT}) WHERE type_service = '{service_type}'"


def _line_counts_sql(dataset: str, grain: str = "code") -> str:
    query = (
        f"SELECT DISTINCT {grain} FROM ({LINE_SECTIONS}) WHERE dataset = '{dataset}'"
    )
    return _table_counts_sql(f"ref_lignes_{dataset}", query, "code")


STATION_SOURCES_CLEAN = " UNION ALL ".join(
    [
        _table_counts_sql("gares_voyageurs", PASSENGER_STATIONS, "uic"),
        _table_counts_sql("liste_gare", STATION_REGISTER, "uic"),
        _table_counts_sql("frequentation_gares", RIDERSHIP_LONG, "uic"),
        _table_counts_sql("pmr_mensuel", ASSISTANCE_MONTHLY, "uic"),
        _table_counts_sql("stationnement_velo", BIKE_PARKING, "trigramme"),
        _table_counts_sql(
            "regularite_ter", _punctuality_reports_sql("TER"), "date_mois"
        ),
        _table_counts_sql(
            "regularite_intercites", _punctuality_reports_sql("Intercites"), "date_mois"
        ),
        _table_counts_sql(
            "horaires_gares", _source_records_sql("horaires"), uic("code_uic")
        ),
        _line_counts_sql("region", "code, valeur"),
        *map(_line_counts_sql, ["statut", "type", "ecartement", "nom"]),
    ]
)

_HOURS = trimmed("horaires.horaire_normal")

OPENING_COVERAGE = f"""
WITH records AS (
    SELECT {uic("horaires.code_uic")} AS uic,
        list_position(
            ['LUNDI', 'MARDI', 'MERCREDI', 'JEUDI', 'VENDREDI', 'SAMEDI', 'DIMANCHE'],
            {folded("horaires.jour")}
        ) AS weekday,
        [try_cast(t[:2] AS INT) * 3600 + try_cast(t[4:] AS INT) * 60 FOR t IN split({_HOURS}, '-')]
            AS times
    FROM station_sources
    WHERE dataset = 'horaires'
        AND regexp_full_match({_HOURS}, '[0-9][0-9]:[0-5][0-9]-[0-9][0-9]:[0-5][0-9]')
),
openings AS (
    SELECT uic, weekday, times[1] AS opens, times[2] + if(times[2] > times[1], 0, 86400) AS closes
    FROM records WHERE weekday > 0 AND list_max(times) <= 86400
),
judged AS (
    SELECT uic, weekday,
        EXISTS (
            FROM openings o WHERE o.uic = d.uic
                AND (d.weekday - o.weekday + 7) % 7 * 86400 + time_s BETWEEN opens AND closes
        ) AS is_open,
        EXISTS (FROM openings o WHERE o.uic = d.uic AND o.weekday = d.weekday) AS is_listed
    FROM (
        SELECT {embedded_uic("station_id")} AS uic, isodow(day)::INTEGER AS weekday, time_s
        FROM ({DATED_DEPARTURES})
    ) d WHERE uic IS NOT NULL
)
SELECT uic, weekday, count(*) AS nb_departures, count(*) FILTER (is_open) AS nb_open,
    count(*) FILTER (NOT is_open AND is_listed) AS nb_closed,
    count(*) FILTER (NOT is_open AND NOT is_listed) AS nb_unknown
FROM judged GROUP BY ALL
"""

STATION_RECONCILIATION = f"""
{steps(listed=PASSENGER_STATIONS, registered=STATION_REGISTER)},
stops AS (SELECT uic_from_parent AS uic, * FROM ({BOXED_STOPS}) WHERE uic_from_parent IS NOT NULL),
riders AS (SELECT coalesce(uic, '') AS uic, total_voyageurs FROM ({RIDERSHIP_LONG})),
helped AS (SELECT coalesce(uic, '') AS uic, total_pmr FROM ({ASSISTANCE_MONTHLY})),
codes AS (
    SELECT uic FROM listed UNION SELECT uic FROM registered UNION SELECT uic FROM stops
    UNION SELECT uic FROM riders UNION SELECT uic FROM helped
),
gaps AS (
    SELECT uic,
        max({geodesic_m("l.latitude", "l.longitude", "r.latitude", "r.longitude")}) AS register_m,
        max({geodesic_m("l.latitude", "l.longitude", "stop_lat", "stop_lon")}) AS timetable_m
    FROM listed l LEFT JOIN registered r USING (uic) LEFT JOIN stops USING (uic) GROUP BY uic
)
SELECT uic, uic IN (SELECT uic FROM listed) AS in_passenger_list,
    uic IN (SELECT uic FROM registered) AS in_register,
    uic IN (SELECT uic FROM stops) AS in_timetable, uic IN (SELECT uic FROM riders) AS in_ridership,
    uic IN (SELECT uic FROM helped) AS in_assistance,
    {rounded("register_m")}::BIGINT AS register_gap_m,
    {rounded("timetable_m")}::BIGINT AS timetable_gap_m,
    (
        SELECT coalesce(sum(total_voyageurs), 0) FROM riders ANTI JOIN listed USING (uic)
        WHERE uic = codes.uic
    )::BIGINT AS lost_voyageurs,
    (
        SELECT coalesce(sum(total_pmr), 0) FROM helped ANTI JOIN listed USING (uic)
        WHERE uic = codes.uic
    )::BIGINT AS lost_pmr
FROM codes LEFT JOIN gaps USING (uic)
"""
