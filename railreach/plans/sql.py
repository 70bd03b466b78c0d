"""Reference DuckDB SQL over the raw tables, used to test the output of the warehouse refresh."""

from railreach.carbon import sql as carbon
from railreach.poi import sql as poi
from railreach.stations import sql as stations
from railreach.tourism import sql as tourism

GOLD_TABLES = {
    "dim_gare": stations.STATION_DIMENSION,
    "dim_categorie_poi": poi.CATEGORY_DIMENSION,
    "dim_region": poi.REGION_DIMENSION,
    "dim_temps": stations.TIME_DIMENSION,
    "dim_ligne": stations.LINE_DIMENSION,
    "fact_poi_proximite": tourism.POI_PROXIMITY,
    "fact_frequentation": stations.RIDERSHIP_FACT,
    "fact_regularite": stations.PUNCTUALITY_FACT,
    "fact_accessibilite": stations.ACCESSIBILITY_FACT,
    "agg_poi_par_gare": tourism.STATION_POI_COUNTS,
    "agg_poi_famille_gare": tourism.STATION_FAMILY_COUNTS,
    "fact_score_gare": tourism.STATION_SCORES,
    "fact_trajet_carbone": carbon.CARBON_MATRIX,
}

GOLD_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for table, query in GOLD_TABLES.items()
)
