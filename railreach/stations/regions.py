"""Map department names and punctuality labels to the thirteen administrative regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName
from railreach.functions.text import folded, map_values

# Normalized department names by region. Order matters: a truncated name uses the first match.
DEPARTMENTS = {
    "Auvergne-Rhone-Alpes": (
        "AIN, ALLIER, ARDECHE, CANTAL, DROME, ISERE, LOIRE, HAUTE LOIRE, PUY DE DOME, RHONE, "
        "SAVOIE, HAUTE SAVOIE"
    ),
    "Bourgogne-Franche-Comte": (
        "COTE D OR, DOUBS, JURA, NIEVRE, HAUTE SAONE, SAONE ET LOIRE, YONNE, TERRITOIRE DE BELFORT"
    ),
    "Bretagne": "COTES D ARMOR, FINISTERE, ILLE ET VILAINE, MORBIHAN",
    "Centre-Val de Loire": "CHER, EURE ET LOIR, INDRE, INDRE ET LOIRE, LOIR ET CHER, LOIRET",
    "Corse": "CORSE DU SUD, HAUTE CORSE",
    "Grand Est": (
        "ARDENNES, AUBE, MARNE, HAUTE MARNE, MEURTHE ET MOSELLE, MEUSE, MOSELLE, BAS RHIN, "
        "HAUT RHIN, VOSGES"
    ),
    "Hauts-de-France": "AISNE, NORD, OISE, PAS DE CALAIS, SOMME",
    "Ile-de-France": (
        "PARIS, SEINE ET MARNE, YVELINES, ESSONNE, HAUTS DE SEINE, SEINE SAINT DENIS, "
        "VAL DE MARNE, VAL D OISE"
    ),
    "Normandie": "CALVADOS, EURE, MANCHE, ORNE, SEINE MARITIME",
    "Nouvelle-Aquitaine": (
        "CHARENTE, CHARENTE MARITIME, CORREZE, CREUSE, DORDOGNE, GIRONDE, LANDES, LOT ET GARONNE, "
        "PYRENEES ATLANTIQUES, DEUX SEVRES, VIENNE, HAUTE VIENNE"
    ),
    "Occitanie": (
        "ARIEGE, AUDE, AVEYRON, GARD, HAUTE GARONNE, GERS, HERAULT, LOT, LOZERE, HAUTES PYRENEES, "
        "PYRENEES ORIENTALES, TARN, TARN ET GARONNE"
    ),
    "Pays de la Loire": "LOIRE ATLANTIQUE, MAINE ET LOIRE, MAYENNE, SARTHE, VENDEE",
    "Provence-Alpes-Cote d'Azur": (
        "ALPES DE HAUTE PROVENCE, HAUTES ALPES, ALPES MARITIMES, BOUCHES DU RHONE, VAR, VAUCLUSE"
    ),
}

# Legacy and current labels used for each region in the punctuality reports.
PUNCTUALITY_LABELS = {
    "Auvergne-Rhone-Alpes": "Auvergne, Rhône Alpes, Auvergne-Rhône-Alpes",
    "Bourgogne-Franche-Comte": "Bourgogne, Franche Comté, Bourgogne-Franche-Comté",
    "Bretagne": "Bretagne",
    "Centre-Val de Loire": "Centre, Centre Val-de-Loire",
    "Grand Est": "Alsace, Lorraine, Champagne Ardenne, Grand Est",
    "Hauts-de-France": "Nord Pas de Calais, Picardie, Hauts-de-France, Etoile Amiens",
    "Normandie": "Basse Normandie, Haute Normandie, Normandie",
    "Nouvelle-Aquitaine": "Aquitaine, Limousin, Poitou Charentes, Nouvelle Aquitaine",
    "Occitanie": "Languedoc Roussillon, Midi Pyrénées, Occitanie",
    "Pays de la Loire": "Pays-de-la-Loire, Loire Océan",
    "Provence-Alpes-Cote d'Azur": "Provence Alpes Côte d'Azur, Sud Azur",
}


def _map_names_to_regions(names_by_region: dict[str, str]) -> dict[str, str]:
    return {
        name: region
        for region, names in names_by_region.items()
        for name in names.split(", ")
    }


REGION_BY_DEPARTMENT = _map_names_to_regions(DEPARTMENTS)
REGION_BY_LABEL = _map_names_to_regions(PUNCTUALITY_LABELS)


def map_label_to_region(label: ColumnOrName) -> Column:
    """Return the current region for a punctuality label, or null if the label is unknown."""
    return map_values(label, REGION_BY_LABEL)


def with_region(stations: DataFrame) -> DataFrame:
    """Add the normalized department name (`departement_folded`) and its region (`region_admin`).

    Without an exact match, use the first department where either name is a prefix of the other.
    """
    name = F.col("departement_folded")
    departments = F.split(F.lit(",".join(REGION_BY_DEPARTMENT)), ",")
    matches = F.filter(
        departments, lambda dept: dept.startswith(name) | name.startswith(dept)
    )
    department = F.when(F.array_contains(departments, name), name).when(
        name != "", F.get(matches, 0)
    )
    return stations.withColumn("departement_folded", folded("departement")).withColumn(
        "region_admin", map_values(department, REGION_BY_DEPARTMENT)
    )
