"""Parse the categories in a POI's semicolon-delimited `type` and group them into families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName, as_column
from railreach.functions.text import map_values, trim_whitespace
from railreach.operators.ranking import with_row_number

# Categories that apply to every POI and so carry no information.
GENERIC_CATEGORIES = ["PlaceOfInterest", "PointOfInterest", "Thing"]

# The categories used for scoring, by family. All others belong to `OTHER_FAMILY`.
SCORED_CATEGORIES = {
    "Patrimoine religieux": ["Church", "Chapel", "ReligiousSite"],
    "Chateaux & monuments": ["Castle", "RemarkableBuilding", "Monument"],
    "Musees & culture": ["Museum", "CulturalSite", "Library"],
    "Nature & paysage": ["Landform", "NaturalHeritage", "ViewPoint"],
    "Plages & littoral": ["Beach"],
    "Parcs & jardins": ["Park", "ParkAndGarden"],
    "Loisirs & sport": ["SportsAndLeisurePlace", "ThemePark"],
    "Randonnee & velo": ["WalkingTour", "HikingRoute"],
    "Patrimoine technique": ["TechnicalHeritage"],
    "Memoire & histoire": ["CityHeritage"],
    "Vignobles & terroir": ["Winery", "Product"],
    "Evenements & spectacles": ["EntertainmentAndEvent"],
    "Services touristiques": ["LocalTouristOffice", "LocalBusiness"],
    "Hebergement & restauration": ["Accommodation", "Restaurant"],
}
OTHER_FAMILY = "Autre"

# Additional categories that are displayed under a family's name but not scored as that family.
LABELLED_CATEGORIES = {
    "Patrimoine religieux": ["Cathedral"],
    "Chateaux & monuments": ["Palace"],
    "Musees & culture": ["ArtGallery"],
    "Nature & paysage": ["Cave"],
    "Parcs & jardins": ["Garden"],
    "Loisirs & sport": ["Zoo", "Aquarium"],
    "Randonnee & velo": ["CyclingRoute"],
    "Patrimoine technique": ["Lighthouse"],
    "Memoire & histoire": ["RemembranceSite", "ArcheologicalSite"],
    "Vignobles & terroir": ["Farm"],
    "Evenements & spectacles": ["Festival"],
    "Hebergement & restauration": ["Hotel", "FoodEstablishment"],
}


def _map_categories_to_families(
    categories_by_family: dict[str, list[str]],
) -> dict[str, str]:
    return {
        category: family
        for family, categories in categories_by_family.items()
        for category in categories
    }


FAMILY_BY_CATEGORY = _map_categories_to_families(SCORED_CATEGORIES)
LABEL_BY_CATEGORY = FAMILY_BY_CATEGORY | _map_categories_to_families(
    LABELLED_CATEGORIES
)

# A family bitmask has one bit for each of these, in this order.
FAMILIES = [OTHER_FAMILY, *SCORED_CATEGORIES]


def parse_categories(type_col: ColumnOrName) -> Column:
    """Parse a delimited `type` into its distinct non-generic categories, preserving order."""
    entries = F.transform(
        F.split(type_col, ";"),
        lambda entry: F.replace(trim_whitespace(entry), F.lit("schema:")),
    )
    valid_entries = F.filter(entries, lambda entry: F.length(entry) > 2)
    return F.array_except(valid_entries, F.lit(GENERIC_CATEGORIES))


def encode_family_bitmask(type_col: ColumnOrName) -> Column:
    """Encode a POI's families as a bitmask, defaulting to `OTHER_FAMILY` if it has none.

    Bitmasks combine with `bit_or`, so distinct families can be counted without a distinct aggregate.
    """
    bit_by_category = {
        category: 1 << FAMILIES.index(family)
        for category, family in FAMILY_BY_CATEGORY.items()
    }

    def set_family_bit(acc: Column, category: Column) -> Column:
        return F.coalesce(
            acc.bitwiseOR(map_values(category, bit_by_category, "int")), acc
        )

    bitmask = F.aggregate(parse_categories(type_col), F.lit(0), set_family_bit)
    return F.greatest(bitmask, F.lit(1 << FAMILIES.index(OTHER_FAMILY)))


def decode_family_bitmask(bitmask: ColumnOrName) -> Column:
    """Decode a bitmask from `encode_family_bitmask` into an array of family names."""
    return F.filter(
        F.lit(FAMILIES), lambda _, bit: F.bit_get(as_column(bitmask), bit) == 1
    )


def explode_categories(pois: DataFrame) -> DataFrame:
    """Return one row per POI and category, with the category's display label."""
    label = F.coalesce(map_values("categorie", LABEL_BY_CATEGORY), "categorie")
    exploded = pois.select(
        "poi_id", F.explode(parse_categories("type")).alias("categorie")
    )
    return exploded.withColumn("categorie_fr", label)


def build_category_dimension(categories: DataFrame) -> DataFrame:
    """Return the distinct categories with their scoring family and a surrogate key in name order."""
    family = F.coalesce(
        map_values("categorie", FAMILY_BY_CATEGORY), F.lit(OTHER_FAMILY)
    )
    distinct_categories = (
        categories.select("categorie").distinct().withColumn("famille", family)
    )
    return with_row_number(distinct_categories, "categorie_key", ["categorie"])
