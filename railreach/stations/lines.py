"""Rail line dimension, merged from five files that each provide one attribute per line section."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.functions.parsing import whole_number
from railreach.operators.frames import union_all
from railreach.operators.headers import Source
from railreach.operators.ranking import with_row_number

# Line file name -> (output column, source header used when it is not `valeur`).
LINE_FILES = {
    "region": ("region", "region"),
    "statut": ("statut", "statut"),
    "type": ("type_ligne", "type_ligne"),
    "ecartement": ("categorie_ligne", "catlig"),
    "nom": ("nom_ligne", "lib_ligne"),
}
REGION_SEPARATOR = " | "


def clean_line_file(name: str, file: DataFrame) -> DataFrame:
    """Return each line's minimum attribute value, or for regions, one row per line and region."""
    source = Source(file)
    attribute, header = LINE_FILES[name]
    header_map = {
        "code_ligne": "code_ligne",
        attribute: source.header_with("valeur", header),
    }
    sections = source.as_text(header_map).withColumn(
        "code_ligne", whole_number("code_ligne")
    )
    sections = sections.dropna(subset="code_ligne")
    if attribute == "region":
        return sections.distinct()
    return sections.groupBy("code_ligne").agg(F.min(attribute).alias(attribute))


def merge_lines(spark: SparkSession, cleaned_dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge the cleaned files into one row per line found in any of them.

    A missing file leaves its column null, except `nom_ligne`, which defaults to "Ligne <code>".
    """
    attributes_ddl = ", ".join(
        f"{attribute} string" for attribute, _ in LINE_FILES.values()
    )
    empty_df = spark.createDataFrame([], f"code_ligne bigint, {attributes_ddl}").limit(
        0
    )
    regions = F.array_join(F.sort_array(F.collect_set("region")), REGION_SEPARATOR)
    default_name = F.concat(F.lit("Ligne "), F.col("code_ligne").cast("string"))
    lines = (
        union_all([empty_df, *cleaned_dfs])
        .groupBy("code_ligne")
        .agg(
            F.coalesce(F.min("nom_ligne"), default_name).alias("nom_ligne"),
            F.when(F.count("region") > 0, regions).alias("region"),
            *(
                F.min(name).alias(name)
                for name in ("statut", "type_ligne", "categorie_ligne")
            ),
        )
    )
    return with_row_number(lines, "ligne_key", ["code_ligne"])
