"""Reference DuckDB SQL over the raw tables, used to test the emission factor jobs."""

from railreach.functions.sql import first_per, number, rounded

EMISSION_FACTORS = f"""
SELECT mode, mode_label, category, {rounded("kg * 1000", 3)} AS gco2e_per_km, distance_basis,
    ademe_id,
    'ADEME Base Carbone - ' || if(e.source = '', 'element ' || ademe_id, e.source) AS source,
    source_year
FROM (SELECT *, {number("valeur_totale", True)} AS kg FROM emission_elements) e
JOIN (VALUES
    ('43256', 'tgv', 'TGV', 'train', 'rail', 2022),
    ('43272', 'intercites', 'Intercites', 'train', 'rail', 2022),
    ('43255', 'ter', 'TER', 'train', 'rail', 2022),
    ('43809', 'voiture', 'Voiture moyenne', 'voiture', 'road', 2023),
    ('48811', 'avion', 'Avion court-courrier', 'avion', 'great_circle', 2023),
    ('43740', 'autocar', 'Autocar (longue distance)', 'autocar', 'road', 2024)
) curated(ademe_id, mode, mode_label, category, distance_basis, source_year) USING (ademe_id)
WHERE type_ligne = 'Elément' AND contains(unite_fr, 'passager.km') AND kg IS NOT NULL
{first_per("ademe_id", "kg, e.source")}
"""


def grams(factor_alias: str, path_km: str, direct_km: str) -> str:
    """Build SQL for grams of CO2e per passenger from the `EMISSION_FACTORS` row `factor_alias`."""
    return f"""({factor_alias}.gco2e_per_km * CASE {factor_alias}.distance_basis
        WHEN 'rail' THEN {path_km} WHEN 'road' THEN {direct_km} * 1.3 ELSE {direct_km} END)"""
