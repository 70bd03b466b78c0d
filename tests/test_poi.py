"""Tests for parsing POI documents and merging POI versions. All documents are synthetic."""

import json
from datetime import date, timedelta
from railreach.poi import categories, deliveries, documents
from railreach.sources.raw import SCHEMAS
from tests.builders import MONDAY, make_poi_json
from tests.support import to_records, rows


def flatten_documents(spark, *bodies) -> list[dict]:
    texts = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    files_df = spark.createDataFrame(enumerate(texts), "source_file int, body string")
    return to_records(documents.flatten(files_df).orderBy("source_file"))


def test_document_must_be_single_valid_json_object(spark):
    expected_errors = {
        ' {"a": 1, "a": 2}\n': None,
        "": "invalid_json",
        '{"a": [1': "invalid_json",
        '{"a": 1} more': "invalid_json",
        '{"a": 1}, 2': "invalid_json",
        '{"a": 1}]': "invalid_json",
        '[{"a": 1}]': "not_object",
        "null": "not_object",
        '"{}"': "not_object",
    }
    assert [row["fault"] for row in flatten_documents(spark, *expected_errors)] == list(
        expected_errors.values()
    )


def test_duplicate_keys_use_last_value_without_relaxing_session_parsing(spark):
    [record] = flatten_documents(
        spark, '{"@id": "a", "rdfs:label": {"fr": [], "fr": ["c"]}, "@id": "b"}'
    )
    assert (record["id"], record["label_fr"]) == ("b", "c")
    assert rows(spark.sql("""SELECT try_parse_json('{"a": 1, "a": 2}') IS NULL""")) == [
        (True,)
    ]


def test_duplicate_keys_do_not_mask_invalid_json(spark):
    values = [
        "'b'",
        "NaN",
        "01",
        "+1",
        '"\t"',
        '"\\x"',
        "[1,]",
        "/**/ 1",
        "tru",
        "1} {",
        '"b',
    ]
    values += [
        "[" * 5000 + "]" * 5000,
        "9" * 5000,
        '1}], "b": [{"c": 1',
        "1}]}",
        "1}]} [",
    ]
    records = flatten_documents(
        spark, *(f'{{"a": 1, "a": {value}}}' for value in values)
    )
    assert [row["fault"] for row in records] == ["invalid_json"] * len(values)


def test_missing_and_mistyped_fields(spark):
    empty, sparse, mistyped = flatten_documents(
        spark,
        {},
        {
            "@type": ["A ", ""],
            "hasContact": [{"schema:email": ["a@example.org", "b@example.org"]}, {}],
            "isLocatedAt": [{"schema:address": [{"schema:streetAddress": []}]}],
        },
        {
            "@id": 7,
            "@type": "Museum",
            "rdfs:label": {"fr": "not a list"},
            "rdfs:comment": {"fr": [{"nested": 1}]},
            "hasContact": [{"schema:email": ["a", None], "schema:telephone": [1]}],
            "isLocatedAt": {"schema:geo": {"schema:latitude": "45"}},
        },
    )

    def get_non_null_fields(row):
        return {
            name: row[name]
            for name in documents.BRONZE_COLUMNS[:-1]
            if row[name] is not None
        }

    assert get_non_null_fields(empty) == {"type": ""}
    assert get_non_null_fields(sparse) == {
        "type": "A ; ",
        "contact_email": "a@example.org; b@example.org",
        "contact_telephone": "",
    }
    assert (get_non_null_fields(mistyped), mistyped["fault"]) == ({}, None)


def test_numeric_coordinates_are_formatted_as_plain_decimals(spark):
    cases = {
        "0": "0",
        "48.850": "48.85",
        "2.0": "2",
        "1e-7": "0.0000001",
        '" 4,5"': " 4,5",
    }
    cases |= {'""': None, "null": None, "true": None, "[1]": None}
    bodies = (
        f'{{"isLocatedAt": [{{"schema:geo": {{"schema:latitude": {v}}}}}]}}'
        for v in cases
    )
    assert [row["latitude"] for row in flatten_documents(spark, *bodies)] == list(
        cases.values()
    )


def test_categories_are_cleaned_and_labelled(spark):
    pois = [("1", "schema:Museum; Museum;\tThing; ab; Zoo; schema:Kiosk"), ("2", None)]
    assert rows(
        categories.explode_categories(spark.createDataFrame(pois, ["poi_id", "type"]))
    ) == [
        ("1", "Kiosk", "Kiosk"),
        ("1", "Museum", "Musees & culture"),
        ("1", "Zoo", "Loisirs & sport"),
    ]


def test_merge_deliveries_is_incremental_and_idempotent(spark, warehouse):
    update_dates = ["2026-01-02", "2026-01-03", "2026-01-01"]
    sunday = MONDAY + timedelta(days=6)
    files = [
        (
            f"{week}.json",
            sunday + timedelta(weeks=week),
            make_poi_json("poi", day, 45, 2, [], day),
        )
        for week, day in enumerate(update_dates)
    ]

    def run_merge(landed_files):
        df = spark.createDataFrame(landed_files, SCHEMAS["poi_documents"])
        merged_df = deliveries.merge_deliveries(warehouse, df)
        return rows(
            merged_df.select("nom_fr", "inserted_week", "updated_week", "nb_updates")
        )

    assert run_merge(files[:1]) == [
        ("2026-01-02", date(2026, 6, 1), date(2026, 6, 1), 0)
    ]
    assert run_merge(files) == [("2026-01-03", date(2026, 6, 1), date(2026, 6, 8), 1)]
    version_before = warehouse.version(deliveries.MERGED_TABLE)
    run_merge(files)
    assert warehouse.version(deliveries.MERGED_TABLE) == version_before


def test_late_arriving_files_backfill_partially_merged_week(spark, warehouse):
    def make_file_row(name, day_offset, poi_id, updated_at):
        return (
            name,
            MONDAY + timedelta(days=day_offset),
            make_poi_json(poi_id, name, 45, 2, [], updated_at),
        )

    def run_merge(*files):
        df = spark.createDataFrame(files, SCHEMAS["poi_documents"])
        merged_df = deliveries.merge_deliveries(warehouse, df)
        return rows(
            merged_df.select(
                "source_file", "inserted_week", "updated_week", "nb_updates"
            )
        )

    initial_files = [
        make_file_row("a1", 0, "a", "2026-01-01"),
        make_file_row("a2", 7, "a", "2026-01-02"),
    ]
    late_files = [
        make_file_row("a3", 3, "a", "2026-01-03"),
        make_file_row("b1", 3, "b", None),
    ]
    week1, week2 = date(2026, 6, 1), date(2026, 6, 8)
    assert run_merge(*initial_files) == [("a2", week1, week2, 1)]
    assert run_merge(*initial_files, *late_files) == [
        ("a3", week1, week1, 0),
        ("b1", week1, week1, 0),
    ]
