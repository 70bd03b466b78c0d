"""Tests for file I/O: archives, the emission export, JSON directories and delimited exports."""

import random
import re
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from railreach.sources.delimited import NULL_MARKER, SEPARATORS, export_delimited
from railreach.sources.gtfs_feeds import LandedFeeds
from tests.landing import to_csv_text, write_archive
from tests.support import sort_rows, get_physical_plan, rows, session_settings


def csv_edge_case_strings(extra_chars: str, size: int = 400) -> list[str]:
    """Generate random strings that exercise edge cases in CSV readers and writers."""
    rng = random.Random(1)
    tokens = [*extra_chars, *" \t\r\n,;\"\\#'", "\r\n", "NA", "N"]
    return ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(size)]


def test_archive_reader_maps_columns_by_header_and_preserves_text(spark, tmp_path):
    stops = [
        {"stop_id": str(i), "stop_name": name}
        for i, name in enumerate(csv_edge_case_strings("é😀"))
    ]
    first_csv = "\ufeff" + to_csv_text(
        ["stop_name", "unlisted", "stop_id"], stops[:200]
    )
    write_archive(
        tmp_path / "a.zip",
        {"feed/stops.txt": first_csv, "old/stops.txt": "stop_id\nold"},
    )
    second_csv = to_csv_text(["stop_id", "stop_name"], stops[200:]) + "short\r\n"
    write_archive(tmp_path / "deep" / "er" / "b.zip", {"stops.txt": second_csv})

    stops_df = (
        LandedFeeds(spark, tmp_path)
        .read("stops")
        .select("stop_id", "stop_name", "zone_id")
    )
    expected = [(stop["stop_id"], stop["stop_name"] or None, None) for stop in stops]
    assert rows(stops_df) == sort_rows([*expected, ("short", None, None)])


def test_reads_both_unpacked_and_zipped_feeds(spark, tmp_path):
    write_archive(
        tmp_path / "a.zip", {"routes.txt": "route_id\nzipped\n", "stops.txt": ""}
    )
    (tmp_path / "large").mkdir()
    (tmp_path / "large" / "routes.txt").write_text(
        'route_desc,route_id\n"a ""b""\nc",NA\n'
    )
    feeds = LandedFeeds(spark, tmp_path)

    routes_df = feeds.read("routes").select("route_id", "route_desc")
    assert rows(routes_df) == [("NA", 'a "b"\nc'), ("zipped", None)]
    feed_count, gaps = feeds.inspect()
    assert (feed_count, gaps["trips"].feeds, gaps["stops"].feeds, "routes" in gaps) == (
        2,
        2,
        1,
        False,
    )
    assert feeds.read("stops").isEmpty()


@pytest.mark.parametrize("is_zipped", [True, False], ids=["zipped", "unpacked"])
def test_chunked_parsing_of_large_file_preserves_text(spark, tmp_path, is_zipped):
    names = [*csv_edge_case_strings("é\0"), "a\r\nb", "c\0d", "line\n" * 300]
    stops = [{"stop_id": str(i), "stop_name": name} for i, name in enumerate(names)]
    header, _, body = to_csv_text(["stop_id", "stop_name"], stops).partition("\n")
    text = f'\ufeff{header}\nstray,5" gauge\n{body}'
    if is_zipped:
        write_archive(tmp_path / "2026" / "big.zip", {"stops.txt": text})
    else:
        (tmp_path / "2026" / "big").mkdir(parents=True)
        (tmp_path / "2026" / "big" / "stops.txt").write_bytes(text.encode())

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        stops_df = LandedFeeds(spark, tmp_path, chunk_bytes=60).read("stops")
    expected = [(stop["stop_id"], stop["stop_name"] or None) for stop in stops]
    expected.append(("stray", '5" gauge'))
    assert rows(stops_df.select("stop_id", "stop_name")) == sort_rows(expected)


def test_chunks_are_stored_in_small_row_groups(spark, tmp_path):
    rng = random.Random(1)
    lines = (rng.randbytes(500).hex() for _ in range(10_000))
    write_archive(tmp_path / "a.zip", {"stops.txt": "\n".join(["stop_id", *lines])})
    chunk_paths = LandedFeeds(spark, tmp_path, chunk_bytes=2**20)._chunks.inputFiles()
    files = [pq.read_metadata(path) for path in chunk_paths]
    row_group_sizes = [
        file.row_group(n).num_rows for file in files for n in range(file.num_row_groups)
    ]
    assert sum(row_group_sizes) == 10
    assert max(row_group_sizes) <= 2
    for file in (file for file in files if file.num_rows):
        assert (
            not file.row_group(0)
            .column(file.schema.names.index("content"))
            .is_stats_set
        )


def test_chunks_are_not_merged_when_no_quoted_field_spans_them(spark, tmp_path):
    write_archive(tmp_path / "a.zip", {"stops.txt": "stop_id\n" + '"quoted"\n' * 100})
    stops_df = LandedFeeds(spark, tmp_path, chunk_bytes=60).read("stops")
    assert len(stops_df.collect()) == 100
    assert (
        "collect_list"
        not in get_physical_plan(stops_df).partition("== Initial Plan ==")[0]
    )


def write_stops_file(landing_dir, content: bytes, is_zipped: bool) -> None:
    if is_zipped:
        write_archive(landing_dir / "north.zip", {"stops.txt": content})
    else:
        (landing_dir / "north").mkdir(parents=True)
        (landing_dir / "north" / "stops.txt").write_bytes(content)


@pytest.mark.parametrize("is_zipped", [True, False], ids=["zipped", "unpacked"])
def test_parse_rejects_only_malformed_records(spark, tmp_path, is_zipped):
    # Synthetic records, deliberately malformed.
    malformed_lines = [b'1,"a"b', b"2,a,b", b"3,caf\xe9", b'4,"never closed']
    valid_lines = [f'{i},""'.encode() for i in range(10, 1010)]
    lines = [
        b"",
        b"stop_id,stop_name",
        b'0,"two\nlines",',
        *malformed_lines,
        *valid_lines,
    ]
    write_stops_file(tmp_path, b"\r\n".join(lines), is_zipped)

    feeds = LandedFeeds(spark, tmp_path, chunk_bytes=640)
    parsed = feeds.parse("stops")
    expected = [("0", "two\nlines"), *((str(i), None) for i in range(10, 1010))]
    assert rows(parsed.kept.select("stop_id", "stop_name")) == sort_rows(expected)
    assert rows(
        parsed.rejected.where("feed LIKE '%north%'").select("record", "reason")
    ) == [
        ('1,"a"b', "misplaced_quote"),
        ("2,a,b", "extra_fields"),
        ("3,caf\N{REPLACEMENT CHARACTER}", "invalid_text"),
        ('4,"never closed', "unclosed_quote"),
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(parsed.kept))
    with pytest.raises(PySparkException, match="stops.txt of .*north"):
        feeds.read("stops").count()


@pytest.mark.parametrize("file_format", SEPARATORS)
def test_export_round_trips_and_overwrites_previous_export(
    spark, warehouse, file_format
):
    texts = [None, *csv_edge_case_strings("é😀\0\u2028", 1000)]
    timestamp = datetime(2026, 1, 3, 4, 5, 6, 789_012, UTC)
    data = [(text, i / 7, timestamp, texts[-i]) for i, text in enumerate(texts)] + [
        (None,) * 4
    ]
    df = spark.createDataFrame(data, "a string, x double, at timestamp, b string")

    export_delimited(df.limit(3), warehouse, "export", file_format)
    export_delimited(df, warehouse, "export", file_format)
    assert rows(warehouse.read("export")) == rows(df.replace(NULL_MARKER, None))
