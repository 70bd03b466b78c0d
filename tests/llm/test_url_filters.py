"""Test URL filter verdicts against brute-force rule matching. All URLs are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from railreach.llm.digest_array import NOT_FOUND, Shard, encode_shard
from railreach.llm.queries import URL_RULES
from railreach.llm.url_filters import UrlFilter
from tests.llm.support import lower, table, with_conflicting_columns
from tests.support import sort_rows, rows

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://ORG/",
        "http://notorg/",
    ),
    *(
        "x://A.Example.org/en/12?q=/es/",
        "x://example.org?/es/",
        "x://É.com/de/#a",
        "x://a.com/DE/",
    ),
    *("a/b://example.org/es/\nc://d", "http://example.org:80/es/", "http://.com/fr/é"),
    "http://" + "a." * 100_000 + "com/de/" + "b" * 100_000,
]


@pytest.fixture(params=[2**30, -1], ids=["mapped", "joined"])
def max_bytes(request) -> int:
    return request.param


def make_rules_df(spark, rules):
    return table(spark, rules, host=pa.string(), path=pa.string(), verdict=pa.string())


def make_pages_df(spark, pages):
    return with_conflicting_columns(
        table(spark, pages, page_id=pa.int64(), url=pa.string())
    )


def expected_verdict(url: str | None, rules) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_verdicts_match_brute_force(spark, either_size, max_bytes):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "cc", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randrange(5)))

    rules = [
        *URL_RULES,
        *(
            (*generate_host_and_path(), rng.choice(["allow", "block"]))
            for _ in range(120)
        ),
    ]
    urls = EDGE_CASE_URLS + [
        "https://" + "".join(generate_host_and_path()) for _ in range(400)
    ]
    pages = [*enumerate(urls), (None, urls[-1]), (0, None)]
    verdicts_df = UrlFilter(make_rules_df(spark, rules), max_bytes=max_bytes).judge(
        make_pages_df(spark, pages)
    )
    assert rows(verdicts_df) == sort_rows(
        (page_id, *expected_verdict(url, rules)) for page_id, url in pages
    )


def test_keep_allowed_handles_edge_case_rules(spark, max_bytes):
    rules = [
        ("A.test", None, "allow"),
        ("a.test", "/x", "allow"),
        ("a.test", "/x", "block"),
    ]
    rules += [(None, "/", "allow"), ("b.test", "/", None), ("b.te", "st/", "allow")]
    pages = list(enumerate(["x://a.test", "x://a.test/xy", "x://b.test/", None]))
    default_block_filter = UrlFilter(make_rules_df(spark, rules), "block", max_bytes)
    allowed_df = default_block_filter.keep_allowed(make_pages_df(spark, pages))
    assert rows(allowed_df) == rows(make_pages_df(spark, pages[:1]))


def test_shard_lookup_resolves_digest_collisions():
    entries = {
        "key": ["c", "a", "b"],
        "value": [3, 1, 2],
        "digest": [9, 7, 7],
        "shard": [0] * 3,
    }
    content = encode_shard(pa.table(entries))["content"][0].as_py()
    lookup_keys = pa.array([b"b", b"a", b"c", b"c", b"z"], pa.large_binary())
    actual = Shard(np.frombuffer(content, np.uint8)).lookup(
        np.array([7, 7, 7, 9, 10]), lookup_keys
    )
    assert actual.tolist() == [2, 1, NOT_FOUND, 3, NOT_FOUND]


def test_empty_tables(spark, max_bytes):
    empty_filter = UrlFilter(make_rules_df(spark, []), max_bytes=max_bytes)
    default_verdicts_df = empty_filter.judge(make_pages_df(spark, [(1, "x://a/")]))
    assert rows(default_verdicts_df) == [(1, "a", "/", None, "allow")]
    assert rows(empty_filter.judge(make_pages_df(spark, []))) == []


def test_rules_above_size_limit_are_not_copied_to_executors(spark):
    files_before = spark.sparkContext.listFiles
    UrlFilter(make_rules_df(spark, URL_RULES), max_bytes=10)
    assert spark.sparkContext.listFiles == files_before
