"""Test the containment join against brute force, and license scanning on synthetic texts."""

import random

import numpy as np
import pytest

from railreach.llm.containment import TemplateIndex
from railreach.llm.license_notices import FULL_LICENSE_TEXTS
from railreach.llm.licenses import scan_licenses
from railreach.operators.sizing import BROADCAST_BYTES_KEY
from tests.llm.support import documents, with_edge_case_rows, tokenize
from tests.support import sort_rows, to_records, rows, session_settings

WRAPPED_LICENSE = """Intro.
 * Permission is hereby granted, free of charge, to ANYONE obtaining a copy\r
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction
 *
 * More words"""
DOCS = with_edge_case_rows(
    [
        "The MIT-License, the GNU General\nPublic license and the mit",
        "license apache licenses",
        WRAPPED_LICENSE,
        "All rights.\nReserved seats. Released under the BSD License.",
        "word " * 400_000 + "end.\nLicensed under CC BY-NC 4.0.",
    ]
)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.7, 0.9, 1.0])
def test_candidate_filtering_has_no_false_negatives(threshold):
    rng = random.Random(1)
    templates = [rng.choices(range(14), k=rng.randrange(11)) for _ in range(25)]
    word_sets = [sorted(rng.sample(range(14), rng.randrange(13))) for _ in range(300)]
    index = TemplateIndex(
        [np.array(words, np.int64) for words in templates], 14, threshold
    )
    members = np.array(
        [(set_id, word) for set_id, words in enumerate(word_sets) for word in words]
    ).T
    scored_pairs = [
        (set_id, template_id, len(set(words) & set(template)) / len(set(template)))
        for set_id, words in enumerate(word_sets)
        for template_id, template in enumerate(templates)
        if template
    ]
    assert list(zip(*index.join(*members))) == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]
    assert len(index.candidates(*members)[0]) < sum(
        pair[2] > 0 for pair in scored_pairs
    )


def test_detects_license_mentions_and_notices(spark):
    records = to_records(scan_licenses(documents(spark, DOCS)))
    word_counts = sort_rows((row["doc_id"], row["n_words"]) for row in records)
    assert word_counts == sort_rows(
        (doc_id, len(tokenize(text))) for doc_id, text in DOCS
    )
    by_id = {row["doc_id"]: row for row in records}
    assert by_id[None]["mentions"] == [
        {"word": 1, "label": "mit"},
        {"word": 5, "label": "gpl"},
    ]
    assert by_id[None]["labels"] == ["gpl", "mit"]
    assert by_id[2]["notices"] == [
        {"start_word": 1, "end_word": 29, "label": "mit", "containment": 22 / 24}
    ]
    assert (by_id[4]["labels"], by_id[4]["score"]) == (["cc", "cc-nc"], 1.0)
    for unmatched_id in (1, 3, -1, -2, -3):
        assert (by_id[unmatched_id]["labels"], by_id[unmatched_id]["score"]) == (
            [],
            0.0,
        )


def test_ignores_license_keywords_scattered_in_prose(spark):
    text = "She studied at MIT. The police released her under caution and kept her driving license."
    [record] = to_records(scan_licenses(documents(spark, [(1, text)])))
    assert (record["labels"], record["score"]) == ([], 0.0)


def test_detects_full_licenses_across_paragraphs(spark):
    full_texts = dict(FULL_LICENSE_TEXTS)
    filler = "\n" + "Something else.\n" * 200
    # Cover licenses that are commented out, reworded, or split up by unrelated text.
    expected = {
        filler + text.replace("\n", "\r\n# "): [label]
        for label, text in full_texts.items()
    }
    expected[
        full_texts["mit"].replace("hereby granted, free of charge", "given at no cost")
    ] = ["mit"]
    expected[full_texts["zlib"] + filler + full_texts["isc"]] = ["isc", "zlib"]
    expected[full_texts["zlib"].replace("\n\n", filler)] = []
    records = to_records(
        scan_licenses(documents(spark, enumerate(expected))).orderBy("doc_id")
    )
    assert [row["labels"] for row in records] == list(expected.values())
    assert [row["score"] for row in records[:4]] == [1.0] * 4 and 0.9 < records[4][
        "score"
    ] < 1


def test_labels_and_scores_match_sliding_window_scan(spark):
    rng, expected = random.Random(2), []
    templates = {
        f"t{n}": rng.choices("abcdefghijklmn", k=rng.randint(4, 9)) for n in range(6)
    }
    lines = [rng.choices("abcdefghijklmnop", k=rng.randint(1, 40)) for _ in range(120)]
    texts = list(zip(lines[:60], lines[60:]))
    for doc_id, blocks in enumerate(texts):
        scores = {
            label: max(
                len({*template} & {*block[start : start + len(template) * 3 // 2]})
                / len({*template})
                for block in blocks
                for start in range(len(block))
            )
            for label, template in templates.items()
        }
        matches = {label: score for label, score in scores.items() if score >= 0.8}
        expected.append((doc_id, tuple(matches), max(matches.values(), default=0)))
    docs_df = documents(
        spark, enumerate(".\n".join(map(" ".join, blocks)) for blocks in texts)
    )
    result_df = scan_licenses(
        docs_df, [(label, " ".join(text)) for label, text in templates.items()], 0.8
    )
    assert rows(result_df.select("doc_id", "labels", "score")) == expected


def test_batching_templates_does_not_change_results(spark):
    docs_df = documents(spark, DOCS)
    with session_settings(spark, {BROADCAST_BYTES_KEY: "5000"}):
        batched_rows = rows(scan_licenses(docs_df))
    assert batched_rows == rows(scan_licenses(docs_df))


def test_empty_tables_and_templates(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
    result_df = scan_licenses(
        documents(spark, [(1, "text")]), [("blank", "...")], names={}
    )
    assert rows(result_df) == [(1, 1, (), (), (), 0.0)]
    assert rows(scan_licenses(documents(spark, [(1, None)]))) == [
        (1, 0, (), (), (), 0.0)
    ]
