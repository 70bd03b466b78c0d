"""Test the pipeline on a corpus with one defect of each type. Texts and secrets are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from railreach.operators.scratch import written
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import to_records, rows, session_settings

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_tables(data_dir, **tables: list[tuple]) -> str:
    for name, column_types in SCHEMAS.items():
        records = [dict(zip(column_types, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    rng = random.Random(1)
    question = random_text(rng, 15)
    texts = [random_text(rng, 60) for _ in range(240)]
    texts[200:] = [f"{text} you blockhead blockhead" for text in texts[200:]]
    texts[1:3] = texts[0], f"{texts[0]} again"
    texts[3] += f" {random_text(rng, 150_000)} {question}"
    texts[4] += f" {random_text(rng, 150_000)} password=made-up-for-the-test"
    texts[5:7] = None, ""
    docs = [
        (doc_id, text, rng.choice(["a", "b", None]), -1)
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[*docs, docs[7], (None, random_text(rng, 60), None, None)],
        labels=[(doc_id, int(doc_id >= 200)) for doc_id in range(240)],
        benchmark=[(1, question)],
    )

    cache_settings = {corpus_pipeline.SECRET_SCAN_CACHE_CONF: str(tmp_path / "ledger")}
    current_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        with session_settings(spark, cache_settings):
            previous_df, current_df = current_df, written(
                stage(spark, current_df, data_dir)
            )
        assert current_df.dtypes == previous_df.dtypes
        removed_df = previous_df.select("doc_id").exceptAll(current_df.select("doc_id"))
        removed_by_stage[name] = [row[0] for row in rows(removed_df)]
    assert removed_by_stage == {
        "toxicity": list(range(200, 240)),
        "near_duplicates": [1, 2, 6, 7],
        "decontamination": [3],
        "secrets": [],
    }
    [redacted] = to_records(current_df.filter("n_chars >= 0"))
    assert redacted["text"] == texts[4].rpartition(" ")[0] + " [REDACTED]"
    assert redacted["n_chars"] == len(redacted["text"])
    chunks = corpus_pipeline.STAGES[-1][1](spark, current_df, data_dir)
    assert rows(chunks.filter("start = 0").select("doc_id")) == rows(
        current_df.select("doc_id")
    )

    cached_scans = sorted((tmp_path / "ledger").iterdir())
    with session_settings(spark, cache_settings):
        assert rows(corpus_pipeline.run(spark, data_dir)) == rows(chunks)
    assert sorted((tmp_path / "ledger").iterdir()) == cached_scans


def test_empty_tables_produce_no_chunks(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(tmp_path))) == []
