"""Link spelling variants to a much more frequent canonical form at edit distance 1.

Neighbours (words one edit apart) are found with a variable-length gram index, in four steps:

1. Count the grams of all words. The most frequent ones form a dictionary of bounded size.
2. Split each word into grams using the dictionary, and bound the grams that one edit can affect.
3. Merge the posting lists. A neighbour appears in the list of every gram the edit did not affect.
   The shuffle intersects the shortest of those lists, so a long list is never read on its own. A
   candidate is then dropped if it lacks more of the word's grams than the bound allows.
4. Verify the remaining candidates by edit distance.

There are no false negatives. The texts are read once, and only distinct words are shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.llm.texts import iter_chunks, apply_text_udf, text_or_empty
from railreach.llm.variable_grams import (
    INDEX_ENTRY_SCHEMA,
    GramDictionary,
    GramSettings,
    count_grams,
)
from railreach.operators.joins import enrich
from railreach.operators.scratch import written
from railreach.operators.sizing import (
    ROWS_PER_TASK_KEY,
    MeasuredFrame,
    checkpoint_and_measure,
    get_size_limit,
    spread,
)

#: Matches an ASCII or Latin-1 letter.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Sample one in this many words to estimate posting list sizes. This only affects how lists are split.
_WORDS_PER_PROBE = 16


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each maximal run of at least `min_length` letters.

    Only A-Z is lowercased. Texts are read in full, and a null text produces no rows.
    """
    tokens = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    token = F.col("run")
    # `lower` is much faster, but is only correct here for pure ASCII tokens.
    lowercased = F.when(
        F.octet_length(token) == F.length(token), F.lower(token)
    ).otherwise(F.translate(token, string.ascii_uppercase, string.ascii_lowercase))
    exploded = docs.select("doc_id", F.explode(tokens).alias("run"))
    return exploded.select("doc_id", lowercased.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return the count `n` of each `word` that meets `min_length` (code points) and `min_count`."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    counts: DataFrame, ratio: float = 10, settings: GramSettings = GramSettings()
) -> DataFrame:
    """Return each `word` with its canonical `form`, `root`, count `n`, `n_near` and `form_n`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's form is its most frequent neighbour, with ties going to the first in sort order, provided
    that it is at least `ratio` times as frequent; otherwise the form is null. The root is the last
    word in the chain of forms, or the word itself if it has no form.

    Counts for duplicate words are summed. Rows with a null word or without a positive count are
    ignored. Words may have any length, and empty input gives an empty result.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more common than its variants, or roots would not exist."
        )
    words = _aggregate_vocabulary(counts)
    symmetric_pairs_expr = (
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    neighbours = (
        _join_near_pairs(words, settings)
        .selectExpr(symmetric_pairs_expr)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-near_n AS rarity, near)) AS best"),
        )
    )
    has_form = f"-best.rarity >= {ratio}BD * n"
    forms = words.frame.join(neighbours, "word", "left").selectExpr(
        *(
            "word",
            f"if({has_form}, best.near, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
        ),
        f"if({has_form}, -best.rarity, NULL) AS form_n",
    )
    return _with_roots(written(forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_near_pairs(
    counts: DataFrame, settings: GramSettings = GramSettings()
) -> DataFrame:
    """Return each neighbour pair once as (`word`, `n`, `other`, `other_n`), with `word < other`."""
    return _join_near_pairs(_aggregate_vocabulary(counts), settings)


def _aggregate_vocabulary(counts: DataFrame) -> MeasuredFrame:
    grouped = counts.filter("word IS NOT NULL AND n > 0").groupBy("word")
    return checkpoint_and_measure(grouped.agg(F.sum("n").alias("n")))


def _build_gram_dictionary(
    texts: DataFrame, num_words: int, settings: GramSettings
) -> GramDictionary:
    gram_counts = (
        texts.select(text_or_empty())
        .mapInArrow(
            partial(_count_grams_in_partition, settings), "gram long, count long"
        )
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    most_frequent = gram_counts.orderBy(F.desc("count"), "gram").limit(
        settings.dictionary_size
    )
    return GramDictionary(most_frequent.toArrow(), num_words, settings)


def _count_grams_in_partition(
    settings: GramSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for words in (batch.column(0) for batch in batches):
        yield from (count_grams(words[rows], settings) for rows in iter_chunks(words))


def _join_near_pairs(words: MeasuredFrame, settings: GramSettings) -> DataFrame:
    texts = spread(words, "word").withColumnRenamed("word", "text")
    entry = apply_text_udf(
        _build_gram_dictionary(texts, words.rows, settings).entries, INDEX_ENTRY_SCHEMA
    )
    index = written(
        texts.withColumn("entry", entry).selectExpr("text AS word", "n", "entry.*")
    )
    postings = index.withColumn("list", F.explode("lists")).drop("lists")
    left, right, join_keys = _tile_postings(postings)
    return (
        left.alias("a")
        .join(right.alias("b").hint("merge"), join_keys)
        .filter("""bit_count(a.grams & ~b.grams) <= a.affected
            AND bit_count(b.grams & ~a.grams) <= b.affected
            AND a.word < b.word AND levenshtein(a.word, b.word, 1) = 1""")
        .selectExpr("a.word", "a.n", "b.word AS other", "b.n AS other_n")
        .distinct()
    )


def _tile_postings(postings: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of the self-join and the join keys.

    To limit skew, a posting list that is too large for one task is salted into square tiles.
    """
    tile_size = math.isqrt(get_size_limit(postings.sparkSession, ROWS_PER_TASK_KEY))
    sampled = postings.filter(f"pmod(xxhash64(word), {_WORDS_PER_PROBE}) = 0").groupBy(
        "list"
    )
    split_counts = sampled.agg(
        F.ceil(F.count("*") * _WORDS_PER_PROBE / tile_size).alias("parts")
    )
    skewed_lists = checkpoint_and_measure(split_counts.filter("parts > 1"))
    if not skewed_lists.rows:
        return postings, postings, ["list"]
    with_splits = enrich(postings, skewed_lists, "list", "left").fillna({"parts": 1})
    salt = F.expr("pmod(hash(word), parts)")
    all_salts = F.expr("explode(sequence(0, parts - 1))")
    return (
        with_splits.withColumn("row", salt).withColumn("column", all_salts),
        with_splits.withColumn("column", salt).withColumn("row", all_salts),
        ["list", "row", "column"],
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add `root` by pointer jumping, following only forms that have a form of their own."""
    distinct_forms = forms.selectExpr("form AS word").dropna().distinct()
    intermediate_forms = forms.filter("form IS NOT NULL").join(
        distinct_forms, "word", "left_semi"
    )
    links = checkpoint_and_measure(
        intermediate_forms.selectExpr("word AS start", "form AS root"), moved="count(*)"
    )
    while links.figures["moved"]:
        edges = links.frame.select("start", "root")
        next_hops = enrich(
            edges, links.part(edges.toDF("root", "next")), "root", "left"
        )
        links = checkpoint_and_measure(
            next_hops.withColumn("root", F.coalesce("next", "root")),
            moved="count(next)",
        )
    root_lookup = links.part(links.frame.select("start", "root"))
    joined = enrich(
        forms.withColumn("start", F.coalesce("form", "word")),
        root_lookup,
        "start",
        "left",
    )
    return joined.withColumn("root", F.coalesce("root", "start"))
