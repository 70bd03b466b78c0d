"""Extract the main text of web pages by classifying their text blocks with a decision tree.

The features are the word count and link density of each block and its two neighbours, plus a few
properties of the enclosing elements. The tree is trained on a small table of labelled blocks. Each
page is processed whole within its input partition, so no shuffle is needed.

Input rows have `page_id`, `url` and `html`. Null HTML is treated as empty and yields no blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railreach.llm.arrays import to_list_array, lengths_to_group_ids, to_struct_array
from railreach.llm.decision_tree import DecisionTree
from railreach.llm.html_blocks import FEATURE_NAMES, split_page
from railreach.llm.page_examples import generate_example_pages
from railreach.llm.texts import apply_text_udf

_BLOCKS_SCHEMA = f"array<struct<text: string, {', '.join(f'{name}: double' for name in FEATURE_NAMES)}>>"


def extract_blocks(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per block with `page_id`, a zero-based `block` index, `text` and features."""
    parsed_df = pages.select(
        "page_id", *passthrough_cols, F.col("html").alias("text")
    ).select(
        "page_id",
        *passthrough_cols,
        apply_text_udf(_extract_block_features, _BLOCKS_SCHEMA).alias("blocks"),
    )
    exploded_df = parsed_df.select("*", F.posexplode("blocks").alias("block", "fields"))
    return exploded_df.select("page_id", "block", "fields.*", *passthrough_cols)


def label_blocks(pages: DataFrame) -> DataFrame:
    """Run `extract_blocks` and set `is_main` on blocks contained in the page's known `main_text`."""
    normalized_text_sql = (
        r"concat(' ', regexp_replace(main_text, r'(?U)\s+', ' '), ' ')"
    )
    blocks = extract_blocks(
        pages.withColumn("main_text", F.expr(normalized_text_sql)), "main_text"
    )
    is_main = F.expr("contains(main_text, concat(' ', text, ' '))")
    return blocks.withColumn("is_main", is_main).drop("main_text")


def generate_example_blocks(spark: SparkSession) -> DataFrame:
    """Generate about ten thousand labelled blocks from synthetic pages with common layouts."""
    pages = pa.table(
        list(zip(*generate_example_pages())), ["page_id", "html", "main_text"]
    )
    return label_blocks(spark.createDataFrame(pages).coalesce(1))


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts the blocks that `tree` classifies as main text."""

    tree: DecisionTree

    @classmethod
    def fit(
        cls,
        blocks: DataFrame,
        sample_rows: int = 200_000,
        depth: int = 10,
        leaf_cost: float = 6,
    ) -> MainTextExtractor:
        """Train on a hash-based sample of at most `sample_rows` labelled blocks.

        Blocks with a null label or feature are ignored. If none remain, the resulting extractor
        keeps every block.
        """
        sample = (
            blocks.dropna(subset=["is_main", *FEATURE_NAMES])
            .select(
                "is_main", *FEATURE_NAMES, F.xxhash64("page_id", "block").alias("lot")
            )
            .orderBy("lot")
            .limit(sample_rows)
            .toArrow()
        )
        features = np.column_stack([sample[name].to_numpy() for name in FEATURE_NAMES])
        labels = sample["is_main"].to_numpy().astype(bool)
        # Oversample main-text blocks so that a false negative costs twice as much as a false positive.
        oversampled_indices = lengths_to_group_ids(1 + labels)
        return cls(
            DecisionTree.grow(
                features[oversampled_indices],
                labels[oversampled_indices],
                depth,
                leaf_cost,
            )
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return each page's `page_id`, `url`, main `text` and its length in code points, `n_chars`.

        Main-text blocks are joined with a single space in document order. A page without any yields
        an empty string. Pages are never truncated, and duplicate rows are preserved.
        """
        html_df = pages.select("page_id", "url", F.col("html").alias("text"))
        main_text = apply_text_udf(partial(_extract_main_texts, self.tree), "string")
        n_chars = F.length("text").cast("long")
        return html_df.withColumn("text", main_text).withColumn("n_chars", n_chars)

    def rules(self) -> list[str]:
        """Return the learned decision rules, one line per leaf."""
        return list(self.tree.rules(FEATURE_NAMES))


def _split_pages(pages: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the text, features and page index of every block."""
    texts, features, block_counts = [], [], []
    for html in pages.to_pylist():
        page_texts, page_features = split_page(html)
        texts += page_texts
        features += page_features
        block_counts.append(len(page_texts))
    feature_matrix = np.array(features, np.float64).reshape(
        len(texts), len(FEATURE_NAMES)
    )
    return (
        pa.array(texts, pa.string()),
        feature_matrix,
        lengths_to_group_ids(np.array(block_counts)),
    )


def _extract_block_features(pages: pa.Array) -> pa.Array:
    texts, features, page_indices = _split_pages(pages)
    return to_list_array(
        to_struct_array(text=texts, **dict(zip(FEATURE_NAMES, features.T))),
        page_indices,
        len(pages),
    )


def _extract_main_texts(tree: DecisionTree, pages: pa.Array) -> pa.Array:
    texts, features, page_indices = _split_pages(pages)
    is_main = tree.predict(features)
    return pc.binary_join(
        to_list_array(texts.filter(is_main), page_indices[is_main], len(pages)), " "
    )
