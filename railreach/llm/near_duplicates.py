"""Cluster near-duplicate documents using BagMinHash LSH candidates and exact verification.

Exact duplicates are first collapsed into one node. Nodes that share a band hash form a bucket, and
two nodes in a bucket are linked if their weighted Jaccard similarity meets the threshold. Duplicate
classes are the connected components, which are found without enumerating all pairs in a bucket:

1. Each node is verified against one hub, the smallest node id in its buckets. This resolves a group
   of near-identical documents of any size with one comparison per node.
2. In a bucket that still has several classes, the minority nodes (those outside its largest class)
   are screened against all its nodes in tiles of bounded size, using a bitmap upper bound with no
   false negatives. Each minority node's top candidates are verified. Buckets with many minority
   nodes, typically due to boilerplate, first drop nodes with too many unique shingles to match.
3. Step 2 repeats with a growing candidate quota until no candidate list is truncated. Any two nodes
   in a bucket are then either in the same class or proven dissimilar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railreach.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    lengths_to_group_ids,
    concat_ranges,
    to_struct_array,
    runs,
    to_binary,
)
from railreach.llm.bag_minhash import Bags, ParityBitmaps, hash_bands
from railreach.llm.texts import (
    iter_chunks,
    apply_text_udf,
    text_or_empty,
    unique_column_name,
)
from railreach.operators.frames import union_all
from railreach.operators.graph import connected_components
from railreach.operators.joins import enrich
from railreach.operators.ranking import top_per_group
from railreach.operators.scratch import release_unused, written
from railreach.operators.sieve import bloom_enrich
from railreach.operators.sizing import (
    ROWS_PER_TASK_KEY,
    MeasuredFrame,
    checkpoint_and_measure,
    get_size_limit,
)

_SKETCH_SCHEMA = "struct<size: long, bands: array<long>, bitmap: binary>"
# A node in a tile, including its bitmap and comparisons, costs as much as this many ordinary rows.
_ROWS_PER_NODE = 500
_PAIRS_PER_BATCH = 2**19
_FIRST_QUOTA, _QUOTA_GROWTH = 4, 16
# Well above the floating-point error in a sum of shingle shares.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A shingle is `shingle_words` consecutive words. A word is a run of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. A pair with similarity s shares no band with
    probability (1 - s ** rows) ** bands: by default 6 in 100,000 at 0.8, and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle bag `size`, LSH `bands` and parity `bitmap`."""
        bags = Bags.of(texts, self.shingle_words)
        band_hashes = hash_bands(bags.signatures(self.bands * self.rows), self.bands)
        bitmaps = bags.bitmaps()
        return to_struct_array(
            size=bags.sizes,
            bands=pa.ListArray.from_arrays(
                np.arange(0, band_hashes.size + 1, self.bands), band_hashes.ravel()
            ),
            bitmap=to_binary(bitmaps.words, bitmaps.bounds).cast(pa.binary()),
        )

    def shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode (`node`, `text`) rows into each distinct `shingle` and its `share` of the bag."""
        for nodes in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            bags = Bags.of(nodes["text"], self.shingle_words)
            shares = bags.counts / bags.sizes[bags.texts]
            columns = [
                nodes["node"].take(bags.texts),
                bags.shingles.view(np.int64),
                shares,
            ]
            yield pa.record_batch(columns, ["node", "shingle", "share"])

    def between(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Compute the exact row-wise weighted Jaccard similarity of two text arrays."""
        left, right = (
            Bags.of(side, self.shingle_words) for side in (texts, other_texts)
        )
        return pa.array(left.similarities(right))


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest id in its class) and `class_size`.

    A class contains all documents transitively connected as near duplicates. A text shorter than
    one shingle matches only texts with the same words, and a text with no words matches only exact
    duplicates. Null text is treated as empty, and duplicate rows are each counted. `class_id` is
    null if all ids in the class are null.
    """
    return _assign_classes(docs, similarity)[0].select(
        "doc_id", "class_id", "class_size"
    )


def explain_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the output of `find_duplicate_classes` with match details for each text.

    `n_links` counts the distinct texts verified as its near duplicates, `partner_id` is the
    smallest id of the most similar one, and `similarity` is their exact similarity. Texts already
    known to share a class are not compared, so a large class has far fewer links than pairs. A
    text with only exact duplicates, or no duplicates, has no links.
    """
    classified, links = _assign_classes(docs, similarity)
    symmetric_links = links.selectExpr(
        "stack(2, src, dst, dst, src) AS (own, node)", "similarity"
    ).distinct()
    classified = written(classified.select("doc_id", "class_id", "class_size", "node"))
    min_doc_ids = (
        classified.filter("class_size > 1")
        .groupBy("node")
        .agg(F.min("doc_id").alias("id"))
    )
    best_match_expr = "min(struct(-similarity AS gap, isnull(id), id)) AS best"
    link_stats = (
        enrich(symmetric_links, min_doc_ids, "node")
        .groupBy("own")
        .agg(F.expr("count(*) n"), F.expr(best_match_expr))
    )
    return enrich(
        classified, link_stats.withColumnRenamed("own", "node"), "node", "left"
    ).selectExpr(
        *("doc_id", "class_id", "class_size", "coalesce(n, 0) AS n_links"),
        *("best.id AS partner_id", "-best.gap AS similarity"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class, one with the smallest `doc_id`, preserving all columns."""
    duplicate_keys = checkpoint_and_measure(
        _assign_classes(docs, similarity)[0]
        .groupBy("address", "is_kept")
        .count()
        .filter(~F.col("is_kept") | (F.col("count") > 1))
        .drop("count"),
        repeated="count_if(is_kept)",
    )
    key_col, is_kept_col, rank_col = (
        unique_column_name(docs, name) for name in ("address", "is_kept", "copy")
    )
    keep_flags = duplicate_keys.part(duplicate_keys.frame.toDF(key_col, is_kept_col))
    flagged = bloom_enrich(
        docs.withColumn(key_col, _row_key()), keep_flags, [key_col], "left"
    )
    deduplicated = flagged.filter(F.isnull(is_kept_col))
    if duplicate_keys.figures["repeated"]:
        first_per_key = top_per_group(
            flagged.filter(F.col(is_kept_col)), [key_col], [key_col], 1, rank_col
        )
        deduplicated = deduplicated.union(first_per_key.drop(rank_col))
    return deduplicated.drop(key_col, is_kept_col)


def _content_hash() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _row_key() -> Column:
    """Build a non-null row key from the content hash and `doc_id`."""
    return F.concat(_content_hash(), F.concat_ws("", "doc_id").cast("binary"))


def _assign_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key (`address`), `node`, class and `is_kept` flag, plus the verified links."""
    sketch = apply_text_udf(similarity.sketch, _SKETCH_SCHEMA).alias("sketch")
    sketches = written(
        docs.select("doc_id", _row_key().alias("address"), sketch).select(
            "doc_id",
            "address",
            "sketch.*",
            F.monotonically_increasing_id().alias("node"),
        )
    ).withColumn("content", F.substring("address", 1, 16))
    rows = enrich(
        sketches,
        _min_node_per_duplicate_key(sketches, "content", "first"),
        "content",
        "left",
    )
    canonical_node = F.coalesce("first", "node")

    colliding_nodes = _sharing(rows.filter(F.col("node") == canonical_node))
    link_finder = _LinkFinder(docs, sketches, colliding_nodes, similarity)
    members = _with_class_id(
        rows.select("doc_id", "address", canonical_node.alias("node")),
        link_finder.roots(),
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "address")).alias(
        "leader"
    )
    classes = (
        members.groupBy("class")
        .agg(representative, F.count("*").alias("size"))
        .filter("size > 1")
    )
    classified = enrich(members, classes, "class", "left").select(
        *(
            "doc_id",
            "address",
            "node",
            F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
        ),
        F.coalesce("size", F.lit(1)).alias("class_size"),
        (F.coalesce("leader.address", "address") == F.col("address")).alias("is_kept"),
    )
    return classified, union_all(link_finder.verified)


def _with_class_id(nodes: DataFrame, roots: MeasuredFrame) -> DataFrame:
    with_roots = enrich(nodes, roots, "node", "left")
    return with_roots.withColumn("class", F.coalesce("root", "node")).drop("root")


def _min_node_per_duplicate_key(
    nodes: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Return each duplicated value of `key_col`, with its smallest node id as `output_col`."""
    groups = nodes.groupBy(key_col).agg(
        F.min("node").alias(output_col), F.count("*").alias("nodes")
    )
    return groups.filter("nodes > 1").drop("nodes")


def _sharing(nodes: DataFrame) -> MeasuredFrame:
    """Return each `node` with an LSH collision, its shared `bands` and its hub as `partner`."""
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    return checkpoint_and_measure(
        enrich(
            node_bands, _min_node_per_duplicate_key(node_bands, "band", "hub"), "band"
        )
        .groupBy("node")
        .agg(F.collect_list("band").alias("bands"), F.min("hub").alias("partner"))
    )


class _LinkFinder:
    """Finds near-duplicate links among nodes that share an LSH bucket."""

    def __init__(
        self,
        docs: DataFrame,
        sketches: DataFrame,
        colliding_nodes: MeasuredFrame,
        similarity: SimilarityConfig,
    ) -> None:
        self._spark = docs.sparkSession
        self._sharing = colliding_nodes
        self._similarity = similarity
        self._tasks = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        self._tile_nodes = max(
            8, get_size_limit(self._spark, ROWS_PER_TASK_KEY) // _ROWS_PER_NODE
        )
        node_sketches = sketches.select("node", "address", "size", "bitmap")
        self._nodes = checkpoint_and_measure(
            node_sketches.join(colliding_nodes.lookup, "node", "left_semi")
        )
        texts = docs.select(_row_key().alias("address"), text_or_empty().alias("text"))
        node_keys = self._nodes.part(self._nodes.frame.select("address", "node"))
        candidates = bloom_enrich(texts, node_keys, ["address"])
        self._texts = written(candidates.select("node", "text").distinct())
        #: Links verified so far, with columns `src`, `dst` and `similarity`.
        self.verified: list[DataFrame] = []

    def roots(self) -> MeasuredFrame:
        """Map each linked `node` to the `root` that identifies its connected component."""
        hub_pairs = self._sharing.part(self._sharing.frame.filter("node != partner"))
        links = self._verified(hub_pairs)
        # Use each node's hub as its initial class. This may split a class but never merges two.
        roots = links.part(links.frame.toDF("node", "root"))
        quota = _FIRST_QUOTA
        while True:
            release_unused(self._spark)
            pairs = checkpoint_and_measure(
                self._candidates(roots, quota), full=f"count_if(position = {quota})"
            )
            if pairs.rows or quota == _FIRST_QUOTA:
                links = self._verified(pairs).union(roots)
                release_unused(self._spark)
                roots = checkpoint_and_measure(connected_components(links))
            if not pairs.figures["full"]:
                return roots
            quota *= _QUOTA_GROWTH

    def _verified(self, pairs: MeasuredFrame) -> MeasuredFrame:
        """Record and return as links the (`node`, `partner`) pairs that meet the threshold."""
        # Salt the join to avoid skew: one hub may be the partner of a third of all nodes.
        salted = pairs.frame.select(
            "node", "partner", _node_salt(F.lit(self._tasks)).alias("salt")
        )
        partner_keys = pairs.part(salted.select("partner", "salt").distinct())
        partner_texts = self._texts.toDF("partner", "other").join(
            partner_keys.lookup, "partner"
        )
        similarity = apply_text_udf(self._similarity.between, "double", "other")
        links = checkpoint_and_measure(
            self._texts.join(pairs.part(salted).lookup, "node")
            .join(partner_texts, ["partner", "salt"])
            .select("node", "partner", similarity)
            .toDF("src", "dst", "similarity")
            .filter(F.col("similarity") >= self._similarity.threshold)
        )
        self.verified.append(links.frame)
        return links.part(links.frame.drop("similarity"))

    def _candidates(self, roots: MeasuredFrame, quota: int) -> DataFrame:
        """Return the top `quota` candidate partners from other classes for each minority node."""
        classified = _with_class_id(self._sharing.frame, roots)
        members = classified.select("node", "class", F.explode("bands").alias("band"))
        mixed_buckets = self._mixed_buckets(members)
        if mixed_buckets.figures["crowded"]:
            members = self._without_loners(
                members, mixed_buckets.part(mixed_buckets.frame.filter("across > 1"))
            )
            mixed_buckets = self._mixed_buckets(members)
        # Each bucket is a grid of tiles. A minority node is replicated along one column as a probe
        # (`asks`), and every node is replicated along one row as a target (`answers`).
        is_minority = F.col("class") != F.col("main")
        grid_cols = F.col("across")
        grid_rows = F.col("down")
        target_tiles = F.sequence(
            _node_salt(grid_rows) * grid_cols,
            (_node_salt(grid_rows) + 1) * grid_cols - 1,
        )
        probe_tiles = F.sequence(
            _node_salt(grid_cols), grid_rows * grid_cols - 1, grid_cols
        )
        tiles = F.when(is_minority, F.array_union(probe_tiles, target_tiles)).otherwise(
            target_tiles
        )
        tile_assignments = (
            enrich(members, mixed_buckets, "band")
            .withColumn("tile", F.explode(tiles))
            .select(
                *("node", "class", F.xxhash64("band", "tile").alias("tile")),
                (
                    is_minority & (F.col("tile") % grid_cols == _node_salt(grid_cols))
                ).alias("asks"),
                (F.expr("tile div across") == _node_salt(grid_rows)).alias("answers"),
            )
            .join(self._nodes.lookup, "node")
            .drop("address")
        )
        screen_partition = partial(_screen_tiles, self._similarity.threshold, quota)
        screened = (
            tile_assignments.repartition(self._tasks, "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(screen_partition, "node long, partner long, ceiling double")
        )
        # A pair may occur in several buckets; its duplicate rows share a rank and are deduplicated.
        rank = F.dense_rank().over(
            Window.partitionBy("node").orderBy(F.desc("ceiling"), "partner")
        )
        ranked = screened.select("node", "partner", rank.alias("position"))
        return ranked.filter(F.col("position") <= quota).distinct()

    def _mixed_buckets(self, members: DataFrame) -> MeasuredFrame:
        """Return each multi-class `band`, its largest class (`main`) and grid size (`across`, `down`)."""
        buckets = (
            members.groupBy("band", "class")
            .count()
            .groupBy("band")
            .agg(
                F.max_by("class", "count").alias("main"),
                F.ceil((F.sum("count") - F.max("count")) / self._tile_nodes).alias(
                    "across"
                ),
                F.ceil(F.sum("count") / self._tile_nodes).alias("down"),
            )
        )
        return checkpoint_and_measure(
            buckets.filter("across > 0"), crowded="count_if(across > 1)"
        )

    def _without_loners(
        self, members: DataFrame, oversized_buckets: MeasuredFrame
    ) -> DataFrame:
        """Prune members of oversized buckets that cannot match any other node in those buckets.

        Similarity is bounded above by the fraction of a bag that also occurs in other bags.
        Counting shingles gives that fraction without any pairwise comparison.
        """
        oversized_bands = oversized_buckets.part(
            oversized_buckets.frame.selectExpr("band", "true AS is_crowded")
        )
        flagged = enrich(members, oversized_bands, "band", "left")
        unique_shingles = (
            self._texts.join(flagged.filter("is_crowded"), "node", "left_semi")
            .mapInArrow(
                self._similarity.shingles, "node long, shingle long, share double"
            )
            .groupBy("shingle")
            .agg(
                F.expr("count(*) bags"),
                F.expr("min(node) node"),
                F.expr("min(share) share"),
            )
            .filter("bags = 1")
        )
        unmatchable_nodes = (
            unique_shingles.groupBy("node")
            .agg(F.sum("share").alias("share"), F.lit(True).alias("is_crowded"))
            .filter(F.col("share") > 1 - self._similarity.threshold + _TOLERANCE)
        )
        return written(
            flagged.join(unmatchable_nodes, ["node", "is_crowded"], "left_anti").drop(
                "is_crowded"
            )
        )


def _node_salt(num_salts: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_salts)


def _screen_tiles(
    threshold: float, quota: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Screen rows sorted by tile, buffering each batch's last tile as it may span batches."""
    pending = []
    for batch in batches:
        tile_assignments = pa.concat_batches([*pending, batch])
        last_tile_start = runs(tile_assignments["tile"].to_numpy())[0][-1]
        pending = [tile_assignments[last_tile_start:]]
        if last_tile_start:
            yield from _screen_candidates(
                threshold, quota, tile_assignments[:last_tile_start]
            )
    for tile_assignments in pending:
        yield from _screen_candidates(threshold, quota, tile_assignments)


def _screen_candidates(
    threshold: float, quota: int, tile_assignments: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each probe node's top `quota` targets in its tile, ranked by similarity upper bound."""
    column_names = "node", "class", "tile", "asks", "answers", "size"
    nodes, classes, tiles, is_probe, is_target, sizes = (
        np.asarray(tile_assignments[name]) for name in column_names
    )
    bitmaps = ParityBitmaps(*from_binary(tile_assignments["bitmap"], np.uint64), sizes)
    probe_idx = np.flatnonzero(is_probe)
    target_idx = np.flatnonzero(is_target)
    low, high = (
        np.searchsorted(tiles[target_idx], tiles[probe_idx], side)
        for side in ("left", "right")
    )
    for start, count in zip(
        *runs(lengths_to_offsets(high - low)[:-1] // _PAIRS_PER_BATCH)
    ):
        chunk = slice(start, start + count)
        left = probe_idx[chunk][lengths_to_group_ids(high[chunk] - low[chunk])]
        right = target_idx[concat_ranges(low[chunk], high[chunk] - low[chunk])]
        is_cross_class = classes[left] != classes[right]
        left = left[is_cross_class]
        right = right[is_cross_class]
        upper_bounds = bitmaps.ceilings(left, right)
        top_idx = np.flatnonzero(upper_bounds >= threshold)
        top_idx = top_idx[
            np.lexsort((nodes[right[top_idx]], -upper_bounds[top_idx], left[top_idx]))
        ]
        top_idx = top_idx[concat_ranges(0, runs(left[top_idx])[1]) < quota]
        columns = [nodes[left[top_idx]], nodes[right[top_idx]], upper_bounds[top_idx]]
        yield pa.record_batch(columns, ["node", "partner", "ceiling"])
