"""URL allowlists and blocklists backed by a memory-mapped digest array.

Pages are never shuffled, so skewed hosts add no cost. For each URL, a task looks up which of the
host's parent domains have rules, then looks up path prefixes for those domains only. If the list
is too large for an executor's disk, the same two lookups run as joins that split hot domains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName
from railreach.llm.arrays import to_struct_array
from railreach.llm.digest_array import NOT_FOUND, DigestArray, publish
from railreach.llm.texts import unique_column_name
from railreach.operators.joins import enrich
from railreach.operators.sizing import checkpoint_and_measure

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlFilter:
    """Filters pages using rules with a `host`, a `path` and a `verdict` (allow or block).

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The rule
    with the longest combined host and path wins, with ties going to the longer host. URLs that
    match no rule get the `default` verdict.

    A null path is treated as empty and matches every path. A rule listed with both verdicts blocks.
    Rules with no host, an unknown verdict or a path not starting with `/` are ignored. A list of up
    to `max_bytes` is stored on every executor's disk; larger lists fall back to joins.
    """

    def __init__(
        self, rules: DataFrame, default: str = "allow", max_bytes: int = 2**33
    ) -> None:
        if default not in ("allow", "block"):
            raise ValueError("The default verdict is allow or block.")
        path = F.coalesce("path", F.lit(""))
        valid_rules = checkpoint_and_measure(
            rules.filter(
                F.col("verdict").isin("allow", "block") & path.rlike(r"^(/|\z)")
            )
            .filter(F.col("host").rlike(r"^[^/]+\z"))
            .groupBy(_ascii_lower(F.col("host")).alias("host"), path.alias("path"))
            .agg(F.max((F.col("verdict") == "block").cast("long")).alias("value")),
            label_counts="collect_set(size(split(host, '[.]')))",
            path_lengths="collect_set(length(path))",
        )
        # Host entries store the host's maximum path length. A leading slash keeps their keys distinct from rule keys.
        rule_entries = valid_rules.frame.select(
            F.concat("host", "path").alias("key"), "value"
        )
        host_entries = valid_rules.frame.groupBy(F.concat(F.lit("/"), "host")).agg(
            F.max(F.length("path"))
        )
        self._default = default
        self._label_counts = sorted(valid_rules.figures["label_counts"])
        self._path_lengths = sorted(valid_rules.figures["path_lengths"])
        self._entries = checkpoint_and_measure(rule_entries.union(host_entries))
        self._matcher = None
        if self._entries.size_bytes <= max_bytes:
            self._matcher = _RuleMatcher(publish(self._entries), self._path_lengths)

    def judge(self, pages: DataFrame, key: str = "page_id") -> DataFrame:
        """Return each row's `key`, the `host` and `path` of its `url`, its `rule` and its `verdict`.

        The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
        runs from there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.
        `rule` is the best matching rule's host and path, or null. Duplicate rows are preserved.
        """
        url_parts = pages.select(
            key, _extract_host("url").alias("host"), _extract_path("url").alias("path")
        )
        match_col = unique_column_name(url_parts, "winner")
        matched = self._with_winner(url_parts, match_col, F.col("host"), F.col("path"))
        verdict = self._verdict(F.col(match_col)).alias("verdict")
        return matched.select(key, "host", "path", f"{match_col}.rule", verdict)

    def keep_allowed(self, pages: DataFrame) -> DataFrame:
        """Return the rows whose `url` is allowed, preserving all columns."""
        match_col = unique_column_name(pages, "winner")
        matched = self._with_winner(
            pages, match_col, _extract_host("url"), _extract_path("url")
        )
        return matched.filter(self._verdict(F.col(match_col)) == "allow").drop(
            match_col
        )

    def _with_winner(
        self, df: DataFrame, output_col: str, host: Column, path: Column
    ) -> DataFrame:
        """Add a struct column with the best matching `rule` and its `blocks` flag."""
        matcher = self._matcher
        if matcher is None:
            url_col = unique_column_name(df, "address")
            with_url = df.withColumn(
                url_col, F.struct(host.alias("host"), path.alias("path"))
            )
            best_matches = self._joined(
                with_url.select(F.col(url_col).alias("url")).distinct()
            )
            return enrich(
                with_url, best_matches.toDF(url_col, output_col), url_col, "left"
            ).drop(url_col)

        def match_rules(domains: pa.Array, paths: pa.Array) -> pa.Array:
            return matcher.winners(domains, paths)

        match_udf = F.arrow_udf(
            match_rules, "struct<rule: string, blocks: boolean>"
        ).asNondeterministic()
        return df.withColumn(output_col, match_udf(self._domains(host), path))

    def _joined(self, urls: DataFrame) -> DataFrame:
        """Find the best matching rule for each `url` using joins. Unmatched URLs are omitted."""
        domains = urls.withColumn("domain", F.explode(self._domains(F.col("url.host"))))
        domains = domains.withColumn("key", F.concat(F.lit("/"), "domain"))
        prefix_lengths = F.filter(
            F.lit(self._path_lengths).cast("array<int>"),
            lambda length: length <= F.least("value", F.length("url.path")),
        )
        prefixes = (
            enrich(domains, self._entries, "key")
            .withColumn("length", F.explode(prefix_lengths))
            .select(
                "url",
                "domain",
                F.concat("domain", F.left("url.path", "length")).alias("key"),
            )
        )
        rule = F.struct(
            F.col("key").alias("rule"), (F.col("value") == 1).alias("blocks")
        )
        longest_match = F.max_by(rule, F.struct(F.length("key"), F.length("domain")))
        return enrich(prefixes, self._entries, "key").groupBy("url").agg(longest_match)

    def _domains(self, host: Column) -> Column:
        """Return the parent domains of `host` whose label count equals that of some rule's host."""
        label_counts = F.lit(self._label_counts).cast("array<int>")
        domains = F.transform(
            label_counts,
            lambda num_labels: F.call_function(
                "substring_index", host, F.lit("."), -num_labels
            ),
        )
        return F.array_distinct(domains)

    def _verdict(self, best_match: Column) -> Column:
        is_blocked = F.coalesce(best_match["blocks"], F.lit(self._default == "block"))
        return F.when(is_blocked, "block").otherwise("allow")


@dataclass(frozen=True)
class _RuleMatcher:
    entries: DigestArray
    path_lengths: Sequence[int]

    def winners(self, domains: pa.ListArray, paths: pa.Array) -> pa.StructArray:
        """Return the best matching rule for each URL. `domains` lists its parent domains, shortest first."""
        url_indices = pc.list_parent_indices(domains).to_numpy()
        hosts = domains.flatten()
        max_rule_lengths = self.entries.lookup(
            pc.binary_join_element_wise("/", hosts, "")
        )
        max_prefix_lengths = np.minimum(
            max_rule_lengths, pc.utf8_length(paths).to_numpy()[url_indices]
        )

        # Longest prefix match per (URL, domain) pair: longer matches overwrite shorter ones.
        lengths = np.zeros(len(url_indices), np.int64)
        values = np.full(len(url_indices), NOT_FOUND)
        for length in self.path_lengths:
            candidates = np.flatnonzero(max_prefix_lengths >= length)
            prefixes = pc.utf8_slice_codeunits(
                paths.take(url_indices[candidates]), 0, length
            )
            keys = pc.binary_join_element_wise(hosts.take(candidates), prefixes, "")
            results = self.entries.lookup(keys)
            is_match = results != NOT_FOUND
            lengths[candidates[is_match]], values[candidates[is_match]] = (
                length,
                results[is_match],
            )

        matched_pairs = np.flatnonzero(values != NOT_FOUND)
        total_lengths = (
            pc.utf8_length(hosts).to_numpy()[matched_pairs] + lengths[matched_pairs]
        )
        rules = [None] * len(paths)
        blocks = [None] * len(paths)
        for pair_index in matched_pairs[np.argsort(total_lengths, kind="stable")]:
            url_index = url_indices[pair_index]
            rules[url_index] = (
                hosts[pair_index].as_py()
                + paths[url_index].as_py()[: lengths[pair_index]]
            )
            blocks[url_index] = bool(values[pair_index])
        return to_struct_array(
            rule=pa.array(rules, pa.string()), blocks=pa.array(blocks, pa.bool_())
        )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_host(url: ColumnOrName) -> Column:
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def _extract_path(url: ColumnOrName) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))
