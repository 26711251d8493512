"""Near-duplicate detection using an exact n-gram Jaccard similarity join on grouped prefixes.

Documents with the same set size and prefix form a group (Bouros, Ge and Mamoulis, 2012). Group
pairs are pruned by prefix, length and position filters, then expanded to members and verified.

The prefix is extended slightly beyond the minimum length, so that similar sets share several prefix
shingles (Wang, Li and Feng, 2012). After counting prefix shingles across the corpus, each group can
therefore drop its most frequent shingles, which leaves most groups with no join keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    struct,
)

from twofold.llm.arrays import counts_to_offsets, concat_ranges, sort_and_deduplicate
from twofold.llm.components import find_connected_components
from twofold.llm.frequency import NgramOrder, rank_ngrams, drop_singleton_keys
from twofold.llm.tables import Columns, filter_by_id, map_texts, deduplicate_by_id
from twofold.llm.words import LOWER_CASE, hash_spans, split_words
from twofold.runtime.storage import ScratchSpace, checkpoint

_PROFILE_SCHEMA = (
    "doc_id long, size long, length long, min_shared long, set_key binary, group_key binary, "
    "prefix array<long>"
)
# Extend the prefix by one shingle for every this many shingles of required overlap.
_PREFIX_EXTENSION = 16


def find_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, n_shingles, copy_of, component_id`` for every document.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased; a
    shorter text is a single shingle. Two sets match when their Jaccard similarity is at least
    ``threshold``, compared using integer arithmetic. ``copy_of`` is the smallest id with an
    identical set, and ``component_id`` is the smallest id in the connected component of matches.
    Shingles are compared by 57-bit fingerprints.

    Large near-duplicate clusters are never expanded into all pairs. Each group is first compared
    with one centre group per shingle, then all candidates that are not yet connected are verified.

    Null and blank texts have no shingles and never match. Rows with a null id are dropped, repeated
    ids are deduplicated (see ``deduplicate_by_id``), and empty input returns an empty result.
    """
    with ScratchSpace(docs_df.sparkSession) as scratch:
        join = _GroupedJoin.prepare(docs_df, width, threshold, scratch)
        centred_df = scratch.store(join.centred_entries())
        first_pass_df = find_connected_components(
            join.verified(join.central_candidates(centred_df)), scratch
        )
        members_df = join.members.withColumn("component_id", col("doc_id"))
        members_df = scratch.store(_resolve_component_roots(members_df, first_pass_df))
        unresolved_df = join.unsettled_entries(centred_df, members_df)
        second_pass_df = find_connected_components(
            join.verified(join.open_candidates(unresolved_df, members_df)), scratch
        )
        result_df = join.copies.withColumn("component_id", col("copy_of"))
        result_df = _resolve_component_roots(
            _resolve_component_roots(result_df, first_pass_df), second_pass_df
        )
        return checkpoint(
            result_df.select("doc_id", "n_shingles", "copy_of", "component_id")
        )


def find_similar_pairs(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``a, b, similarity`` for every matching pair of distinct sets, with ``a < b``.

    Each set is identified by its ``copy_of`` id. Shingling, matching and edge cases follow
    ``find_near_duplicates``. The output grows quadratically with the size of a near-duplicate
    cluster, so prefer that function when connected components are sufficient.
    """
    with ScratchSpace(docs_df.sparkSession) as scratch:
        join = _GroupedJoin.prepare(docs_df, width, threshold, scratch)
        singletons_df = join.members.withColumn("component_id", col("doc_id"))
        return checkpoint(
            join.verified(join.open_candidates(join.entries, singletons_df))
        )


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component."""
    duplicates_df = find_near_duplicates(docs_df, width, threshold).filter(
        "doc_id != component_id"
    )
    return filter_by_id(deduplicate_by_id(docs_df), duplicates_df, "anti")


@dataclass(frozen=True)
class _Shingler:
    """Converts texts to sorted shingle sets on the executors."""

    width: int
    threshold: Fraction
    order: NgramOrder

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, LOWER_CASE)
        counts = np.maximum(words.counts - self.width + 1, np.minimum(words.counts, 1))
        offsets = counts_to_offsets(counts)
        hashes = words.grams(self.width)[concat_ranges(words.bounds[:-1], counts)]
        short_rows = np.flatnonzero((words.counts > 0) & (words.counts < self.width))
        tokens = split_words(texts.take(short_rows), LOWER_CASE).single_spaced()
        hashes[offsets[short_rows]] = hash_spans(
            tokens.data,
            tokens.starts[tokens.bounds[:-1]],
            tokens.ends[tokens.bounds[1:] - 1],
        )
        return sort_and_deduplicate(self.order.keys(hashes), offsets)

    def profile(self, chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = self.sets(chunk["text"])
        starts, sizes = offsets[:-1], np.diff(offsets)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        min_shared = np.minimum(min_overlap, 2 + min_overlap // _PREFIX_EXTENSION)
        prefix_lengths = sizes - min_overlap + min_shared

        def hash_prefixes(lengths: np.ndarray) -> list[bytes]:
            spans = zip(starts.tolist(), lengths.tolist(), sizes.tolist())
            return [
                xxhash.xxh3_128_digest(shingles[pos : pos + n], size)
                for pos, n, size in spans
            ]

        prefixes = shingles[concat_ranges(starts, prefix_lengths)]
        return {
            "doc_id": chunk["doc_id"],
            "size": sizes,
            "length": prefix_lengths,
            "min_shared": min_shared,
            "set_key": hash_prefixes(sizes),
            "group_key": hash_prefixes(prefix_lengths),
            "prefix": pa.LargeListArray.from_arrays(
                counts_to_offsets(prefix_lengths), prefixes
            ),
        }

    def verify(self, chunk: pa.RecordBatch) -> Columns:
        shingle_sets = [self.sets(chunk[text_col]) for text_col in ("text_a", "text_b")]
        pairs = zip(
            *(np.split(shingles, offsets[1:-1]) for shingles, offsets in shingle_sets)
        )
        overlaps = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        )
        union_sizes = sum(np.diff(offsets) for _, offsets in shingle_sets) - overlaps
        is_match = (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )
        matched_ids = {side: chunk[side].filter(is_match) for side in "ab"}
        return matched_ids | {"similarity": (overlaps / union_sizes)[is_match]}


@dataclass(frozen=True)
class _GroupedJoin:
    """Intermediate tables for one similarity join. A group's id is its smallest document id.

    ``copies`` contains every document. ``members`` contains one document per distinct set, for the
    groups that may have a match. ``entries`` is the inverted index: for each shingle and group, it
    holds the set ``size``, the prefix ``length``, and the number of shingles remaining in the
    frequency-ordered prefix, including this one (``rest``).
    """

    shingling: _Shingler
    scratch: ScratchSpace
    copies: DataFrame
    members: DataFrame
    entries: DataFrame
    docs: DataFrame

    @classmethod
    def prepare(
        cls, docs_df: DataFrame, width: int, threshold: float, scratch: ScratchSpace
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        docs_df = deduplicate_by_id(docs_df.select("doc_id", "text"))
        ngram_order = rank_ngrams(docs_df, width, LOWER_CASE, scratch)
        shingler = _Shingler(
            width, Fraction(threshold).limit_denominator(), ngram_order
        )
        profiles_df = scratch.store(
            map_texts(docs_df, shingler.profile, _PROFILE_SCHEMA)
        )

        non_empty_df = profiles_df.filter("size > 0")
        sets_df = non_empty_df.groupBy("group_key", "set_key").agg(
            F.min("doc_id").alias("doc_id")
        )
        groups_df = sets_df.groupBy("group_key").agg(
            F.min("doc_id").alias("group"), count("*").alias("n_members")
        )
        sets_df = scratch.store(sets_df.join(groups_df, "group_key").drop("group_key"))
        representatives_df = filter_by_id(
            profiles_df, sets_df.filter("doc_id = group"), "semi"
        )
        multi_member_df = sets_df.filter("doc_id = group AND n_members > 1")
        entries_df = scratch.store(
            _index(
                representatives_df, profiles_df.join(multi_member_df, "doc_id", "semi")
            )
        )
        members_df = scratch.store(
            sets_df.join(entries_df.select("group").distinct(), "group").select(
                "doc_id", "group"
            )
        )

        canonical_ids_df = sets_df.select("set_key", col("doc_id").alias("copy_of"))
        copies_df = profiles_df.join(canonical_ids_df, "set_key", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("copy_of", "doc_id").alias("copy_of"),
        )
        return cls(shingler, scratch, copies_df, members_df, entries_df, docs_df)

    def centred_entries(self) -> DataFrame:
        """Return index entries with their shingle's ``centre`` and a ``may_link`` candidate flag.

        The centre is the group with the fewest shingles rarer than this one. Among near-duplicates,
        that is the least edited one.
        """
        n_rarer = col("length") - col("rest")
        centre = min_by(
            struct("group", "size", "length", "rest"), struct(n_rarer, "group")
        )
        centres_df = self.entries.groupBy("shingle").agg(centre.alias("y"))
        pairs_df = self.entries.select("shingle", struct("*").alias("x")).join(
            centres_df, "shingle"
        )
        may_link = self._may_link().alias("may_link")
        return pairs_df.select("x.*", col("y.group").alias("centre"), may_link)

    def central_candidates(self, centred_df: DataFrame) -> DataFrame:
        """Pair members with their group representative, and groups with their shingles' centres."""
        cross_group_df = centred_df.filter("may_link").select("group", "centre")
        pairs_df = cross_group_df.toDF("a", "b").union(self.members).filter("a != b")
        pairs_df = pairs_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        return pairs_df.distinct().withColumns({"doc_a": col("a"), "doc_b": col("b")})

    def unsettled_entries(
        self, centred_df: DataFrame, members_df: DataFrame
    ) -> DataFrame:
        """Return the index entries for centres whose groups still span multiple components."""
        centre_groups_df = centred_df.select("centre", "group").distinct()
        unresolved_df = (
            centre_groups_df.join(
                members_df.select("group", "component_id").distinct(), "group"
            )
            .groupBy("centre")
            .agg((F.min("component_id") < F.max("component_id")).alias("several"))
            .filter("several")
        )
        entries_df = filter_by_id(
            centred_df, self.scratch.store(unresolved_df), "semi", "centre"
        )
        return entries_df.drop("centre", "may_link")

    def open_candidates(
        self, entries_df: DataFrame, members_df: DataFrame
    ) -> DataFrame:
        """Return all candidate member pairs from different components ``a < b``.

        For each shingle, the largest component is excluded from the probe side of the join. Its
        internal pairs are never generated, and a shingle confined to one component is skipped.
        """
        postings_df = entries_df.join(
            members_df.select("group", "component_id").distinct(), "group"
        )
        component_stats_df = postings_df.groupBy("shingle", "component_id").agg(
            count("*").alias("n"),
            F.min("size").alias("smallest"),
            F.max(self._surplus(expr("rest + size - length"), col("size"))).alias(
                "surplus"
            ),
        )
        unresolved_df = (
            component_stats_df.groupBy("shingle")
            .agg(
                F.max(struct("n", "component_id"))["component_id"].alias("largest"),
                count("*").alias("n_components"),
                (F.max("surplus") + self._surplus(lit(0), F.min("smallest"))).alias(
                    "best_case"
                ),
            )
            .filter("n_components > 1 AND best_case >= 0")
        )
        postings_df = self.scratch.store(
            postings_df.join(unresolved_df.select("shingle", "largest"), "shingle")
        )
        probe_df = postings_df.filter("component_id != largest").select(
            "shingle", struct("*").alias("x")
        )
        endpoints = [struct(f"{side}.component_id", f"{side}.group") for side in "xy"]
        pairs_df = (
            probe_df.join(
                postings_df.select("shingle", struct("*").alias("y")), "shingle"
            )
            .filter("x.component_id < y.component_id OR y.component_id = y.largest")
            .filter(self._may_link())
            .select(least(*endpoints).alias("x"), greatest(*endpoints).alias("y"))
            .select("x.*", "y.*")
            .toDF("a", "group_a", "b", "group_b")
            .distinct()
        )
        member_ids_df = members_df.select("component_id", "group", "doc_id")
        for suffix in "ab":
            side_df = member_ids_df.toDF(suffix, f"group_{suffix}", f"doc_{suffix}")
            pairs_df = pairs_df.join(side_df, [suffix, f"group_{suffix}"])
        return pairs_df

    def verified(self, candidates_df: DataFrame) -> DataFrame:
        """Return ``a, b, similarity`` for candidates whose ``doc_a`` and ``doc_b`` match."""
        candidates_df = self.scratch.store(
            candidates_df.select("a", "b", "doc_a", "doc_b")
        )
        doc_ids_df = candidates_df.select(
            explode(array("doc_a", "doc_b")).alias("doc_id")
        )
        texts_df = filter_by_id(self.docs, doc_ids_df, "semi")
        for suffix in "ba":
            candidates_df = candidates_df.join(
                texts_df.toDF(f"doc_{suffix}", f"text_{suffix}"), f"doc_{suffix}"
            )
        pairs_df = candidates_df.select("a", "b", "text_a", "text_b")
        schema = "a long, b long, similarity double"
        return map_texts(pairs_df, self.shingling.verify, schema, text="text_a")

    def _may_link(self) -> Column:
        """Build the length and position filters for ``x`` and ``y`` at their rarest shingle."""
        max_suffix_length = greatest(
            expr("x.size - x.length"), expr("y.size - y.length")
        )
        max_overlap = least(
            least("x.rest", "y.rest") + max_suffix_length, "x.size", "y.size"
        )
        return self._surplus(max_overlap, col("x.size") + col("y.size")) >= 0

    def _surplus(self, overlap: Column, total_size: Column) -> Column:
        """Return a margin that is non-negative if and only if the overlap meets the threshold."""
        numerator, denominator = self.shingling.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) - total_size * numerator


def _index(representatives_df: DataFrame, multi_member_df: DataFrame) -> DataFrame:
    """Build the inverted index used to find candidate pairs across and within groups."""
    group_cols = [col("doc_id").alias("group"), "size", "length"]
    postings_df = representatives_df.select(
        *group_cols, "min_shared", explode("prefix").alias("shingle")
    )
    frequency_window = Window.partitionBy("group").orderBy(
        desc_nulls_first("n_rows"), desc("shingle")
    )
    cross_group_df = (
        drop_singleton_keys(postings_df, "shingle")
        .withColumn("rest", row_number().over(frequency_window))
        .filter("rest >= min_shared")
        .drop("min_shared", "n_rows")
    )
    within_group_df = multi_member_df.select(
        *group_cols, expr("xxhash64(group_key) AS shingle"), expr("length AS rest")
    )
    return cross_group_df.unionByName(within_group_df)


def _resolve_component_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each ``component_id`` with its root, if it has one."""
    joined_df = df.join(
        roots_df.withColumnRenamed("node", "component_id"), "component_id", "left"
    )
    return joined_df.withColumn("component_id", coalesce("root", "component_id")).drop(
        "root"
    )
