"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., 2017).

Shingles are ranked globally from rare to frequent. Pivots split this order into fragments, which splits every set into
segments. The overlap of two documents is counted per fragment and summed per pair.

Prefix filtering limits the candidates to pairs that share a shingle early in the order, since no others can reach the
threshold. Every pair in a group of near-duplicates would still be a candidate, so the join runs in two passes. The
first compares each set with its most typical candidate, which connects most groups using one pair per member. The
second verifies every remaining candidate pair that is not already connected, so no component is missed.

Pages built from the same template all become candidates without being similar. Bitmaps that scale with set size give a
guaranteed upper bound on the overlap of such pairs, and prune them before any segment is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.llm.components import connected_components
from chronopanel.llm.corpus import filter_documents
from chronopanel.llm.shingles import PARITY_WORDS, build_ranked_shingle_sets
from chronopanel.operators.skew import skew_join
from chronopanel.sources.storage import materialize


def _count_ranks_below(pivot: int) -> Column:
    return F.size(F.filter("ranks", lambda rank: rank < pivot))


def _folded_hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the Hamming distance between two bitmaps after XOR-folding the longer to the length of the shorter."""
    n_words = F.least(F.size(left_col), F.size(right_col))

    def fold_word(bitmap_col: str, index: Column) -> Column:
        indices = F.sequence(index, F.size(bitmap_col) - 1, n_words)
        return F.aggregate(
            indices,
            F.lit(0).cast("bigint"),
            lambda acc, i: acc.bitwiseXOR(F.col(bitmap_col)[i]),
        )

    def add_word_distance(acc: Column, index: Column) -> Column:
        return acc + F.bit_count(
            fold_word(left_col, index).bitwiseXOR(fold_word(right_col, index))
        )

    return F.aggregate(
        F.sequence(F.lit(0), n_words - 1), F.lit(0).cast("bigint"), add_word_distance
    )


def _label_by_signature(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_shingles` and the signature's label for each row. Rows with no signature use their own id."""
    rows = sets.select("signature", "doc_id", "n_shingles")
    label_col = labels.columns[-1]
    joined = skew_join(rows, labels, ["signature"], spread_by="doc_id", how="left")
    return joined.select(
        "doc_id", "n_shingles", F.coalesce(label_col, "doc_id").alias(label_col)
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than `width` words is a single shingle;
    a null or blank text has no shingles and matches nothing. Shingles are compared by 57-bit hashes. `fragments` and
    `block_bytes` (the amount of text a task holds at a time) affect performance only.
    """

    width: int = 5
    percent: int = 75
    fragments: int = 8
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(self.width, self.fragments, self.block_bytes) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "width, fragments and block_bytes must be positive, and percent from 1 to 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component, for each row.

        Duplicate rows get the same result. Different texts with the same id are compared with other texts separately,
        but an id that is the smallest for several sets merges their components.
        """
        sets, distinct_sets = self._sets(docs)
        segments = self._segments(distinct_sets)
        groups = connected_components(
            self._links(self._pairs_with_leaders(distinct_sets), segments)
        )
        grouped = distinct_sets.join(groups, "doc_id", "left").withColumn(
            "group", F.coalesce("component_id", "doc_id")
        )
        cross_group_links = self._links(self._pairs_across_groups(grouped), segments)
        components = connected_components(
            groups.union(cross_group_links.drop("similarity"))
        )
        labels = distinct_sets.join(components, "doc_id", "left").select(
            "signature", F.coalesce("component_id", "doc_id")
        )
        return _label_by_signature(sets, labels.toDF("signature", "component_id"))

    def similar_pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and the mapping from documents to sets.

        The first DataFrame has `doc_id`, a larger `other_id` and their `similarity`, with each set identified by its
        smallest document id. The second has `doc_id`, `n_shingles` and that id as `set_id` for each row. A group of n
        near-duplicates has up to n * (n - 1) / 2 pairs, so prefer `components` if only the groups are needed.
        """
        sets, distinct_sets = self._sets(docs)
        pairs = self._pairs_across_groups(
            distinct_sets.withColumn("group", F.col("doc_id"))
        )
        ordered_ids = {
            "doc_id": F.least("doc_id", "other_id"),
            "other_id": F.greatest("doc_id", "other_id"),
        }
        links = self._links(pairs, self._segments(distinct_sets)).withColumns(
            ordered_ids
        )
        return links, _label_by_signature(
            sets, distinct_sets.select("signature", F.col("doc_id").alias("set_id"))
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the rows of `docs` whose id is the smallest in its component."""
        return filter_documents(
            docs, self.components(docs).filter("doc_id = component_id")
        )

    def _sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's set, and the distinct sets with enough shared shingles to match, by smallest id."""
        sets = materialize(
            build_ranked_shingle_sets(docs, self.width, self.percent, self.block_bytes)
        )
        set_cols = [
            F.first(name).alias(name)
            for name in ("n_shingles", "typicality", "parities", "bitmap", "ranks")
        ]
        matchable = sets.filter(F.isnotnull("signature"))
        return sets, materialize(
            matchable.groupBy("signature").agg(
                F.min("doc_id").alias("doc_id"), *set_cols
            )
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def _segments(self, sets: DataFrame) -> DataFrame:
        """Split each set into segments, returning `doc_id`, `set`, `n_shingles`, `fragment` and `segment`.

        `set` distinguishes texts with the same id. Pivots are chosen so that fragments hold similar numbers of ranks.
        """
        probabilities = [i / self.fragments for i in range(self.fragments)]
        quantiles = sets.select(F.explode("ranks").alias("rank")).approxQuantile(
            "rank", probabilities, 0.01
        )
        offsets = [_count_ranks_below(int(pivot)) for pivot in sorted(quantiles)[1:]]
        with_offsets = sets.withColumns(
            {
                "set": F.xxhash64("signature"),
                "cuts": F.array(F.lit(0), *offsets, F.size("ranks")),
            }
        )
        start = F.col("cuts")[F.col("fragment")]
        end = F.col("cuts")[F.col("fragment") + 1]
        non_empty = F.filter(
            F.lit(list(range(len(offsets) + 1))),
            lambda i: F.col("cuts")[i] < F.col("cuts")[i + 1],
        )
        return with_offsets.withColumn("fragment", F.explode(non_empty)).select(
            "doc_id",
            "set",
            "n_shingles",
            "fragment",
            F.slice("ranks", start + 1, end - start).alias("segment"),
        )

    def _links(self, pairs: DataFrame, segments: DataFrame) -> DataFrame:
        """Return the pairs (`doc_id`, `other_id`) whose total overlap meets the threshold, with their `similarity`."""
        pairs = materialize(pairs)
        other_segments = segments.toDF(
            "other_id", "other_set", "other_size", "fragment", "other_segment"
        )
        pair_segments = skew_join(pairs, segments, ["doc_id"], spread_by="other_id")
        partial_overlap = F.size(F.array_intersect("segment", "other_segment"))
        overlap, size, other_size = map(F.col, ("overlap", "n_shingles", "other_size"))
        return (
            skew_join(
                pair_segments,
                other_segments,
                ["other_id", "fragment"],
                spread_by="doc_id",
            )
            .groupBy(
                "doc_id", "other_id", "set", "other_set", "n_shingles", "other_size"
            )
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(self._suffices(overlap, size, other_size))
            .select(
                "doc_id",
                "other_id",
                F.try_divide(overlap, size + other_size - overlap).alias("similarity"),
            )
        )

    def _prefixes(self, sets: DataFrame, *columns: str) -> DataFrame:
        """Explode each set's filtering prefix into one row per `rank`. `rest` counts the ranks from that one onward."""
        n_ranks = F.size("ranks").cast("bigint")
        min_overlap = F.ceil(F.col("n_shingles") * self.percent / 100)
        prefix = F.slice("ranks", 1, (n_ranks - min_overlap + 1).cast("int"))
        return (
            sets.select(
                "doc_id",
                "n_shingles",
                *columns,
                n_ranks.alias("n_ranks"),
                prefix.alias("prefix"),
            )
            .select("*", F.posexplode_outer("prefix").alias("place", "rank"))
            .withColumn("rest", F.col("n_ranks") - F.col("place"))
            .drop("prefix", "place")
        )

    def _may_link(self, *upper_bounds: Column) -> Column:
        """Check whether a prefix row could match the `other` struct, given their remaining ranks and `upper_bounds`."""
        return self._suffices(
            F.least("rest", "other.rest", *upper_bounds),
            F.col("n_shingles"),
            F.col("other.n_shingles"),
        )

    def _pairs_with_leaders(self, sets: DataFrame) -> DataFrame:
        """Pair each set with at most two candidates: the most typical overall and at its rarest shingle."""
        prefixes = self._prefixes(sets, "typicality")
        leader = F.max(
            F.struct(
                "typicality", F.bitwise_not("doc_id"), "doc_id", "n_shingles", "rest"
            )
        )
        candidates = skew_join(
            prefixes,
            prefixes.groupBy("rank").agg(leader.alias("other")),
            ["rank"],
            spread_by="doc_id",
        )
        leader_ids = F.array(F.max("other")["doc_id"], F.min_by("other.doc_id", "rank"))
        return (
            candidates.filter(
                (F.col("doc_id") != F.col("other.doc_id")) & self._may_link()
            )
            .groupBy("doc_id")
            .agg(F.array_distinct(leader_ids).alias("leaders"))
            .select("doc_id", F.explode("leaders").alias("other_id"))
        )

    def _pairs_across_groups(self, sets: DataFrame) -> DataFrame:
        """Return all pairs of sets from different groups that pass the prefix, parity and bitmap filters."""
        prefixes = self._prefixes(sets, "group", "parities")
        multi_group_ranks = (
            prefixes.groupBy("rank", "group")
            .count()
            .groupBy("rank")
            .agg(
                F.count("*").alias("n_groups"),
                F.max(F.struct("count", "group"))["group"].alias("largest"),
            )
            .filter("n_groups > 1")
        )
        rows = materialize(
            skew_join(prefixes, multi_group_ranks, ["rank"], spread_by="doc_id")
        )
        # Members of a rank's largest group only probe other groups, so the join never enumerates the pairs within it.
        in_largest = F.col("group") == F.col("largest")
        sides = F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
        probe_rows = rows.withColumn("side", F.explode(sides))
        # The smaller set of a pair needs at least as much overlap as it would with a set of its own size.
        smaller_sets = rows.filter(
            self._suffices(F.col("rest"), F.col("n_shingles"), F.col("n_shingles"))
        )
        smaller_sets = smaller_sets.select(
            "rank", in_largest.alias("side"), F.struct("*").alias("other")
        )
        parity_diffs = [
            F.col("parities")[i].bitwiseXOR(F.col("other.parities")[i])
            for i in range(PARITY_WORDS)
        ]
        max_overlap = (
            F.col("n_ranks")
            + F.col("other.n_ranks")
            - sum(map(F.bit_count, parity_diffs))
        ) / 2
        is_larger = F.struct("n_shingles", "doc_id") > F.struct(
            "other.n_shingles", "other.doc_id"
        )
        candidates = (
            skew_join(probe_rows, smaller_sets, ["rank", "side"], spread_by="doc_id")
            .filter(
                (F.col("group") != F.col("other.group"))
                & is_larger
                & self._may_link(max_overlap)
            )
            .select("doc_id", F.col("other.doc_id").alias("other_id"))
            .distinct()
        )
        return self._within_bitmap_bound(materialize(candidates), sets)

    def _within_bitmap_bound(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the `pairs` whose overlap upper bound, derived from the bitmap Hamming distance, meets the threshold."""
        bitmaps = sets.select(
            "doc_id",
            "n_shingles",
            F.size("ranks").cast("bigint").alias("n_ranks"),
            "bitmap",
        )
        other_bitmaps = bitmaps.select(
            F.col("doc_id").alias("other_id"), F.struct("*").alias("other")
        )
        max_overlap = (
            F.col("n_ranks")
            + F.col("other.n_ranks")
            - _folded_hamming_distance("bitmap", "other.bitmap")
        ) / 2
        return (
            skew_join(
                skew_join(pairs, bitmaps, ["doc_id"], "other_id"),
                other_bitmaps,
                ["other_id"],
                "doc_id",
            )
            .filter(
                self._suffices(
                    max_overlap, F.col("n_shingles"), F.col("other.n_shingles")
                )
            )
            .select("doc_id", "other_id")
            .distinct()
        )
