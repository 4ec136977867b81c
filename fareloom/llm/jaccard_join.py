"""An exact Jaccard similarity join on word shingles by vertical partitioning (Rong et al., 2017).

Shingles are ordered globally, rarest first, and range-partitioned into *fragments*. A document's
shingles within one fragment form a *segment*. The overlap of two documents is computed per
fragment from their segments alone, and the partial overlaps are summed per pair.

Two documents can only be similar if they share one of their first few shingles, their *prefix*.
Documents with the same prefix shingle form a *bucket*. Finding connected components only requires
comparing documents that are not yet known to be connected. Each bucket is therefore first compared
against a single *pivot*, which connects a cluster of near-duplicates in linear time. Only documents
still in different components are then compared pairwise. No edge that would change a component is
missed.
"""

import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fareloom.llm.salting import KeySalter
from fareloom.llm.shingle_order import ordered_shingles
from fareloom.operators.graph import connected_components
from fareloom.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from fareloom.sizing import broadcast_if_small, measure_and_broadcast_if_small

log = logging.getLogger(__name__)

# Run another pivot round only while the remaining pairs per bucket entry exceed this ratio.
_PAIRS_PER_ENTRY = 64


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Documents match if their sets of ``n_words``-word shingles meet the Jaccard ``threshold``.

    The other settings do not affect the result. ``n_fragments`` is the number of fragments,
    ``block_bytes`` is the amount of text shingled per batch, and ``tile_entries`` is the number of
    bucket entries or pivot candidates per join key.
    """

    n_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    n_fragments: int = 8
    block_bytes: int = 4 * 1024 * 1024
    tile_entries: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.n_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word."
            )

    def is_similar(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, including its own.
    Text is split on ASCII whitespace, and only A-Z are lowercased. Text shorter than a shingle
    counts as one shingle. Null or blank text has no shingles and matches nothing.

    Rows with duplicate ids are treated as separate documents. ``component_id`` is null only if all
    ids in the group are null. Other columns are ignored, and an empty input produces an empty
    result.
    """
    return (
        _Corpus(docs, settings).groups().select("doc_id", "n_shingles", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest id in each group. Rows without words are always kept.
    """
    groups = _Corpus(docs, settings).groups().filter(col("first").isNotNull())
    key = struct("doc_id", "digest").alias("key")
    is_representative = col("node") == col("first")
    duplicate_keys, metrics = materialize_with_metrics(
        groups.groupBy(key)
        .agg(
            F.max(is_representative).alias("one_stays"),
            F.min(is_representative).alias("all_stay"),
        )
        .filter(~col("all_stay")),
        n_rows=count("*"),
        n_repeated=count_if("one_stays"),
    )
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), _text_digest())
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    deduped = keyed_docs.join(
        broadcast_if_small(duplicate_keys, metrics["n_rows"]), "key", "left_anti"
    )
    if metrics["n_repeated"]:
        representative_keys = broadcast_if_small(
            duplicate_keys.filter("one_stays"), metrics["n_repeated"]
        )
        deduped = deduped.unionByName(
            keyed_docs.join(representative_keys, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("row.*")


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with identical sets.

    Each set is identified by its smallest document id. The first DataFrame contains ``doc_id``, the
    larger ``other_id``, their ``overlap`` and their ``jaccard`` similarity. The second maps each
    additional ``doc_id`` with the same set to its ``representative_id``. The number of pairs is
    quadratic in the size of a near-duplicate cluster; ``near_duplicate_groups`` avoids enumerating
    them.
    """
    corpus = _Corpus(docs, settings)
    entries = corpus.prefixes()
    edges = corpus.verified(
        _remaining_pairs(entries, _unresolved_buckets(entries), settings)
    )

    def join_doc_ids(df: DataFrame, **node_cols: str) -> DataFrame:
        for id_col, node_col in node_cols.items():
            df = df.join(
                corpus.nodes.select("node", "doc_id").toDF(node_col, id_col), node_col
            )
        return df

    pairs = join_doc_ids(edges, left="src", right="dst").select(
        least("left", "right").alias("doc_id"),
        greatest("left", "right").alias("other_id"),
        "overlap",
        (col("overlap") / col("union")).alias("jaccard"),
    )
    duplicates = join_doc_ids(
        corpus.copies, doc_id="node", representative_id="original"
    )
    return pairs, duplicates.select("doc_id", "representative_id")


class _Corpus:
    """The materialized shingle sets of all rows, where each row is a *node* with a unique id."""

    def __init__(self, docs: DataFrame, settings: JoinSettings) -> None:
        self._settings = settings
        rows = docs.select(col("doc_id").cast("long"), _text_digest(), "text")
        shingled_docs = ordered_shingles(
            rows, settings.n_words, settings.threshold, settings.block_bytes
        )
        # Sample one shingle per document, at any position, to find balanced fragment boundaries.
        sample_index = pmod("digest", greatest(F.size("shared"), lit(1)))
        quantiles = [
            fragment / settings.n_fragments for fragment in range(settings.n_fragments)
        ]
        self.nodes, metrics = materialize_with_metrics(
            shingled_docs.withColumn("node", monotonically_increasing_id()),
            cuts=percentile_approx(get("shared", sample_index), quantiles, 100),
        )
        self._cuts = sorted({0, *(metrics["cuts"] or [])[1:], 2**63 - 1})

        fingerprinted = self.nodes.filter(col("fingerprint").isNotNull())
        representatives = fingerprinted.groupBy("fingerprint").agg(
            _min_id_node().alias("original"), count("*").alias("n_twins")
        )
        self.copies, n_duplicates = materialize_with_count(
            fingerprinted.join(
                measure_and_broadcast_if_small(
                    representatives.filter(col("n_twins") > 1)
                ),
                "fingerprint",
            )
            .filter(col("node") != col("original"))
            .select("node", "original")
        )
        self._sets = (
            self.nodes.filter(F.size("shared") > 0)
            .join(broadcast_if_small(self.copies, n_duplicates), "node", "left_anti")
            .select("node", col("n_shingles").alias("size"), "shared")
        )

    def prefixes(self) -> DataFrame:
        """Return one entry per ``shingle`` in the prefix of each distinct set.

        ``rest`` is the number of shingles from that position onward, an upper bound on the overlap
        with any set that first matches there. ``leads`` is true if that bound is high enough to
        match a set of equal or greater size. Each node starts in its own ``component``.
        """
        threshold = self._settings.threshold
        size = col("size")
        min_overlap = ceil(size * threshold.numerator / threshold.denominator)
        prefix = F.slice("shared", 1, F.size("shared") - min_overlap + 1)
        entries = self._sets.select(
            "node", "size", F.size("shared").alias("n_shared"), posexplode(prefix)
        )
        n_remaining = (col("n_shared") - col("pos")).cast("long")
        return entries.select(
            col("col").alias("shingle"),
            "node",
            "size",
            n_remaining.alias("rest"),
            self._settings.is_similar(n_remaining, size, size).alias("leads"),
            col("node").alias("component"),
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the similar (``src``, ``dst``) pairs with their ``overlap`` and ``union`` sizes."""

        def get_segment(low: int, high: int) -> Column:
            return F.filter("shared", lambda shingle: shingle.between(low, high - 1))

        exploded_segments = posexplode(
            array(*map(get_segment, self._cuts, self._cuts[1:]))
        )
        node_degrees = pairs.select(explode(array("src", "dst"))).groupBy("col").count()
        salter = KeySalter(node_degrees, self._settings.tile_entries)
        segments = salter.replicate(self._sets, "node").select(
            "node", "node_salt", "size", exploded_segments
        )

        def get_endpoint_segments(endpoint: str) -> DataFrame:
            columns = (
                endpoint,
                f"{endpoint}_salt",
                f"{endpoint}_size",
                "fragment",
                f"{endpoint}_segment",
            )
            return segments.filter(F.size("col") > 0).toDF(*columns)

        overlap = F.sum(F.size(array_intersect("src_segment", "dst_segment"))).alias(
            "overlap"
        )
        sizes = col("src_size"), col("dst_size")
        return (
            salter.spread(salter.spread(pairs, "src", by="dst"), "dst", by="src")
            .join(get_endpoint_segments("src"), ["src", "src_salt"])
            .join(get_endpoint_segments("dst"), ["dst", "dst_salt", "fragment"])
            .groupBy("src", "dst", *sizes)
            .agg(overlap)
            .filter(self._settings.is_similar(col("overlap"), *sizes))
            .select(
                "src", "dst", "overlap", (sum(sizes) - col("overlap")).alias("union")
            )
        )

    def groups(self) -> DataFrame:
        """Return all nodes with their ``component_id`` and their group's representative node.

        The representative is in the ``first`` column, which is null for isolated nodes.
        """
        labels = self._components()
        representative_labels = labels.withColumnRenamed("node", "original")
        duplicate_labels = self.copies.join(
            representative_labels, "original", "left"
        ).select(
            explode(array("node", "original")).alias("node"),
            coalesce("component", "original").alias("component"),
        )
        members = measure_and_broadcast_if_small(
            labels.unionByName(duplicate_labels).distinct()
        )
        nodes = self.nodes.select("node", "doc_id", "digest", "n_shingles")
        connected_nodes = nodes.join(members, "node")
        component_ids = connected_nodes.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), _min_id_node().alias("first")
        )
        isolated_nodes = nodes.join(members, "node", "left_anti").withColumn(
            "component_id", col("doc_id")
        )
        labeled_nodes = connected_nodes.join(
            measure_and_broadcast_if_small(component_ids), "component"
        ).drop("component")
        return labeled_nodes.unionByName(isolated_nodes, allowMissingColumns=True)

    def _components(self) -> DataFrame:
        """Return ``node`` and ``component`` for each distinct set with at least one edge."""
        entries = self.prefixes()
        settings = self._settings
        labels = None
        while True:
            pivots = measure_and_broadcast_if_small(_select_pivots(entries))
            entries = entries.join(pivots, "shingle").filter(
                col("node") != col("other.node")
            )
            pairs, n_pairs = materialize_with_count(_candidate_pairs(entries, settings))
            edges, n_edges = materialize_with_count(self.verified(pairs))
            if labels is None:
                labels, n_labels = materialize_with_count(connected_components(edges))
            elif n_edges:
                labels, n_labels = materialize_with_count(
                    _merge_components(labels, n_labels, edges)
                )
            entries = (
                entries.drop("other", "component")
                .join(broadcast_if_small(labels, n_labels), "node", "left")
                .withColumn("component", coalesce("component", "node"))
            )
            buckets, remaining = materialize_with_metrics(
                _unresolved_buckets(entries),
                n_buckets=count("*"),
                n_entries=zeroifnull(F.sum(col("n_inside") + col("n_outside"))),
                n_pairs=zeroifnull(F.sum("n_pairs")),
            )
            log.info(
                "%d of %d pairs with pivots link; left: %s", n_edges, n_pairs, remaining
            )
            if not remaining["n_buckets"]:
                return labels
            buckets = broadcast_if_small(buckets, remaining["n_buckets"])
            if (
                not n_edges
                or remaining["n_pairs"] <= _PAIRS_PER_ENTRY * remaining["n_entries"]
            ):
                break
            entries = materialize(entries.join(buckets, "shingle", "left_semi"))
        pairs = materialize(_remaining_pairs(entries, buckets, settings))
        edges, n_edges = materialize_with_count(self.verified(pairs))
        return (
            materialize(_merge_components(labels, n_labels, edges))
            if n_edges
            else labels
        )


def _merge_components(labels: DataFrame, n_labels: int, edges: DataFrame) -> DataFrame:
    """Return ``labels`` updated with ``edges``, contracting each existing component to one node."""
    for endpoint in ("src", "dst"):
        endpoint_labels = broadcast_if_small(labels.toDF(endpoint, "known"), n_labels)
        edges = (
            edges.join(endpoint_labels, endpoint, "left")
            .withColumn(endpoint, coalesce("known", endpoint))
            .drop("known")
        )
    label_updates, n_updates = materialize_with_count(connected_components(edges))
    component_mapping = broadcast_if_small(
        label_updates.toDF("component", "target"), n_updates
    )
    relabeled = labels.join(component_mapping, "component", "left").select(
        "node", coalesce("target", "component").alias("component")
    )
    return relabeled.unionByName(
        label_updates.join(broadcast_if_small(labels, n_labels), "node", "left_anti")
    )


def _text_digest() -> Column:
    """Hash the text to distinguish different documents with the same id."""
    return xxhash64("text").alias("digest")


def _min_id_node() -> Column:
    """Return an aggregate that selects the node with the smallest ``doc_id``, nulls last."""
    return min_by("node", struct(isnull("doc_id"), "doc_id", "digest", "node"))


def _other_entry_struct() -> Column:
    return struct("node", "size", "rest", "component")


def _select_pivots(entries: DataFrame) -> DataFrame:
    """Select a pivot, returned as ``other``, for each bucket that could produce a new edge.

    The pivot is the entry with the smallest fraction of its set before the bucket's shingle.
    """
    priority = struct(col("rest") / col("size"), "node")
    buckets = entries.groupBy("shingle").agg(
        max_by(_other_entry_struct(), priority).alias("other"),
        (F.max("leads") & (F.min("component") < F.max("component"))).alias("is_open"),
    )
    return buckets.filter("is_open").drop("is_open")


def _candidate_pairs(joined_entries: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the distinct cross-component (entry, ``other``) pairs that could be similar."""
    max_overlap = least("rest", "other.rest")
    return (
        joined_entries.filter(col("component") != col("other.component"))
        .filter(settings.is_similar(max_overlap, col("size"), col("other.size")))
        .select(least("node", "other.node"), greatest("node", "other.node"))
        .toDF("src", "dst")
        .distinct()
    )


def _unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return the buckets that still have pairs to compare.

    Entries are counted separately inside and outside each bucket's ``largest`` component.
    """
    component_counts = entries.groupBy("shingle", "component").agg(
        count("*").alias("n_entries"), count_if("leads").alias("n_leads")
    )
    buckets = component_counts.groupBy("shingle").agg(
        F.max(struct("n_entries", "n_leads", "component")).alias("top"),
        F.sum("n_entries").alias("n_entries"),
        F.sum("n_leads").cast("double").alias("n_leads"),
    )
    n_inside = col("top.n_entries")
    n_outside = col("n_entries") - n_inside
    n_pairs = (
        col("n_leads") * n_outside + (col("n_leads") - col("top.n_leads")) * n_inside
    )
    return buckets.select(
        "shingle",
        col("top.component").alias("largest"),
        n_inside.alias("n_inside"),
        n_outside.alias("n_outside"),
        n_pairs.alias("n_pairs"),
    ).filter(col("n_pairs") > 0)


def _remaining_pairs(
    entries: DataFrame, buckets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Pair each ``leads`` entry with the larger candidate sets in other components of its bucket.

    A bucket's entries are hash-partitioned into tiles, with negative tile ids for its largest
    component. Entries in that component probe only the non-negative tiles, so it is never joined
    with itself.
    """
    entries = entries.join(buckets, "shingle")
    is_in_largest = col("component") == col("largest")
    n_inside_tiles, n_outside_tiles = (
        ceil(col(name) / settings.tile_entries) for name in ("n_inside", "n_outside")
    )
    node_hash = xxhash64("node")
    tile_id = when(is_in_largest, -1 - pmod(node_hash, n_inside_tiles)).otherwise(
        pmod(node_hash, n_outside_tiles)
    )
    probe_tiles = sequence(
        when(is_in_largest, 0).otherwise(-n_inside_tiles), n_outside_tiles - 1
    )
    indexed_entries = entries.select(
        "shingle", tile_id.alias("tile"), _other_entry_struct().alias("other")
    )
    probe_entries = entries.filter("leads").withColumn("tile", explode(probe_tiles))
    is_smaller = struct("size", "node") < struct("other.size", "other.node")
    return _candidate_pairs(
        probe_entries.join(indexed_entries, ["shingle", "tile"]).filter(is_smaller),
        settings,
    )
