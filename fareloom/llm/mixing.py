"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target sets the sampling rate of its documents. At a rate of 1.3, each document gets one
copy plus an extra copy with probability 0.3. These probabilities are paired, and mass is moved at
random within each pair until one is 0 or 1. This preserves both each document's expected copy
count and the pair's word count. The remaining fractional probability is paired again, first within
a small group and then up a tree of groups, so a source of any size ends up within half a document
of its target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from fareloom.llm.ordering import with_exclusive_prefix_sum
from fareloom.llm.words import GOLDEN, WORD_PATTERN, mix64
from fareloom.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from fareloom.sizing import broadcast_if_small, measure_and_broadcast_if_small


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources. Sizes are measured in words.

    ``weights`` is either a mapping by source, where unlisted sources get zero weight, or a
    sequence assigned round-robin to the sources in code point order, nulls last. The targets sum
    to ``share`` of the corpus, but each is capped at ``max_copies`` times its source's size; the
    excess is redistributed by weight. Each rounding group holds about ``group_size`` documents.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (5, 2, 1)
    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    group_size: int = 1024

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.share, self.max_copies) < 0
            or self.group_size < 2
        ):
            raise ValueError(
                "A recipe needs weights, no negative numbers and groups of two."
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many ``copies`` of each row of ``docs`` to include in the mix.

    Also returns ``doc_id``, ``source``, ``size`` and the source's ``source_size`` and ``target``.
    The result depends on the rows and the seed, not on row order or partitioning.

    A null source is treated as a separate source. A null or empty text has size 0 and is never
    sampled. Rows with a null ID are included. Duplicates on ID, source and text are each rounded
    and returned. Other columns are ignored, and empty input produces an empty result.
    """
    repeat_index = explode(sequence(lit(1), "n_rows"))
    rows = _compute_copy_counts(docs, config).withColumn("repeat", repeat_index)
    copies = col("copies") + (col("repeat") <= col("n_extra")).cast("long")
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Replicate each row of ``docs`` by its ``plan_mix`` copy count, keeping all columns."""
    copy_counts = _compute_copy_counts(docs, config).withColumn(
        "unit", struct("doc_id", "digest")
    )
    uniform = measure_and_broadcast_if_small(
        copy_counts.filter("n_extra = 0 AND copies > 0").select("unit", "copies")
    )
    nonuniform, n_nonuniform = materialize_with_count(
        copy_counts.filter("n_extra > 0").select("unit", "copies", "n_rows", "n_extra")
    )
    rows = docs.select(
        struct("doc_id", _row_digest()).alias("unit"), struct("*").alias("row")
    )
    sampled = rows.join(uniform, "unit").select("row", "copies")
    if n_nonuniform:
        duplicates = rows.join(broadcast_if_small(nonuniform, n_nonuniform), "unit")
        sampled = sampled.unionByName(_assign_extra_copies(duplicates))
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def add_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``rank`` and ``target`` columns to a table of each ``source`` and its ``source_size``."""
    ranked = with_exclusive_prefix_sum(
        sizes, [col("source").asc_nulls_last()], lit(1), "rank"
    )
    sources, totals = materialize_with_metrics(
        ranked.withColumn("weight", _source_weight(config.weights)),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    total_target = config.share * (totals["size"] or 0)
    cap = col("source_size") * config.max_copies
    # The scale is in words per unit of weight. It only increases, and each increase caps a source.
    scale = 0.0
    capped_size = 0
    uncapped_weight = totals["weight"]
    while (
        uncapped_weight
        and (next_scale := (total_target - capped_size) / uncapped_weight) > scale
    ):
        scale = next_scale
        is_capped = col("weight") * scale > cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
    return sources.withColumn("target", least(col("weight") * scale, cap)).drop(
        "weight"
    )


def pivotal_round(
    probs: np.ndarray, sizes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round all but at most one of ``probs`` to 0 or 1, preserving ``sum(probs * sizes)``.

    Each iteration pairs adjacent fractional items. ``draws`` holds a random 64-bit number per item.
    """
    probs = probs.copy()
    while len(fractional := np.flatnonzero((probs > 0) & (probs < 1))) > 1:
        left, right = fractional[:-1:2], fractional[1::2]
        left_mass = probs[left] * sizes[left]
        pair_mass = left_mass + probs[right] * sizes[right]
        # The selected item gets the pair's mass up to its size, and the other gets the remainder.
        left_max = np.minimum(pair_mass, sizes[left])
        right_max = np.minimum(pair_mass, sizes[right])
        left_min = pair_mass - right_max
        uniform = (mix64(draws[left] * GOLDEN + draws[right]) >> 11) / 2**53
        left_selected = left_min + uniform * (left_max - left_min) < left_mass
        probs[left] = np.where(left_selected, left_max, left_min) / sizes[left]
        probs[right] = (
            np.where(left_selected, pair_mass - left_max, right_max) / sizes[right]
        )
    return probs.clip(0, 1)


def _compute_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``copies`` for each distinct document; ``n_extra`` of its ``n_rows`` get one more."""
    size = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    grouped = docs.groupBy("doc_id", "source", _row_digest(), size)
    distinct_docs = materialize(grouped.agg(count("*").alias("n_rows")))
    n_words = col("size") * col("n_rows")
    sizes = distinct_docs.groupBy("source").agg(
        F.sum(n_words).alias("source_size"),
        ceil(count("*") / config.group_size).alias("groups"),
    )
    sources, metrics = materialize_with_metrics(
        add_source_targets(sizes, config).withColumnRenamed("source", "name"),
        n_sources=count("*"),
        groups=zeroifnull(F.max("groups")),
    )
    sources = broadcast_if_small(sources, metrics["n_sources"])
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    # Duplicates get the integer part of their extra copies directly; one row carries the fraction.
    expected_extra = rate % 1 * col("n_rows")
    leaves = (
        distinct_docs.join(sources, col("source").eqNullSafe(col("name")))
        .withColumn("draw", xxhash64(lit(config.seed), "doc_id", "digest"))
        .withColumn("group", pmod("draw", "groups"))
        .withColumns(
            {
                "whole": floor(rate),
                "n_extra": floor(expected_extra),
                "chance": expected_extra % 1,
            }
        )
        .drop("name", "groups")
    )
    # Round each source's last fractional probability to the nearest integer.
    n_extra = col("n_extra") + (col("chance") >= 0.5).cast("long")
    copies = col("whole") + (n_extra == col("n_rows")).cast("long")
    return _round_hierarchically(
        leaves, metrics["groups"], config.group_size
    ).withColumns({"copies": copies, "n_extra": n_extra % col("n_rows")})


def _assign_extra_copies(rows: DataFrame) -> DataFrame:
    """Return each sampled ``row`` and its ``copies``, adding one for ``n_extra`` rows per ``unit``."""
    # The other columns determine which rows get an extra copy. ``n`` only spreads out identical rows.
    content_hash = xxhash64(to_json("row", {"timeZone": "UTC"}))
    rows = materialize(
        rows.withColumns({"content": content_hash, "n": monotonically_increasing_id()})
    )
    ranked = with_exclusive_prefix_sum(rows, ["unit", "content", "n"], lit(1), "place")
    # Positions within a unit are consecutive, so each remainder modulo ``n_rows`` occurs once.
    gets_extra = col("place") % col("n_rows") < col("n_extra")
    copies = col("copies") + gets_extra.cast("long")
    return ranked.select("row", copies.alias("copies")).filter("copies > 0")


def _round_hierarchically(pending: DataFrame, n_groups: int, fan_in: int) -> DataFrame:
    """Round within groups, and merge ``fan_in`` groups at a time until each source has one."""

    def round_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        probs, sizes, draws = (
            group[name].to_numpy() for name in ("chance", "size", "draw")
        )
        rounded = pa.array(pivotal_round(probs, sizes, draws.view(np.uint64)))
        return group.set_column(group.column_names.index("chance"), "chance", rounded)

    is_fractional = (col("chance") > 0) & (col("chance") < 1)
    resolved, schema = [], pending.schema.toNullable()
    while n_groups:
        resolved.append(pending.filter(~is_fractional))
        groups = pending.filter(is_fractional).groupBy("rank", "group")
        rounded = materialize(groups.applyInArrow(round_group, schema))
        pending = rounded.withColumn("group", floor(col("group") / fan_in))
        n_groups = -(-n_groups // fan_in) if n_groups > 1 else 0
    return reduce(DataFrame.unionByName, resolved, pending)


def _row_digest() -> Column:
    """Hash the source and text to distinguish different rows that share an ID."""
    return xxhash64(isnull("source"), "source", "text").alias("digest")


def _source_weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return get(lit([float(weight) for weight in weights]), col("rank") % len(weights))
