"""Detect credentials in text using an inverted trigram index, in pure Spark SQL.

Each rule's pattern is compiled to a Boolean trigram query. Evaluating the query against the posting
lists yields candidate documents, and the regex runs only on those. A rule with no required trigram
falls back to a full scan.

A posting list is a bitmap over document ids, stored as one 64-bit word per *block* of 64 ids, so
a very common trigram is spread across one row per block.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from fareloom.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    can_match_empty,
    build_trigram_query,
    trigrams_in,
)
from fareloom.scratch import materialize_with_count
from fareloom.sizing import broadcast_if_small

# Long texts are indexed in overlapping chunks to bound the size of each row's position array.
_PIECE_BYTES = 65536


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports leftmost, non-overlapping ``pattern`` matches as secrets of ``kind``.

    A match whose capture ``group`` is shorter than ``min_length`` is dropped, and the search
    resumes after it. The pattern must have the same semantics in Java and Python.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    def __post_init__(self) -> None:
        if can_match_empty(self.pattern):
            raise ValueError(
                f"The pattern of rule {self.kind!r} matches the empty text."
            )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials with a published, recognisable format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_password", r"://[^\x00-\x20:/@]+:[^\x00-\x20/@]+@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of the secrets found in its ``text``.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive). Spans are sorted by
    start, then by rule order. ``index`` is a precomputed ``build_trigram_index`` result for the
    same documents; if omitted, an index is built for only the trigrams the rules need.

    A null or empty text has no spans. Rows with null or duplicate ids are each scanned and
    returned. Other columns are ignored, and empty input produces an empty result.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    df = docs.select("doc_id", "text", _bitmap_block(), _bitmap_bit())
    index_queries = {
        f"may_{i}": query for i, query in enumerate(queries) if query != MATCH_ALL
    }
    if index_queries:
        query_trigrams = set().union(*map(trigrams_in, index_queries.values()))
        postings = build_trigram_index(docs, query_trigrams) if index is None else index
        candidates, n_blocks = materialize_with_count(
            find_candidate_blocks(postings, index_queries)
        )
        df = df.join(
            broadcast_if_small(candidates, n_blocks * len(index_queries)),
            "block",
            "left",
        )

    def extract_matches(rule_index: int) -> Column:
        matches = regexp_extract_all("text", lit(rules[rule_index].pattern), 0)
        if queries[rule_index] == MATCH_ALL:
            return matches
        return when(col(f"may_{rule_index}").bitwiseAND(col("bit")) != 0, matches)

    df = df.withColumns({f"matches_{i}": extract_matches(i) for i in range(len(rules))})
    rule_spans = (
        _locate_matches(col(f"matches_{i}"), rule, i) for i, rule in enumerate(rules)
    )
    sorted_spans = sort_array(flatten(array_compact(array(*rule_spans))))
    spans = transform(
        sorted_spans,
        lambda span: struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return df.select("doc_id", spans.alias("spans"))


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build posting lists (``trigram``, ``block``, ``bits``), optionally limited to ``trigrams``.

    A trigram is three bytes of the lowercased text. Rows with the same id share a bit, and a
    null id is treated as 0; both cases can only add false-positive candidates.
    """
    content = lower("text").cast("binary").alias("content")
    starts = sequence(lit(1), greatest(length("content"), lit(1)), lit(_PIECE_BYTES))
    positions = sequence(lit(1), greatest(length("piece") - 2, lit(1)))
    postings = (
        docs.select(_bitmap_block(), _bitmap_bit(), content)
        .withColumn("start", explode(starts))
        .withColumn("piece", substring("content", col("start"), _PIECE_BYTES + 2))
        .withColumn("place", explode(positions))
        .withColumn("trigram", substring("piece", col("place"), 3))
    )
    predicate = length("trigram") == 3 if trigrams is None else _trigram_is_in(trigrams)
    return (
        postings.filter(predicate)
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("bits"))
    )


def find_candidate_blocks(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with a bitmap of matching ids per named query."""

    def build_bitmap(query: Query) -> Column:
        if isinstance(query, str):
            return coalesce(try_element_at("postings", lit(query)), lit(0))
        bitwise_op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
        return reduce(
            lambda acc, x: getattr(acc, bitwise_op)(x), map(build_bitmap, query.parts)
        )

    entries = collect_list(struct(col("trigram").cast("string"), "bits"))
    return (
        index.filter(_trigram_is_in(set().union(*map(trigrams_in, queries.values()))))
        .groupBy("block")
        .agg(map_from_entries(entries).alias("postings"))
        .select(
            "block",
            *(build_bitmap(query).alias(name) for name, query in queries.items()),
        )
        .filter(exists(array(*queries), lambda bits: bits != 0))
    )


def _bitmap_block() -> Column:
    return expr("shiftright(coalesce(bigint(doc_id), 0), 6) as block")


def _bitmap_bit() -> Column:
    return expr("shiftleft(1L, int(coalesce(doc_id, 0) & 63)) as bit")


def _trigram_is_in(trigrams: Collection[str]) -> Column:
    return col("trigram").cast("string").isin(sorted(trigrams))


def _locate_matches(matches: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans of matches that meet ``min_length``, or null if there are no matches.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """
    gaps = F.slice(split("text", lit(rule.pattern)), 1, size(matches))
    ends = _prefix_sums(
        zip_with(gaps, matches, lambda gap, hit: length(gap) + length(hit))
    )
    values = (
        regexp_extract_all("text", lit(rule.pattern), rule.group)
        if rule.group
        else matches
    )
    hits = arrays_zip(matches.alias("match"), values.alias("value"), ends.alias("end"))
    spans = transform(
        F.filter(hits, lambda hit: length(hit["value"]) >= rule.min_length),
        lambda hit: struct(
            (hit["end"] - length(hit["match"])).alias("start"),
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            hit["end"].alias("end"),
        ),
    )
    return when(size(matches) > 0, spans)


def _prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums, doubling the stride to avoid quadratic cost."""

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))
        return when(stride < size(sums), next_sums).otherwise(sums)

    return aggregate(
        expr("transform(sequence(0, 30), n -> shiftleft(1, n))"), values, scan_step
    )
