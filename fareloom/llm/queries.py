"""Run each operator on the full tables in a data directory, with one summary row per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from fareloom.llm.bpe import encode_documents
from fareloom.llm.exact_search import top_inner_products
from fareloom.llm.jaccard_join import near_duplicate_groups
from fareloom.llm.lm_scoring import score_documents
from fareloom.llm.mixing import plan_mix
from fareloom.llm.nearest_neighbours import build_index, nearest_neighbours
from fareloom.llm.pii import BASE_KINDS, find_pii
from fareloom.llm.quality import QualityModel, score_quality, train_quality_model
from fareloom.llm.secret_scan import BASE_RULES, find_secrets
from fareloom.llm.token_shards import read_token_shards, write_token_shards
from fareloom.llm.tokenizing import tokenizer_file
from fareloom.scratch import resolve_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# End-of-document token id used in the token shards.
END_ID = 2

# Rows whose id is a multiple of this are used as vector search queries.
QUERY_STRIDE = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold, one of ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == 0


def get_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``data_dir``, holding out a fifth of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(5))
    return train_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the base kinds."""
    spans_df = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, [rule.kind for rule in BASE_RULES])


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_documents(
        docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the base kinds."""
    return _build_span_report(
        find_pii(read_corpus_table(spark, data_dir, "documents")), BASE_KINDS
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document (``taken``), with source weights cycling 5, 2, 1."""
    plan_df = plan_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def run_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on 90% of the documents."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), is_held_out(10)
    )


def run_token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write ``token_shards``, read them back and report each document's position and checksum."""
    shard_dir = f"{resolve_output_dir(spark, out_dir)}/token_shards"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_shards(
        docs, shard_dir, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_quality(docs, get_quality_model(spark, data_dir))
    return scored_df.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the index for each query's five nearest neighbours by cosine similarity."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(build_index(embeddings), _query_rows(embeddings))


def run_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top five inner products, computed exactly on quantised embeddings."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(embeddings, _query_rows(embeddings))


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def _query_rows(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)


def _build_span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
