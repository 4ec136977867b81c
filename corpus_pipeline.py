"""Corpus preprocessing pipeline: quality filtering, deduplication, PII masking, mixing, encoding.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from fareloom.llm.bpe import encode_documents
from fareloom.llm.jaccard_join import drop_near_duplicates
from fareloom.llm.mixing import mix_documents
from fareloom.llm.pii import mask_pii
from fareloom.llm.quality import drop_low_quality_documents
from fareloom.llm.queries import BYTE_TOKENIZER, get_quality_model, read_corpus_table
from fareloom.llm.tokenizing import tokenizer_file
from fareloom.scratch import materialize, limit_arrow_batch_size


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labeled data in ``sf_dir``."""
    return drop_low_quality_documents(docs, get_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars`` for modified texts.

    Materializes the result so that masking runs while the Arrow batch size limit is in effect.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    with limit_arrow_batch_size(spark):
        return materialize(mask_pii(docs, length_column))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Repeated documents keep their id."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and byte-level BPE ``ids`` for each row.

    Materializes the result so that encoding runs while the Arrow batch size limit is in effect.
    """
    with limit_arrow_batch_size(spark):
        return materialize(encode_documents(docs, tokenizer_file(BYTE_TOKENIZER)))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("pii", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]

# Stages that materialize their own output.
_MATERIALIZING_STAGES = (mask_personal_data, encode)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        if stage not in _MATERIALIZING_STAGES:
            docs = materialize(docs)
    return docs
