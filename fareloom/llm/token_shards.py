"""Read and write a tokenized corpus as binary training shards, sorted by document id.

::

    <folder>/shards/00003-000-17.pfor    documents with consecutive ids
    <folder>/manifest/                   Parquet: file, n_docs, n_tokens, n_bytes, start

A shard contains a file signature, the document count (8 bytes), one entry per document (id, id
validity flag, token count) and all token ids encoded with ``pfor``. ``start`` is the total token
count of all preceding shards.

Each task attempt writes to unique file names, and Spark commits the manifest last. Orphaned files
from a lost executor are therefore never listed, and a folder without a manifest is incomplete.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from fareloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    pack_binary_column,
    sliced_rows,
    slice_by_size,
)
from fareloom.llm.ordering import with_exclusive_prefix_sum
from fareloom.llm.pfor import PackedValues, pack
from fareloom.llm.tokenizing import ENCODING_SLICE_BYTES, SharedEncoder
from fareloom.scratch import materialize
from fareloom.sources.filesystem import resolve_hadoop_path

_SIGNATURE = b"FLTOKEN1"
_HEADER = "<8sQ"
_DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_SHARD_COLUMNS = "file string, n_docs long, n_tokens long, n_bytes long"

# Number of tokens decoded per read batch.
_READ_BATCH_TOKENS = 256 * 1024


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 2**23,
    percentile: float = 0.95,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, write the shards and return the manifest.

    ``folder`` must be new and accessible to all executors. Shards roll over at about
    ``shard_tokens`` tokens, and documents are never split. ``percentile`` determines the bit width
    of the PFOR blocks.

    A null or empty text produces only the EOS token. Rows with duplicate ids are all written,
    ordered by a hash of their text, and null ids sort last. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    encoder = SharedEncoder(spark, tokenizer_path)
    shards_uri = _shards_uri(spark, folder)

    def build_shards(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        entries, tokens = [], []
        for batch, texts in sliced_rows(
            batches, min(ENCODING_SLICE_BYTES, shard_tokens)
        ):
            ids, offsets = encoder.get().encode(texts)
            doc_ids = batch["doc_id"]
            fields = [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(offsets) + 1]
            entries.append(np.rec.fromarrays(fields, _DOCUMENT_ENTRY))
            tokens.append(np.insert(ids, offsets[1:], eos_id))
            if sum(map(len, tokens)) >= shard_tokens:
                yield _concat_and_clear(entries), _concat_and_clear(tokens)
        if entries:
            yield _concat_and_clear(entries), _concat_and_clear(tokens)

    def write_partition(batches: Batches) -> Batches:
        task = TaskContext.get()
        filesystem, shards_path = fs.FileSystem.from_uri(shards_uri)
        for shard_index, (entries, ids) in enumerate(build_shards(batches)):
            filename = f"{task.partitionId():05d}-{shard_index:03d}-{task.taskAttemptId()}.pfor"
            with filesystem.open_output_stream(f"{shards_path}/{filename}") as file:
                file.write(
                    struct.pack(_HEADER, _SIGNATURE, len(entries)) + entries.tobytes()
                )
                file.write(pack(ids, percentile))
                stats = {
                    "n_docs": len(entries),
                    "n_tokens": len(ids),
                    "n_bytes": file.tell(),
                }
            shard_key = {"task": task.partitionId(), "number": shard_index}
            yield pa.RecordBatch.from_pylist([{"file": filename, **stats, **shard_key}])

    filesystem, manifest_path = resolve_hadoop_path(spark, f"{folder}/manifest")
    if filesystem.exists(manifest_path):
        raise FileExistsError(f"{folder} holds token shards already.")
    filesystem.mkdirs(resolve_hadoop_path(spark, f"{folder}/shards")[1])
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    df = docs.select(col("doc_id").cast("long"), "text")
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialize(
        sorted_df.mapInArrow(
            write_partition, f"{_SHARD_COLUMNS}, task long, number long"
        )
    )
    manifest = with_exclusive_prefix_sum(
        shards, ["task", "number"], col("n_tokens"), "start"
    )
    manifest.drop("task", "number").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in ``folder``, which has one row per shard."""
    return spark.read.schema(f"{_SHARD_COLUMNS}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers, including the EOS token.
    """
    shards_uri = _shards_uri(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        filesystem, shards_path = fs.FileSystem.from_uri(shards_uri)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{shards_path}/{shard['file']}") as file:
                content = file.read()
            if len(content) != shard["n_bytes"] or not content.startswith(_SIGNATURE):
                raise ValueError(
                    f"{shard['file']} is not the shard that the manifest lists."
                )
            yield from _read_shard_documents(memoryview(content), shard["start"])

    # Manifest rows are tiny but each triggers a full shard read, so repartition for parallelism.
    manifest = read_manifest(spark, folder)
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shard_documents(content: memoryview, start: int) -> Batches:
    _, n_docs = struct.unpack_from(_HEADER, content)
    entries = np.frombuffer(content, _DOCUMENT_ENTRY, n_docs, struct.calcsize(_HEADER))
    ids = PackedValues(content[struct.calcsize(_HEADER) + entries.nbytes :])
    offsets = lengths_to_offsets(entries["n_tokens"])
    for chunk in slice_by_size(entries["n_tokens"], _READ_BATCH_TOKENS):
        bounds = offsets[chunk.start : chunk.stop + 1]
        columns = {
            "doc_id": pa.array(
                entries["doc_id"][chunk].copy(), mask=~entries["has_id"][chunk]
            ),
            "start": start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": pack_binary_column(
                ids.read(bounds[0], bounds[-1]), bounds - bounds[0]
            ),
        }
        yield pa.record_batch(columns)


def _concat_and_clear(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate ``arrays`` and clear the list to avoid holding two copies in memory."""
    concatenated = np.concatenate(arrays)
    arrays.clear()
    return concatenated


def _shards_uri(spark: SparkSession, folder: str) -> str:
    """Return the shard directory's fully qualified URI, so tasks resolve it as Spark does."""
    filesystem, path = resolve_hadoop_path(spark, f"{folder}/shards")
    return (
        filesystem.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
