"""Tokenize text with the ``tokenizers`` library, caching token ids per distinct word.

Common BPE tokenizers pre-tokenize text with a regex, and no token crosses the resulting boundaries.
Some boundaries can be detected from the raw bytes; a *word* here is the text between two of them.
"""

import gc
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fareloom.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)
from fareloom.llm.words import hash_words

# Binary columns of token ids hold little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

# Larger slices have fewer distinct words per byte.
ENCODING_SLICE_BYTES = 4 * 1024 * 1024

# Per-worker cache limits: the number of words (about 30 MB) and the bytes per word.
_MEMO_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 48

# Number of words encoded per tokenizer call.
_WORDS_PER_BATCH = 256

# Edge cases where tokenizers differ in how they handle word boundaries.
_PROBE_TEXT = (
    "It's one, two.  Three\n\nfour...\tÉté 12 345, (e.g. $6) isn't \u00a0 it? End "
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Give the folder of the tokenizers, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in UTF-8 texts, in ascending order.

    Boundaries occur at the start and end of each text, at a space or line feed after a character
    known not to be whitespace, and at a period or comma after an ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    before_prev = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    is_non_space = ((prev > 0x20) & (prev < 0x7F)) | (
        (before_prev > 0xC2) & (before_prev < 0xE0)
    )
    is_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    is_boundary[2:-1] = is_non_space & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[2:-1] |= is_letter & ((current == ord(".")) | (current == ord(",")))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """A cache of token ids by word. Flat arrays use a third of the memory of a dictionary."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        # Sorted word hashes and their corresponding indices into ``_words``.
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def get(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, or null on a miss. Full comparison handles hash collisions."""
        if not len(self._words):
            return pa.nulls(len(words), pa.binary())
        indices = self._places[np.searchsorted(self._hashes[:-1], hash_words(words))]
        is_miss = np.asarray(pc.not_equal(self._words.take(indices), words))
        return self._ids.take(pa.array(indices, mask=is_miss))

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache short words. When full, evict the newest, since frequent words appear early."""
        is_short = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        words = words.filter(is_short)
        ids = ids.filter(is_short)
        hashes, order = np.unique(hash_words(words), return_index=True)
        insertion_points = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insertion_points, hashes)
        self._places = np.insert(
            self._places, insertion_points, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])
        if len(self._words) > _MEMO_WORDS:
            n_retained = _MEMO_WORDS * 3 // 4
            is_retained = self._places < n_retained
            self._hashes, self._places = (
                self._hashes[is_retained],
                self._places[is_retained],
            )
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]


class WordEncoder:
    """A caching encoder that matches ``tokenizers`` without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        """Load a tokenizer from ``definition``, the contents of its JSON file."""
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._memo = WordCache()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        probe = " ".join(
            [_PROBE_TEXT, *(token.content for token in added_tokens), _PROBE_TEXT]
        )
        expected = self.tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]))[0].tolist() != expected:
            raise ValueError(
                "This tokenizer does not encode words independently of each other."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        # Arrow's memory pool retains freed pages, which neither NumPy nor the tokenizer can reuse.
        pa.default_memory_pool().release_unused()
        data, offsets = unpack_binary_column(texts)
        boundaries = find_word_boundaries(data, offsets)
        words = pack_binary_column(data, boundaries, as_text=True).dictionary_encode()
        ids, word_offsets = unpack_binary_column(
            self._recall(words.dictionary).take(words.indices), TOKEN_ID
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _recall(self, words: pa.Array) -> pa.Array:
        cached_ids = self._memo.get(words)
        if not cached_ids.null_count:
            return cached_ids
        misses = words.filter(cached_ids.is_null())
        batch_starts = range(0, len(misses), _WORDS_PER_BATCH)
        ids = pa.concat_arrays(
            [self._ask(misses.slice(i, _WORDS_PER_BATCH)) for i in batch_starts]
        )
        self._memo.add(misses, ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def _ask(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids_per_word = [encoding.ids for encoding in encodings]
        ids = np.array([token for tokens in ids_per_word for token in tokens], TOKEN_ID)
        return pack_binary_column(ids, lengths_to_offsets(list(map(len, ids_per_word))))


class SharedEncoder:
    """A broadcast encoder. The tokenizer file is read once, and each worker caches one instance."""

    def __init__(
        self, spark: SparkSession, path: str, kind: type = WordEncoder
    ) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        kind(definition)  # Fail fast on an unsupported tokenizer, before any job runs.
        self._kind = kind
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": definition}
        )

    def get(self) -> WordEncoder:
        """Return this worker's encoder, cached for the lifetime of its copy of the broadcast."""
        state = self._shared.value
        if "encoder" not in state:
            # Free any encoder from an earlier job that reference cycles in its task code keep alive.
            gc.collect()
            state["encoder"] = self._kind(state["definition"])
        return state["encoder"]
