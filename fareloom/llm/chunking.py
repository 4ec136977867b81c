"""Content-defined text chunking and a byte-level BPE codec that merges encoded chunks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import decoders

from fareloom.llm.batches import (
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    unpack_binary_column,
)
from fareloom.llm.tokenizing import WordEncoder, find_word_boundaries
from fareloom.llm.words import GOLDEN, mix64

# Rolling hash window size in bytes; also the minimum distance between cut points.
_WINDOW = 32

# Gear hash lookup table: one pseudorandom number per byte value.
_GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN).astype(np.uint32)


def find_chunk_offsets(
    data: np.ndarray, offsets: np.ndarray, mean_bytes: int
) -> np.ndarray:
    """Return chunk offsets for UTF-8 texts. No chunk is empty or spans two texts.

    Cut points are character boundaries where the Gear hash of the preceding bytes is below a
    threshold, so a passage is split identically in every text that contains it, often mid-word.
    """
    hashes, window_size = _GEAR[data], 1
    while window_size < _WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    cut_points = np.flatnonzero(hashes[:-1] < 2**32 // mean_bytes) + 1
    offsets_in_text = (
        cut_points - offsets[np.searchsorted(offsets, cut_points, "right") - 1]
    )
    cut_points = cut_points[
        (offsets_in_text >= _WINDOW) & (data[cut_points] & 0xC0 != 0x80)
    ]
    return np.union1d(cut_points[np.diff(cut_points, prepend=0) >= _WINDOW], offsets)


def chunk_digests(data: np.ndarray, chunk_offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each chunk."""
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[start:end])
        for start, end in pairwise(chunk_offsets.tolist())
    ]
    return pa.array(digests, pa.binary())


class ByteLevelCodec(WordEncoder):
    """A byte-level BPE tokenizer in which every token maps to a fixed byte sequence."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        if self.tokenizer.normalizer or not isinstance(
            self.tokenizer.decoder, decoders.ByteLevel
        ):
            raise ValueError("A byte-level tokenizer without a normalizer is needed.")
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)).difference(printable)), 256)
        )
        id_to_bytes = {
            token_id: token.translate(codepoint_to_byte).encode("latin-1")
            for token, token_id in self.tokenizer.get_vocab(
                with_added_tokens=False
            ).items()
        }
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            id_to_bytes[token_id] = token.content.encode()
        # The last entry is an empty sentinel used for all unknown ids.
        decode_table = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spellings = pa.array(decode_table, pa.binary())
        self._lengths = np.array(
            [len(token_bytes) for token_bytes in decode_table], np.int32
        )
        self.narrow_id = np.min_scalar_type(max(id_to_bytes))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        data, token_offsets = unpack_binary_column(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        raw_texts = pack_binary_column(data, token_offsets[offsets])
        try:
            return raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    raw_text.decode(errors="replace")
                    for raw_text in raw_texts.to_pylist()
                ]
            )

    def repair(
        self,
        ids: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        chunk_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the ``ids`` of separately encoded chunks into per-text token ids and offsets.

        Re-encodes a window of words around each chunk boundary. Each window is expanded and
        re-encoded until its first and last tokens exactly match those from the chunk encoding.
        """
        word_boundaries = find_word_boundaries(data, offsets)
        token_offsets = lengths_to_offsets(self._lengths[ids])
        words = pack_binary_column(data, word_boundaries, as_text=True)
        cut_points = np.setdiff1d(chunk_offsets, offsets)
        in_window = np.zeros(len(word_boundaries) - 1, bool)
        in_window[
            np.searchsorted(
                word_boundaries, np.concatenate([cut_points - 1, cut_points]), "right"
            )
            - 1
        ] = True
        while True:
            window_bounds = np.flatnonzero(
                np.diff(in_window, prepend=False, append=False)
            )
            byte_starts = word_boundaries[window_bounds[::2]]
            byte_ends = word_boundaries[window_bounds[1::2]]
            new_ids, word_offsets = self.encode(words.filter(in_window))
            new_offsets = word_offsets[
                lengths_to_offsets(window_bounds[1::2] - window_bounds[::2])
            ]
            token_starts = np.searchsorted(token_offsets, byte_starts)
            token_ends = np.searchsorted(token_offsets, byte_ends)
            expand_left = (new_ids[new_offsets[:-1]] != ids[token_starts]) & ~np.isin(
                byte_starts, offsets
            )
            expand_right = (
                new_ids[new_offsets[1:] - 1] != ids[token_ends - 1]
            ) & ~np.isin(byte_ends, offsets)
            if not (expand_left.any() or expand_right.any()):
                break
            in_window[window_bounds[::2][expand_left] - 1] = True
            in_window[window_bounds[1::2][expand_right]] = True
        unchanged_ids = np.delete(
            ids, concat_ranges(token_starts, token_ends - token_starts)
        )
        insert_positions = np.repeat(
            token_starts - lengths_to_offsets(token_ends - token_starts)[:-1],
            np.diff(new_offsets),
        )
        repaired_ids = np.insert(unchanged_ids, insert_positions, new_ids)
        return repaired_ids, np.searchsorted(
            lengths_to_offsets(self._lengths[repaired_ids]), offsets
        )
