"""A bitwise text model using logistic context mixing (Mahoney, 2005), vectorized over documents.

Each bit is predicted by several *predictors*, one per context, such as the last three bytes or the
current word prefix. A predictor derives its log-odds from the counts for its context. A mixer
computes their weighted sum, using weights selected by a *gate*, and a final stage refines the sum.
The mixer and refiner are trained online: they are reset for each document and take a gradient step
after every block. A document's code length therefore depends only on the counts and its own text.

Each context has a slot of 16 counters for the high nibble of the next byte, plus a low-nibble slot
for each high nibble observed in that context. Slots are never shared between contexts.

An *event* is a byte paired with its longest context, from which its other contexts are derived.
Text is thus stored as one integer per byte, and predictors evaluate each distinct event only once.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fareloom.llm.batches import (
    list_column,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_size,
    unpack_binary_column,
)
from fareloom.llm.keyed_tallies import (
    Rows,
    concat_rows,
    numbered,
    lookup_sorted_indices,
)
from fareloom.llm.words import GOLDEN, LOW_BYTES, byte_windows

# Contexts: the preceding n bytes for each order, plus the current word within the last eight bytes.
_ORDERS = (2, 3, 5)
_HISTORY = 8

# A context key is the last eight bytes, masked with tabs beyond its order or with spaces before
# its word. Streams contain no tabs and words contain no spaces, so context keys never collide.
_TABS, _SPACES = (
    np.uint64(int.from_bytes(blank * _HISTORY)) for blank in (b"\t", b" ")
)

# Masks of the preceding bytes used by any context, indexed by a byte's position in its word.
_CONTEXT_MASKS = ~LOW_BYTES[
    _HISTORY - np.maximum(np.arange(_HISTORY + 1), max(_ORDERS))
]

# Batch sizes for slots whose counters are held in memory and for counts being aggregated.
_SLOTS_PER_BATCH = 4096
_COUNTS_PER_BATCH = 32_768

# Batch size for event lookups, small enough for the arrays to fit in the CPU cache.
_EVENTS_PER_BATCH = 32_768

# Number of leading bits two bytes have in common, indexed by their XOR.
_COMMON_PREFIX_BITS = np.array([8 - xor.bit_length() for xor in range(256)])

# Quantization step for storing log-odds as int8, and the pseudocount for additive smoothing.
_ODDS_UNIT = 1 / 12
_PSEUDO_COUNT = 0.3

# The gate selects weights by the byte's position in its word (depth) and the nibble being coded.
_DEPTHS = np.arange(_HISTORY + 1, dtype=np.uint8)
_INITIAL_WEIGHTS = (0.25, 0.35, 0.1, 0.35)
_MIXER_RATE = 0.16

# The refiner is a piecewise-linear function of the log-odds with breakpoints at +/- this value.
_BEND = 2.0
_REFINER_RATE = 0.01

# Bytes per gradient step, and documents processed in lockstep (one per lane).
_BLOCK = 128
_LANES = 64


class ByteStream:
    """Model input: each document's words joined by single spaces and terminated by a newline."""

    def __init__(self, words: pa.Array, word_offsets: np.ndarray) -> None:
        joined = pc.binary_join(list_column(words.cast(pa.string()), word_offsets), " ")
        data, offsets = unpack_binary_column(
            pc.binary_join_element_wise(" " * _HISTORY, joined, "\n", "")
        )
        self.lengths = np.diff(offsets) - _HISTORY
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        depths = np.zeros(len(data), np.uint8)
        is_non_space = data != ord(" ")
        in_word = np.ones(len(data), bool)
        for lag in range(1, _HISTORY + 1):
            in_word[lag:] &= is_non_space[:-lag]
            depths += in_word
        is_text = np.ones(len(data), bool)
        is_text[offsets[:-1, None] + np.arange(_HISTORY)] = False
        self.depths = depths[is_text]
        history = byte_windows(data)[: -_HISTORY - 1][is_text[_HISTORY:]]
        history ^= _SPACES
        history &= _CONTEXT_MASKS.take(self.depths)
        history ^= _SPACES
        self._events = _ContextBytePairs(history, data[is_text])

    def contexts(self) -> np.ndarray:
        """Return the distinct keys of all contexts in the stream."""
        longest_keys = self._events.counted()[0]
        longest_keys = longest_keys[run_offsets(longest_keys)[:-1]]
        return np.concatenate(
            [_distinct_keys(keys) for keys in _context_keys(longest_keys)]
        )

    def counted_events(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest context, byte and occurrence count of each distinct event."""
        return self._events.counted()

    def numbered_events(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct event's longest context and byte, plus each byte's event index."""
        return self._events.numbered()


class _ContextBytePairs:
    """Pairs of a tab-free key and a byte, each packed into one integer. Overwrites ``keys``.

    If the key's oldest byte is a space, the paired byte replaces it. Other keys are
    dictionary-encoded as a tab marker plus an index into a lookup array.
    """

    _LISTED = _TABS & ~LOW_BYTES[_HISTORY - 1]

    def __init__(self, keys: np.ndarray, symbols: np.ndarray) -> None:
        oldest_bytes = keys.view(np.uint8)[::_HISTORY]
        full_key_indices = np.flatnonzero(oldest_bytes != ord(" "))
        self._listed, codes = _factorize_by_sort(keys.take(full_key_indices))
        keys[full_key_indices] = codes.astype(np.uint64) << 8 | self._LISTED
        oldest_bytes[:] = symbols
        self._pairs = keys

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs = np.sort(self._pairs)
        offsets = run_offsets(pairs)
        return *self._split(pairs.take(offsets[:-1])), np.diff(offsets)

    def numbered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs, codes = _factorize_by_sort(self._pairs)
        return *self._split(pairs), codes

    def _split(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = _mask_history(pairs, LOW_BYTES[1], _SPACES)
        full_key_indices = np.flatnonzero(pairs >> 56 == ord("\t"))
        keys[full_key_indices] = self._listed[
            (pairs[full_key_indices] ^ self._LISTED) >> 8
        ]
        return keys, pairs.astype(np.uint8)


class ContextOdds:
    """A lookup table of log-odds for every byte, precomputed from context counts."""

    def __init__(self, rows: Rows) -> None:
        keys, counts, symbols = rows
        keys, upper_slots = np.unique(keys, return_inverse=True)
        nibble_keys, lower_slots = np.unique(
            upper_slots.astype(np.int64) * 16 + (symbols >> 4), return_inverse=True
        )
        self._keys = keys
        self._upper = _slot_odds(upper_slots, symbols >> 4, counts, len(keys))
        self._lower = _slot_odds(lower_slots, symbols & 15, counts, len(nibble_keys))
        # Per context: a bitmap of high nibbles with a low-nibble slot, and the first slot's index.
        self._seen = np.bincount(
            nibble_keys >> 4, 1 << (nibble_keys & 15), len(keys) + 1
        ).astype(np.uint16)
        self._firsts = lengths_to_offsets(np.bitwise_count(self._seen))

    def of(self, keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return four log-odds packed into one integer per nibble, or 0 if there are no counts."""
        key_indices = _lookup_key_runs(keys, self._keys)
        high_nibbles = symbols >> 4
        bitmaps = self._seen.take(key_indices)
        nibble_masks = np.uint16(1) << high_nibbles
        slots = self._firsts.take(key_indices) + np.bitwise_count(
            bitmaps & (nibble_masks - 1)
        )
        upper_cells = key_indices * 16 + high_nibbles
        lower_cells = np.where(bitmaps & nibble_masks, slots, -1) * 16 + (symbols & 15)
        return np.stack(
            [self._upper.take(upper_cells), self._lower.take(lower_cells)], axis=1
        )


class ContextCounts:
    """Like ``ContextOdds``, but stores only the counts and computes log-odds on demand.

    Suited to contexts that are rarely looked up. The rows for each context must be contiguous.
    """

    def __init__(self, rows: Rows) -> None:
        keys, self._counts, self._symbols = rows
        offsets = run_offsets(keys)
        order = np.argsort(keys.take(offsets[:-1]))
        self._starts = offsets.take(order)
        self._lengths = np.diff(offsets).take(order)
        self._keys = keys.take(self._starts)

    def of(self, keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return four log-odds packed into one integer per nibble, or 0 if there are no counts."""
        odds = np.zeros(len(keys), np.int64)
        key_indices = _lookup_key_runs(keys, self._keys)
        matched = np.flatnonzero(key_indices >= 0)
        key_indices = key_indices[matched]
        symbols = symbols[matched]
        starts = self._starts.take(key_indices)
        lengths = self._lengths.take(key_indices)
        for batch in slice_by_size(lengths, _COUNTS_PER_BATCH):
            odds[matched[batch]] = self._odds(
                starts[batch], lengths[batch], symbols[batch]
            )
        return odds.view(np.int32).reshape(-1, 2)

    def _odds(
        self, starts: np.ndarray, lengths: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Compute the packed log-odds of each symbol from its context's counts.

        An observed byte counts toward the leading bits it shares with the symbol and against the
        first bit that differs.
        """
        rows = concat_ranges(starts, lengths)
        symbol_indices = np.repeat(np.arange(len(starts)), lengths)
        prefix_lengths = _COMMON_PREFIX_BITS.take(
            self._symbols.take(rows) ^ symbols.take(symbol_indices)
        )
        sums = np.bincount(
            prefix_lengths * len(starts) + symbol_indices,
            self._counts.take(rows),
            9 * len(starts),
        )
        *mismatch_counts, match_counts = sums.reshape(9, -1)
        odds = np.empty((len(starts), 8), np.int8)
        for bit in reversed(range(8)):
            odds[:, bit] = _quantize_log_odds(match_counts, mismatch_counts[bit])
            match_counts += mismatch_counts[bit]
        return odds.view(np.int64).reshape(-1)


def count_contexts(stream: ByteStream) -> Rows:
    """Count each byte of ``stream`` in all its contexts and return (key, count, byte) rows."""
    *events, counts = stream.counted_events()
    return concat_rows(
        [
            (keys, np.bincount(pair_codes, counts).astype(np.int64), symbols)
            for keys, symbols, pair_codes in _pairs_by_predictor(*events)
        ]
    )


def merge_counts(parts: Sequence[Rows]) -> Rows:
    """Sum ``count_contexts`` results by key and byte. The sorted output compresses well."""
    keys, counts, symbols = concat_rows(parts)
    order = np.argsort(keys)
    key_offsets = run_offsets(keys.take(order))
    pairs = np.repeat(key_offsets[:-1] << 8, np.diff(key_offsets)) | symbols.take(order)
    pair_order = np.argsort(pairs, kind="stable")
    order = order.take(pair_order)
    starts = run_offsets(pairs.take(pair_order))[:-1]
    totals = np.add.reduceat(counts.take(order).astype(np.int64), starts)
    first_indices = order.take(starts)
    return keys.take(first_indices), totals, symbols.take(first_indices)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Return the log-odds of each of a nibble's four bits, for every slot and nibble value."""
    odds = np.empty((4, 16, len(counts)), np.int8)
    branch_counts = np.ascontiguousarray(counts.T)
    for bit in reversed(range(4)):
        zero_counts = branch_counts[::2]
        one_counts = branch_counts[1::2]
        quantized = _quantize_log_odds(one_counts, zero_counts)
        branch_odds = np.stack([-quantized, quantized], axis=1).reshape(-1, len(counts))
        odds[bit], branch_counts = (
            np.repeat(branch_odds, 8 >> bit, axis=0),
            zero_counts + one_counts,
        )
    return np.stack([bit_odds.T for bit_odds in odds], axis=2)


def code_lengths(
    tables: Sequence[ContextOdds | ContextCounts], stream: ByteStream
) -> np.ndarray:
    """Return each document's code length in bits. ``tables`` must have disjoint contexts."""
    longest_keys, next_bytes, events = stream.numbered_events()
    # A key's most recent byte is its most significant, so sorting groups events for every context.
    order = np.argsort(longest_keys)
    ranks = np.empty(len(longest_keys), np.int32)
    ranks[order] = np.arange(len(order), dtype=np.int32)
    longest_keys = longest_keys.take(order)
    next_bytes = next_bytes.take(order)
    events = ranks.take(events)
    odds = np.empty((len(longest_keys), len(_INITIAL_WEIGHTS)), np.int64)
    for batch_start in range(0, len(odds), _EVENTS_PER_BATCH):
        batch = slice(batch_start, batch_start + _EVENTS_PER_BATCH)
        for predictor, keys in enumerate(_context_keys(longest_keys[batch])):
            odds[batch, predictor] = _lookup_log_odds(tables, keys, next_bytes[batch])
    events = _sliding_blocks(events)
    depths = _sliding_blocks(stream.depths)
    bits = np.empty(len(stream.lengths))
    longest_first = np.argsort(-stream.lengths)
    for batch_start in range(0, len(bits), _LANES):
        doc_indices = longest_first[batch_start : batch_start + _LANES]
        starts = stream.starts[doc_indices]
        lengths = stream.lengths[doc_indices]
        bits[doc_indices] = _batch_code_lengths(odds, events, depths, starts, lengths)
    return bits


def _lookup_log_odds(
    tables: Sequence[ContextOdds | ContextCounts], keys: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return eight packed log-odds per byte, falling back to the next table on a miss."""
    primary_table, *fallback_tables = tables
    odds = primary_table.of(keys, symbols).view(np.int64).reshape(-1)
    for table in fallback_tables:
        if len(missing := np.flatnonzero(odds == 0)):
            odds[missing] = (
                table.of(keys.take(missing), symbols.take(missing))
                .view(np.int64)
                .reshape(-1)
            )
    return odds


def _lookup_key_runs(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Apply ``lookup_sorted_indices``, searching only once per run of equal keys."""
    offsets = run_offsets(keys)
    return lookup_sorted_indices(keys.take(offsets[:-1]), sorted_keys).repeat(
        np.diff(offsets)
    )


def _context_keys(longest_keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each predictor's context keys, derived from the longest contexts."""
    for order in _ORDERS:
        yield _order_keys(longest_keys, order)
    yield _word_keys(longest_keys)


def _pairs_by_predictor(
    longest_keys: np.ndarray, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each predictor's distinct (context, byte) pairs and the pair index of each event."""
    *lower_orders, max_order = _ORDERS
    # No order uses a key's oldest byte, so that position can store the next byte.
    ngrams, ngram_codes = _factorize_by_sort(
        longest_keys & ~LOW_BYTES[_HISTORY - max_order] | symbols
    )
    for order in lower_orders:
        pairs, pair_codes = numbered(
            ngrams & (~LOW_BYTES[_HISTORY - order] | LOW_BYTES[1])
        )
        yield _order_keys(pairs, order), pairs.astype(np.uint8), pair_codes.take(
            ngram_codes
        )
    yield _order_keys(ngrams, max_order), ngrams.astype(np.uint8), ngram_codes
    yield _ContextBytePairs(_word_keys(longest_keys), symbols).numbered()


def _quantize_log_odds(
    match_counts: np.ndarray, mismatch_counts: np.ndarray
) -> np.ndarray:
    ratios = (match_counts + _PSEUDO_COUNT) / (mismatch_counts + _PSEUDO_COUNT)
    return np.rint(np.log(ratios) / _ODDS_UNIT).clip(-127, 127).astype(np.int8)


def _mask_history(
    history: np.ndarray, mask: np.ndarray, fill_bytes: np.uint64
) -> np.ndarray:
    return (history ^ fill_bytes) & mask ^ history


def _order_keys(history: np.ndarray, order: int) -> np.ndarray:
    return _mask_history(history, LOW_BYTES[_HISTORY - order], _TABS)


def _word_keys(history: np.ndarray) -> np.ndarray:
    is_before_word = (history.view(np.uint8) == ord(" ")).view(np.uint64)
    for shift in (8, 16, 32):
        is_before_word |= is_before_word >> shift
    return _mask_history(history, is_before_word * 255, _SPACES)


def _distinct_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[run_offsets(keys)[:-1]]


def _factorize_by_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize like ``numbered``, avoiding a hash table that is large and slow at high cardinality.

    Sorts the key hashes with their original indices packed into the low bits. Falls back to the
    hash table if two keys collide.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    hashes = keys >> 29
    hashes ^= keys
    hashes *= GOLDEN
    hashes &= ~index_mask
    hashes |= np.arange(len(keys), dtype=np.uint32)
    hashes.sort()
    order = (hashes & index_mask).view(np.int64)
    hashes &= ~index_mask
    offsets = run_offsets(hashes)
    codes = np.empty(len(keys), np.int32)
    unique_keys = keys.take(order.take(offsets[:-1]))
    codes[order] = np.repeat(
        np.arange(len(unique_keys), dtype=np.int32), np.diff(offsets)
    )
    del hashes, order
    return (
        (unique_keys, codes)
        if np.array_equal(unique_keys.take(codes), keys)
        else numbered(keys)
    )


def _slot_odds(
    slots: np.ndarray, nibbles: np.ndarray, counts: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return the flattened log-odds of all slots, plus an empty sentinel slot at index -1."""
    odds = np.empty((n_slots + 1, 16, 4), np.int8)
    order = np.argsort(slots)
    cells = slots[order].astype(np.int64) * 16 + nibbles[order]
    counts = counts[order]
    for batch_start in range(0, len(odds), _SLOTS_PER_BATCH):
        batch_odds = odds[batch_start : batch_start + _SLOTS_PER_BATCH]
        batch = slice(
            *cells.searchsorted(
                [16 * batch_start, 16 * (batch_start + len(batch_odds))]
            )
        )
        counters = np.bincount(
            cells[batch] - 16 * batch_start, counts[batch], 16 * len(batch_odds)
        )
        batch_odds[:] = log_odds(counters.reshape(-1, 16))
    return odds.reshape(-1).view(np.int32)


def _sliding_blocks(values: np.ndarray) -> np.ndarray:
    """Return a sliding window view with one zero-padded block starting at each byte."""
    return sliding_window_view(np.pad(values, (0, _BLOCK)), _BLOCK)


def _batch_code_lengths(
    odds: np.ndarray,
    events: np.ndarray,
    depths: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute code lengths in lockstep for documents sorted by descending length.

    Finished documents leave the batch. A final block may extend past the end of its document, but
    the extra bytes are masked out of the loss and their gradient update is never used.
    """
    mixer = _Mixer(len(starts))
    nats = np.zeros(len(starts))
    for offset in range(0, lengths[0], _BLOCK):
        n_lanes = np.count_nonzero(lengths > offset)
        block_starts = starts[:n_lanes] + offset
        block_odds = odds.take(events[block_starts], axis=0).view(np.int8)
        bit_odds = block_odds.reshape(n_lanes, _BLOCK, -1, 2, 4).transpose(
            0, 2, 4, 3, 1
        )
        losses = mixer.code(bit_odds, depths[block_starts])
        if lengths[n_lanes - 1] < offset + _BLOCK:
            losses *= np.arange(offset, offset + _BLOCK) < lengths[:n_lanes, None]
        nats[:n_lanes] += losses.sum(axis=1)
    return nats / np.log(2)


class _Mixer:
    """Per-lane gated mixing weights and refiner, trained online with AdaGrad."""

    def __init__(self, n_lanes: int) -> None:
        nibble_weights = np.repeat(np.float32(_INITIAL_WEIGHTS), 2)
        self._weights = np.tile(nibble_weights[:, None], (n_lanes, 1, len(_DEPTHS)))
        self._slopes = np.tile(np.float32([1, 0]), (n_lanes, 1))
        self._weight_history = np.full_like(self._weights, 100)
        self._slope_history = np.full_like(self._slopes, 100)
        # Reuse the same buffers at every step to keep them in the CPU cache.
        self._inputs = np.empty(
            (n_lanes, len(_INITIAL_WEIGHTS), 4, 2, _BLOCK), np.float32
        )
        self._by_bit = np.empty((4, n_lanes, 4, 2, _BLOCK), np.float32)

    def code(self, odds: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Compute a block's log loss in nats per lane and byte, then update the parameters.

        ``odds`` holds the log-odds of the observed bits, with axes (lane, predictor, bit, nibble,
        byte).
        """
        n_lanes = len(depths)
        inputs = self._inputs[:n_lanes]
        terms = self._by_bit[:2, :n_lanes]
        odds_against, inverse_probs = self._by_bit[2:, :n_lanes]
        inputs[:] = odds.copy()
        # Multiplying by this one-hot matrix selects weights per byte or sums gradients per weight.
        gates = (depths[:, None] == _DEPTHS[:, None]).astype(np.float32)
        weights = (self._weights[:n_lanes] * np.float32(_ODDS_UNIT)) @ gates
        predictor_weights = weights.reshape(n_lanes, -1, 2, _BLOCK)
        np.einsum("lpbhn,lphn->lbhn", inputs, predictor_weights, out=terms[0])
        terms[0].clip(-_BEND, _BEND, out=terms[1])
        np.einsum("tlbhn,lt->lbhn", terms, -self._slopes[:n_lanes], out=odds_against)
        np.exp(odds_against.clip(-20, 20, out=odds_against), out=odds_against)
        errors = np.divide(
            odds_against, np.add(odds_against, 1, out=inverse_probs), out=odds_against
        )
        losses = np.log(inverse_probs.prod(axis=1))

        slope_grads = np.einsum("tlbhn,lbhn->ltn", terms, errors).sum(axis=2)
        _adagrad_step(self._slopes, self._slope_history, slope_grads, _REFINER_RATE)
        byte_grads = np.einsum(
            "lpbhn,lbhn->lphn", inputs, errors, out=predictor_weights
        )
        weight_grads = (
            byte_grads.reshape(n_lanes, -1, _BLOCK).astype(np.float64)
            @ gates.astype(np.float64).mT
        )
        _adagrad_step(
            self._weights, self._weight_history, weight_grads * _ODDS_UNIT, _MIXER_RATE
        )
        return losses[:, 0] + losses[:, 1]


def _adagrad_step(
    params: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray, rate: float
) -> None:
    active = slice(len(gradient))
    accumulator[active] += gradient**2
    params[active] += rate * gradient / np.sqrt(accumulator[active])
