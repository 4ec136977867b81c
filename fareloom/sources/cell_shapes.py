"""Executor-side conversion of a block of CSV cells into the columns returned to Spark.

Numbers are parsed here, while the cells are still in Arrow. Validating and casting the same text
in the JVM makes a load about three times slower.
"""

from collections.abc import Iterable, Mapping
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareloom.functions.cells import NUMBER_PATTERN

# Every integer below this is exactly representable as a double.
_MAX_EXACT_DOUBLE_INT = 2**53
_BIGINT_LIMIT = 2**63

_PLAIN_INTEGER_PATTERN = r"\A\s*\+?(?P<digits>-?\d+)(?:\.0*)?\s*\z"


def as_columns(
    header: list[str],
    columns: list[pa.Array],
    types: Mapping[str, str],
    trim_headers: bool,
    assumed: Mapping[str, Mapping[str, str]],
) -> dict[str, pa.Array]:
    """Return one ``string``, ``bigint`` or ``double`` column per lowercase header in ``types``."""
    n_rows = len(columns[0])
    index_by_name = _first_index_by_name(
        (name.strip() if trim_headers else name).lower() for name in header
    )
    arrays = dict.fromkeys(types, pa.nulls(n_rows, pa.string()))
    arrays |= {
        name: columns[index] for name, index in index_by_name.items() if name in types
    }
    for missing_header in assumed.keys() - index_by_name.keys():
        arrays |= {
            name: pa.repeat(value, n_rows)
            for name, value in assumed[missing_header].items()
        }

    for sql_type, convert in (("bigint", whole_numbers), ("double", real_numbers)):
        names = [name for name in types if types[name] == sql_type]
        numbers = convert(_concat_columns(arrays[name] for name in names))
        arrays |= {
            name: numbers.slice(index * n_rows, n_rows)
            for index, name in enumerate(names)
        }
    return arrays


def as_map(header: list[str], columns: list[pa.Array]) -> dict[str, pa.Array]:
    """Return each record's named cells as a string map keyed by trimmed, uppercase header."""
    index_by_name = _first_index_by_name(name.strip().upper() for name in header)
    n_rows = len(columns[0])
    n_columns = len(index_by_name)
    row_major_indices = (
        np.arange(n_rows * n_columns).reshape(n_columns, n_rows).T.ravel()
    )
    keys = pa.array(list(index_by_name), pa.string()).take(row_major_indices // n_rows)
    values = _concat_columns(columns[index] for index in index_by_name.values()).take(
        row_major_indices
    )
    offsets = pa.array(np.arange(n_rows + 1) * n_columns, pa.int32())
    return {"cells": pa.MapArray.from_arrays(offsets, keys, values)}


def real_numbers(cells: pa.Array) -> pa.Array:
    """Parse cells as doubles, returning null for invalid or non-finite values."""
    try:
        values = pc.if_else(pc.equal(cells, ""), None, cells).cast(pa.float64())
    except pa.ArrowInvalid:
        numeric_cells = pc.if_else(
            pc.match_substring_regex(cells, NUMBER_PATTERN), cells, None
        )
        values = pc.ascii_trim_whitespace(numeric_cells).cast(pa.float64())
    return pc.if_else(pc.is_finite(values), values, None)


def whole_numbers(cells: pa.Array) -> pa.Array:
    """Parse cells as 64-bit integers: ``2.00`` and ``1e3`` are valid, while ``1.5`` becomes null."""
    values = real_numbers(cells).to_numpy(zero_copy_only=False)
    is_integer = values == np.rint(values)
    is_exact = np.abs(values) < _MAX_EXACT_DOUBLE_INT
    integers = np.where(is_exact, values, 0).astype(np.int64)
    inexact_indices = np.flatnonzero(is_integer & ~is_exact)
    if len(inexact_indices):
        digits = pc.struct_field(
            pc.extract_regex(cells.take(inexact_indices), _PLAIN_INTEGER_PATTERN),
            "digits",
        )
        is_castable = np.asarray(digits.is_valid()) & (
            np.abs(values[inexact_indices]) < _BIGINT_LIMIT
        )
        integers[inexact_indices[is_castable]] = digits.filter(is_castable).cast(
            pa.int64()
        )
        inexact_indices = inexact_indices[~is_castable]
    # The remaining values have an exponent or a fractional part, or are at or beyond the int64 limits.
    for index in inexact_indices:
        number = Decimal(cells[index].as_py())
        is_integer[index] = -_BIGINT_LIMIT <= number < _BIGINT_LIMIT and number == int(
            number
        )
        integers[index] = int(number) if is_integer[index] else 0
    return pa.array(integers, mask=~is_integer)


def _concat_columns(columns: Iterable[pa.Array]) -> pa.Array:
    return pa.chunked_array(list(columns), pa.string()).combine_chunks()


def _first_index_by_name(names: Iterable[str]) -> dict[str, int]:
    index_by_name = {}
    for index, name in enumerate(names):
        if name:
            index_by_name.setdefault(name, index)
    return index_by_name
