"""Parsers for string cells. Malformed values become null instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    rint,
    substring_index,
    trim,
    when,
)

# Strings parsed as null. NA is excluded because it is a carrier code.
NULL_TOKENS = ("", "N/A")

# NULL_TOKENS plus the missing-value markers of databases, programming languages and spreadsheets.
WIDE_NULL_TOKENS = (
    *NULL_TOKENS,
    *("n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>"),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Bit width of each signed integer type, narrowest first.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

# Validate with a regex before casting: Spark also accepts "1d", "0x1p3" and "Infinity" as
# numbers, and each failed cast incurs the cost of an exception.
NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_PLAIN_INTEGER = r"\A\s*[+-]?\d+(\.0*)?\s*\z"
_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"


def parse_text(cell: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the cell unchanged, or null if its trimmed value is in ``null_tokens``."""
    return when(~trim(cell).isin(*null_tokens), cell)


def parse_real(cell: Column) -> Column:
    """Parse the cell as a finite double."""
    return when(
        cell.rlike(NUMBER_PATTERN),
        null_if_out_of_range(cell.try_cast("double"), "double"),
    )


def parse_integer(cell: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer that fits ``sql_type``. Accepts ``2.00`` and ``1e3`` but not ``1.5``."""
    value = cell.try_cast("double")
    integer_part = substring_index(cell, ".", 1)
    return when(cell.rlike(_PLAIN_INTEGER), integer_part.try_cast(sql_type)).when(
        cell.rlike(NUMBER_PATTERN) & (value == rint(value)), value.try_cast(sql_type)
    )


def parse_date(cell: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return when(cell.rlike(_ISO_DATE), cell.try_cast("date"))


def widest_type(sql_type: str) -> str:
    """Return the type used to parse a value before range-checking it against ``sql_type``."""
    return (
        "bigint"
        if sql_type in INTEGER_BITS
        else "double" if sql_type == "float" else sql_type
    )


def null_if_out_of_range(value: Column, sql_type: str) -> Column:
    """Return ``value`` if it fits ``sql_type``, else null. Floats are left to be downcast later."""
    if sql_type in INTEGER_BITS:
        return value.try_cast(sql_type)
    return when(F.abs(value.cast(sql_type)) < float("inf"), value)


def split_fields(line: Column) -> Column:
    """Split a line into fields delimited by one or more spaces or tabs."""
    return regexp_extract_all(line, lit(r"[^ \t\r\n]+"), 0)
