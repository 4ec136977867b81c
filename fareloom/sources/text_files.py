"""Parse records from support files stored in a table as Latin-1 bytes."""

import csv
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    decode,
    explode,
    from_csv,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)

from fareloom.errors import MissingDataError
from fareloom.functions.cells import parse_date, parse_real, split_fields

log = logging.getLogger(__name__)

ENCODING = "ISO-8859-1"

# Matches one non-empty record in a delimited file. Quoted fields may contain line breaks.
_RECORD_PATTERN = r'(?:(?<![^,\t\n])"(?:[^"]++|"")*+"|[^\r\n])++'


@dataclass(frozen=True)
class DelimitedFile:
    """A CSV or TSV file, split into a header line and unparsed rows in the ``record`` column."""

    name: str
    header_line: str
    records: DataFrame

    @property
    def separator(self) -> str:
        """The delimiter: a comma if it splits the header into multiple columns, otherwise a tab."""
        return "," if len(self._header(",")) > 1 else "\t"

    def read(self, normalise: Callable[[str], str] = str.strip) -> DataFrame:
        """Parse records into string columns named ``normalise(header)``. Empty fields become null.

        Blank or duplicate headers get a positional suffix, such as ``_3``.
        """
        names: dict[str, str] = {}
        for position, header in enumerate(
            self._header(self.separator) or [""], start=1
        ):
            name = normalise(header)
            if not name or name.lower() in names:
                name = f"{name}_{position}"
            names[name.lower()] = name
        return self.read_by_position(*names.values())

    def read_by_position(self, *names: str) -> DataFrame:
        """Parse the leading columns using the given names, ignoring the header names."""
        schema = ", ".join(f"c{position} string" for position in range(len(names)))
        fields = from_csv("record", schema, {"sep": self.separator, "escape": '"'})
        return self.records.select(fields.alias("cells")).select("cells.*").toDF(*names)

    def _header(self, separator: str) -> list[str]:
        return next(csv.reader([self.header_line], delimiter=separator))


def decode_file_content() -> Column:
    """Decode a support file's ``content`` column to a string."""
    return decode("content", ENCODING)


def read_preferred_file(
    candidates_df: DataFrame,
    description: str,
    priority: Column | None = None,
    title_lines: int = 0,
    min_bytes: int = 0,
) -> DelimitedFile:
    """Return the preferred readable file among the versions or mirrors of a table.

    Files are ranked by ascending ``priority``, then by name. Files that were not fetched or are
    smaller than ``min_bytes`` are logged and skipped. The header follows ``title_lines`` lines.
    """
    body = regexp_replace(
        decode_file_content(), rf"\A(?:[^\n]*+\n?){{{title_lines}}}", ""
    )
    is_readable = coalesce(length("content") >= min_bytes, lit(False))
    rank = lit(0) if priority is None else priority
    candidate = struct(
        rank.isNull(), rank, "file_name", regexp_extract(body, _RECORD_PATTERN, 0)
    )
    best, n_unreadable, example = candidates_df.agg(
        F.min(when(is_readable, candidate)),
        count_if(~is_readable),
        F.min(when(~is_readable, col("file_name"))),
    ).first()
    if n_unreadable:
        log.warning(
            "%s: %d files are missing or too small, such as %s",
            description,
            n_unreadable,
            example,
        )
    if best is None:
        raise MissingDataError(f"No source for {description} can be read.")
    *_, name, header_line = best
    records_df = candidates_df.filter(col("file_name") == name).select(
        posexplode(regexp_extract_all(body, lit(_RECORD_PATTERN), 0)).alias(
            "place", "record"
        )
    )
    return DelimitedFile(
        name, header_line, records_df.filter(col("place") > 0).select("record")
    )


def dated_series(files_df: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """Parse ``<series_id>.txt`` time series files into ``series_id``, ``date`` and ``value``.

    Titles, notes and lines with invalid dates are dropped. Non-numeric values become null.
    """
    series_files_df = files_df.filter(
        col("file_name").isin([f"{series_id}.txt" for series_id in series_ids])
    )
    lines_df = series_files_df.select(
        regexp_replace("file_name", r"\.txt\z", "").alias("series_id"),
        explode(split(decode_file_content(), "\n")).alias("line"),
    )
    fields = split_fields(col("line"))
    observations_df = lines_df.select(
        "series_id",
        parse_date(get(fields, 0)).alias("date"),
        parse_real(get(fields, 1)).alias("value"),
    )
    return observations_df.filter(col("date").isNotNull())
