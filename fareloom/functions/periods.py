"""Calendar period and UTC timestamp helpers, independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    concat,
    concat_ws,
    lit,
    make_date,
    quarter,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_date,
    unix_seconds,
    when,
    year,
)

QUARTER = ("year", "quarter")
ALL_QUARTERS = (1, 2, 3, 4)


@dataclass(frozen=True)
class YearSpan:
    """An inclusive range of years from ``start`` to ``end``."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"Start year {self.start} is after end year {self.end}.")

    def including(self, other: "YearSpan") -> "YearSpan":
        """Return the smallest span that covers both this span and ``other``."""
        return YearSpan(min(self.start, other.start), max(self.end, other.end))

    def holds(self, year_col: str = "year") -> Column:
        """Return whether ``year_col`` falls within the span."""
        return col(year_col).between(self.start, self.end)


# Default year range for the price and population series.
SERIES_YEARS = YearSpan(2010, 2024)


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``quarter`` from a date, cast to the table schema types."""
    return {
        "year": year(date_col).cast("smallint"),
        "month": F.month(date_col).cast("tinyint"),
        "quarter": quarter(date_col).cast("tinyint"),
    }


def quarter_of_month(month_col: str = "month") -> Column:
    """Return the calendar quarter of a month number, or null if it is outside 1 to 12."""
    month = col(month_col)
    return when(month.between(1, 12), ceil(month / 3)).cast("tinyint")


def quarter_index() -> Column:
    """Combine ``year`` and ``quarter`` into an index that is consecutive across year boundaries."""
    return col("year").cast("int") * 4 + col("quarter") - 1


def period_label() -> Column:
    """Format ``year`` and ``quarter`` as ``2020_Q3``, or ``2020`` if the quarter is null."""
    return concat_ws("_Q", col("year").cast("string"), col("quarter").cast("string"))


def month_start_utc(month_offset: int = 0) -> Column:
    """Return the UTC start timestamp of ``year`` and ``month``, shifted by ``month_offset``."""
    year_start = make_date(col("year"), lit(1), lit(1))
    month_start = add_months(year_start, col("month").cast("int") + (month_offset - 1))
    return timestamp_seconds(unix_date(month_start).cast("bigint") * 86_400)


def format_utc(timestamp_col: str) -> Column:
    """Format a timestamp like ``2021-03-04T05:06:07Z``, truncating fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("SECOND", unix_seconds(timestamp_col), epoch)
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("Z"))


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC if it has no time zone."""
    suffix = (
        when(text.rlike(r"[T ].*(Z|[+-]\d\d(:?\d\d)?)\z"), "")
        .when(text.rlike(r"[T ]\d\d:\d\d:"), "Z")
        .when(text.rlike(r"[T ]\d\d:\d\d\z"), ":00Z")
        .otherwise("T00:00:00Z")
    )
    return concat(text, suffix).try_cast("timestamp")
