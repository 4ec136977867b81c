"""Edge-case tests for column expressions."""

import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from fareloom.functions import cells, geo, numeric, periods
from fareloom.sources import cell_shapes
from fareloom.sources.tables import literal_table


def evaluate(spark, expression, values, sql_type="string"):
    df = literal_table(spark, [(value,) for value in values], f"x {sql_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def assert_maps(spark, expression, cases, sql_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, sql_type), strict=True))
        == cases
    )


NON_NUMERIC_CASES = dict.fromkeys(
    [
        "1O",
        "nan",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "?",
        "-",
        ".",
        "",
    ]
)
INTEGER_CASES = {
    **{" 2.00": 2, "-128": -128, "+7": 7, "3.": 3, "1e2": 100, " 1 ": 1, None: None},
    **{"9007199254740993.00": 9007199254740993, "-9223372036854775808": -(2**63)},
    **dict.fromkeys(["1.5", "1e30", "9223372036854775808"]),
    **NON_NUMERIC_CASES,
}
REAL_NUMBER_CASES = {
    " 1.5 ": 1.5,
    "-.5": -0.5,
    "+2E3": 2000.0,
    "1e39": 1e39,
    **NON_NUMERIC_CASES,
}


@pytest.mark.parametrize(
    ("in_spark", "in_arrow", "cases"),
    [
        (cells.parse_integer, cell_shapes.whole_numbers, INTEGER_CASES),
        (cells.parse_real, cell_shapes.real_numbers, REAL_NUMBER_CASES),
    ],
)
def test_spark_and_arrow_numeric_parsers_agree(spark, in_spark, in_arrow, cases):
    assert_maps(spark, in_spark(col("x")), cases)
    assert in_arrow(pa.array(list(cases))).to_pylist() == list(cases.values())
    for text, expected in cases.items():
        assert in_arrow(pa.array([text], pa.string())).to_pylist() == [expected]


def test_out_of_range_numbers_become_null(spark):
    tinyint_cases = {"127": 127, "128": None, "999": None, "1e3": None}
    assert_maps(spark, cells.parse_integer(col("x"), "tinyint"), tinyint_cases)
    assert_maps(
        spark,
        cells.null_if_out_of_range(col("x"), "float"),
        {0.1: 0.1, -1e39: None},
        "double",
    )


def test_parse_text_preserves_values_except_null_tokens(spark):
    cases = {"NA": "NA", "ua ": "ua ", "nan": "nan", "N/A": None, " ": None, "": None}
    assert_maps(spark, cells.parse_text(col("x")), cases)


def test_invalid_or_malformed_dates_become_null(spark):
    invalid_cases = dict.fromkeys(
        ["2021-02-29", "2020-2-3", "2020", "2020-02-03T", "DATE"]
    )
    assert_maps(
        spark,
        cells.parse_date(col("x")),
        {"2020-02-29": date(2020, 2, 29)} | invalid_cases,
    )


def test_clip_and_floored_log_preserve_nulls(spark):
    clip_cases = {-1.0: 0.0, 0.5: 0.5, 2.0: 1.0, None: None}
    assert_maps(spark, numeric.clip(col("x"), 0, 1), clip_cases, "double")
    assert_maps(
        spark, numeric.floored_log(col("x"), 1), {0.0: 0.0, None: None}, "double"
    )


def test_round_half_even_uses_binary_floating_point(spark):
    assert_maps(
        spark, numeric.round_half_even(col("x"), 1), {0.25: 0.2, 0.75: 0.8}, "double"
    )
    assert_maps(
        spark, numeric.round_half_even(col("x"), 4), {0.00015: 0.0001}, "double"
    )


def test_count_distinct_tinyints_covers_full_range(spark):
    values = [*range(-128, 128), 5, 5, None]
    assert evaluate(spark, numeric.count_distinct_tinyints("x"), values, "tinyint") == [
        256
    ]
    assert evaluate(spark, numeric.count_distinct_tinyints("x"), [None], "tinyint") == [
        0
    ]


def test_market_id_requires_origin_and_destination(spark):
    endpoints_df = literal_table(
        spark, [(1, 23), (None, 3)], "origin_mkt_id bigint, dest_mkt_id bigint"
    )
    assert [row[0] for row in endpoints_df.select(geo.market_id()).collect()] == [
        "1_23",
        None,
    ]


def test_great_circle_distance_wraps_across_antimeridian(spark):
    pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    coords_df = literal_table(spark, pairs, "a double, b double, c double, d double")
    miles = [
        row[0] for row in coords_df.select(geo.great_circle_miles(*"abcd")).collect()
    ]
    half_circumference = math.pi * geo.EARTH_RADIUS_MILES
    assert miles == pytest.approx([half_circumference / 180, half_circumference, 0])


def test_format_utc_is_unaffected_by_dst_gap(spark):
    timestamp = datetime(2021, 3, 14, 2, 30, 7, 999_999, tzinfo=UTC)
    assert_maps(
        spark, periods.format_utc("x"), {timestamp: "2021-03-14T02:30:07Z"}, "timestamp"
    )


def test_naive_timestamps_are_parsed_as_utc(spark):
    cases = {
        "2021-03-14T02:30:07.000123": datetime(2021, 3, 14, 2, 30, 7, 123, tzinfo=UTC),
        "2021-03-14T02:30:07+02:00": datetime(2021, 3, 14, 0, 30, 7, tzinfo=UTC),
        "2021-03-14T02:30:07Z": datetime(2021, 3, 14, 2, 30, 7, tzinfo=UTC),
        "2021-03-14 02:30": datetime(2021, 3, 14, 2, 30, tzinfo=UTC),
        "2021-03-14": datetime(2021, 3, 14, tzinfo=UTC),
        "soon": None,
    }
    assert_maps(spark, periods.parse_utc(col("x")), cases)


def test_year_span_rejects_start_after_end():
    with pytest.raises(ValueError, match="after end year"):
        periods.YearSpan(2021, 2020)
