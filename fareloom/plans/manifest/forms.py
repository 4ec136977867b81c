"""Parse fetched download forms for the tokens and fields needed to request a period file."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    when,
)

from fareloom.scratch import materialize_with_metrics
from fareloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Hidden fields required to submit a form, keyed by output column.
REQUIRED_TOKENS = {
    "viewstate": "__VIEWSTATE",
    "viewstate_generator": "__VIEWSTATEGENERATOR",
    "event_validation": "__EVENTVALIDATION",
}

# Regex for data field checkboxes, and the default fields to request when a page has none.
CHECKBOX_PATTERN = (
    r"""(?i)<input[^>]+type=["']checkbox["'][^>]+name=["']([A-Z0-9_]+)["']"""
)
FALLBACK_FIELDS = ("YEAR", "MONTH", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME")


def _extract_token(name: str) -> Column:
    """Extract the first value of a hidden field, or null if the field is missing.

    Avoids ``regexp_extract``, which cannot distinguish an empty value from a missing one.
    """
    return get(regexp_extract_all("html", lit(rf'id="{name}"\s+value="([^"]*)"'), 1), 0)


def extract_form_tokens(pages: DataFrame) -> DataFrame:
    """Extract each page's required tokens and the name of its first missing token, if any."""
    tokens = [
        _extract_token(name).alias(column) for column, name in REQUIRED_TOKENS.items()
    ]
    missing_names = [
        when(isnull(column), name) for column, name in REQUIRED_TOKENS.items()
    ]
    return pages.select("form_id", *tokens).withColumn(
        "first_missing", coalesce(*missing_names)
    )


def extract_form_field_names(pages: DataFrame) -> DataFrame:
    """Return each page's distinct checkbox names in document order, or the fallback fields."""
    checkbox_names = array_distinct(
        regexp_extract_all("html", lit(CHECKBOX_PATTERN), 1)
    )
    is_fallback = isnull(get("found", 0))
    field_names = when(is_fallback, lit(list(FALLBACK_FIELDS))).otherwise(col("found"))
    return (
        pages.select("form_id", checkbox_names.alias("found"))
        .select("form_id", is_fallback.alias("is_fallback"), field_names.alias("names"))
        .select(
            "form_id",
            "is_fallback",
            posexplode_outer("names").alias("place", "field_name"),
        )
        .select(
            "form_id", (col("place") + 1).alias("ordinal"), "field_name", "is_fallback"
        )
    )


def run_form_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hidden tokens of every form and log a warning if any are missing."""
    incomplete_form_id = when(isnotnull("first_missing"), col("form_id"))
    tokens, metrics = materialize_with_metrics(
        extract_form_tokens(read_table(spark, data_dir, "form_pages")),
        n_pages=count(incomplete_form_id),
        example=F.min(incomplete_form_id),
    )
    if metrics["n_pages"]:
        log.warning(
            "%(n_pages)d forms lack a required token, such as form %(example)d", metrics
        )
    return tokens


def run_form_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data fields that each form offers."""
    return extract_form_field_names(read_table(spark, data_dir, "form_pages"))
