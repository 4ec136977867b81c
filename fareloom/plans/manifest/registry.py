"""Import JSON download manifests into a single table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_json,
    isnull,
    json_object_keys,
    lit,
    posexplode,
    sha2,
    when,
)

from fareloom.functions.cells import parse_integer
from fareloom.functions.periods import parse_utc
from fareloom.operators.latest import latest_per_key
from fareloom.scratch import resolve_output_dir
from fareloom.sources.store import StoredTable
from fareloom.sources.tables import read_table
from fareloom.sources.text_files import decode_file_content

log = logging.getLogger(__name__)

# Union of the two entry schemas: path and sha256 in one; local, size and hash_1mb in the other.
_ENTRY_SCHEMA = """
    path string, sha256 string, local string, size string, hash_1mb string, downloaded_at string
"""


def parse_registries(files: DataFrame) -> DataFrame:
    """Parse each registry file into an ``entries`` map keyed by URL, or null if it is malformed.

    Spark's JSON reader returns partial results on error and ignores trailing content. To detect
    both, the text is wrapped in an outer object and followed by a sentinel key that only a clean
    parse reaches. The key is the content's own hash, so the content cannot spoof it.
    """
    sentinel_key = sha2("content", 256)
    wrapped = concat(
        lit('{"entries":'), decode_file_content(), lit(',"'), sentinel_key, lit('":0}')
    )
    is_well_formed = json_object_keys(wrapped) == array(lit("entries"), sentinel_key)
    json_options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}
    parsed = from_json(
        wrapped, "entries map<string, string>, error string", json_options
    )
    return files.filter(col("dataset") == "registry").select(
        "file_name",
        when(is_well_formed & parsed["error"].isNull(), parsed["entries"]).alias(
            "entries"
        ),
    )


def explode_registry_entries(registries: DataFrame) -> DataFrame:
    """Explode registries to one row per file and URL, keeping the last of any duplicates."""
    exploded = registries.select(
        "file_name", posexplode("entries").alias("place", "url", "json")
    )
    entries = latest_per_key(exploded, ["file_name", "url"], ["place"])
    return entries.withColumn("entry", from_json("json", _ENTRY_SCHEMA)).select(
        "file_name",
        "url",
        coalesce("entry.path", "entry.local").alias("local_path"),
        parse_integer(col("entry.size")).alias("size_bytes"),
        "entry.sha256",
        "entry.hash_1mb",
        parse_utc(col("entry.downloaded_at")).alias("downloaded_at"),
    )


def run_registry_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the entries of all JSON manifests to a table. Corrupt files are logged and skipped."""
    registries = parse_registries(read_table(spark, data_dir, "support_files"))
    corrupt = registries.filter(isnull("entries"))
    n_corrupt, example = corrupt.agg(count("*"), F.min("file_name")).first()
    if n_corrupt:
        log.warning(
            "%d registry files are missing or corrupt, such as %s", n_corrupt, example
        )
    table = StoredTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/imported_manifest"
    )
    return table.write(explode_registry_entries(registries))
