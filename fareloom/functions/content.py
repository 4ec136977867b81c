"""File metadata derived from a downloaded file's binary ``content`` column."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, sha2, substring

# Magic bytes at the start of a non-empty zip archive.
ZIP_MAGIC = b"PK\x03\x04"

# Manifests record a hash of the first 1 MiB in addition to the full-file hash.
QUICK_HASH_BYTES = 1_048_576


def size_bytes() -> Column:
    """Return the file size in bytes."""
    return length("content").cast("bigint")


def sha256() -> Column:
    """Return the SHA-256 of the whole file as lowercase hex."""
    return sha2("content", 256)


def quick_hash() -> Column:
    """Return the SHA-256 of the file's first 1 MiB as lowercase hex."""
    return sha2(substring("content", 1, QUICK_HASH_BYTES), 256)


def has_zip_signature() -> Column:
    """Return whether the file starts with the zip local file header signature."""
    return substring("content", 1, len(ZIP_MAGIC)) == lit(ZIP_MAGIC)
