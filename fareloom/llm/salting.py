"""Key salting for skewed joins where one wide row matches many narrow rows.

Spark detects join skew from the bytes each task reads. Millions of narrow rows with the same key
can stay under that threshold, even though a single task would write every copy of the wide row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fareloom.sizing import measure_and_broadcast_if_small


class KeySalter:
    """Splits each key into salt buckets of about ``rows_per_salt`` rows. Join on key and salt.

    ``counts`` has two columns: the join key and its row count on the narrow side. Only hot keys
    that need multiple buckets are stored. All other keys, including null, get salt 0.
    """

    def __init__(self, counts: DataFrame, rows_per_salt: int) -> None:
        n_salts = ceil(col("n_rows") / rows_per_salt).alias("n_salts")
        salt_counts_df = counts.toDF("key", "n_rows").select("key", n_salts)
        self._hot = measure_and_broadcast_if_small(
            salt_counts_df.filter(col("n_salts") > 1)
        )

    def spread(self, narrow_df: DataFrame, key: str, by: str) -> DataFrame:
        """Add ``<key>_salt``, assigning one of the key's salts by hashing the ``by`` column."""
        salt = pmod(xxhash64(by), "n_salts")
        return (
            self._with_n_salts(narrow_df, key)
            .withColumn(f"{key}_salt", salt)
            .drop("n_salts")
        )

    def replicate(self, wide_df: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per ``<key>_salt`` value of its key."""
        salt = explode(sequence(lit(0), col("n_salts") - 1))
        return (
            self._with_n_salts(wide_df, key)
            .withColumn(f"{key}_salt", salt)
            .drop("n_salts")
        )

    def _with_n_salts(self, df: DataFrame, key: str) -> DataFrame:
        joined_df = df.join(self._hot.toDF(key, "n_salts"), key, "left")
        return joined_df.withColumn("n_salts", coalesce("n_salts", lit(1)))
