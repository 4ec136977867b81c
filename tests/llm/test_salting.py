"""Tests that salted joins match unsalted joins and limit the rows per salted key."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fareloom.llm.salting import KeySalter
from tests.comparing import assert_same_rows


def test_splits_hot_key_without_dropping_or_duplicating_rows(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") > 1, col("id") % 500 + 1)
    skewed_df = spark.range(3000).withColumn("key", key)
    lookup_df = spark.range(600).select(
        col("id").alias("key"), F.hex("id").alias("payload")
    )
    salter = KeySalter(skewed_df.groupBy("key").count(), rows_per_salt=100)
    salted_df = salter.spread(skewed_df, "key", by="id")
    replicated_df = salter.replicate(lookup_df, "key")

    joined_df = salted_df.join(replicated_df, ["key", "key_salt"])
    assert_same_rows(joined_df.drop("key_salt"), skewed_df.join(lookup_df, "key"))
    assert (
        salted_df.groupBy("key", "key_salt").count().agg(F.max("count")).first()[0]
        < 150
    )
    assert replicated_df.count() == 600 + 9


def test_defaults_to_one_salt_per_key_when_counts_are_empty(spark):
    salter = KeySalter(spark.range(0).groupBy("id").count(), rows_per_salt=100)
    assert_same_rows(salter.replicate(spark.range(2), "id"), [(0, 0), (1, 0)])
    assert_same_rows(salter.spread(spark.range(2), "id", by="id"), [(0, 0), (1, 0)])
