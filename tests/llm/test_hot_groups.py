"""Data skew tests: a large group of duplicates must never be concentrated in a single task."""

from pyspark.sql import functions as F

from riskframe.llm.packing import assign_buckets
from riskframe.llm.tables import skew_join
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import create_documents_df


def test_skew_join_keeps_hot_key_spread_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", "12")
    skewed_df = spark.range(9000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 2) AS key"
    )
    key_stats_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("copies"), F.min("id").alias("first")
    )
    joined_df = skew_join(skewed_df, key_stats_df, ["key"])
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(skewed_df.join(key_stats_df, "key").drop("copies")),
    )
    assert (
        max(
            count
            for _, count in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 900
    )


def test_duplicates_are_spread_across_buckets_regardless_of_partitioning(
    spark, as_if_large
):
    rows = (
        [(i, f"text {i:04}") for i in range(1000)]
        + [(None, "unnamed")] * 1001
        + [(5, "twice")] * 2
    )
    texts_df = create_documents_df(spark, rows).toDF("id", "text")
    bucketed_df = assign_buckets(texts_df, lot_bytes=1000).select("id", "text", "lot")
    assert_same_rows(collect_rows(bucketed_df.drop("lot")), rows)
    assert (
        max(count for _, count in collect_rows(bucketed_df.groupBy("lot").count()))
        < 200
    )
    assert_same_rows(
        collect_rows(
            assign_buckets(texts_df.repartition(5), 1000).select(bucketed_df.columns)
        ),
        collect_rows(bucketed_df),
    )
