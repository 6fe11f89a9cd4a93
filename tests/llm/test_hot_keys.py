from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lapsecast.llm.hot_keys import skew_aware_join
from tests.support import spark_settings


def test_spreads_hot_key_across_partitions_without_dropping_rows(spark):
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    lookup_df = skewed_df.groupBy("key").agg(
        count("*").alias("count"), F.min("id").alias("first")
    )
    with spark_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        joined_df = skew_aware_join(skewed_df, lookup_df, "key", "id").where(
            "first = if(key = -1, 1, id)"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000
