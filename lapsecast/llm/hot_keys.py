"""Salted join for skewed data with up to thousands of hot keys, such as the chunks of a widely duplicated passage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lapsecast.operators.joins import lookup_join
from lapsecast.session import get_shuffle_partitions
from lapsecast.sources.workspace import materialize

ROWS_PER_SALT = 1_000
# Hot keys are broadcast, so keep only the most frequent ones. Adaptive query execution handles the remaining skew.
MAX_HOT_KEYS = 100_000


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join ``df`` with an aggregate of itself on an integer key, salting the hot keys.

    The ``count`` column of ``agg_df`` holds the number of source rows in each group. Rows with a hot key are
    salted by a hash of ``spread_by``, with the number of salts proportional to the key's count. The matching
    aggregate rows are replicated for each salt.
    """
    agg_df = materialize(agg_df)
    max_salts = lit(4 * get_shuffle_partitions(df.sparkSession))
    frequent_keys = (
        agg_df.where(col("count") > ROWS_PER_SALT)
        .groupBy(key)
        .agg(F.sum("count").alias("count"))
    )
    hot_keys = frequent_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS)
    salt_counts = materialize(
        hot_keys.select(
            key, least(ceil(col("count") / ROWS_PER_SALT), max_salts).alias("salts")
        )
    )

    num_salts = coalesce("salts", lit(1))
    salted_df = df.join(broadcast(salt_counts), key, "left").withColumn(
        "salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated_df = agg_df.join(broadcast(salt_counts), key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(
        salted_df.drop("salts"),
        replicated_df.drop("salts", "count"),
        [key, "salt"],
        "inner",
    ).drop("salt")
