"""Monitor the calibration of deployed models by comparing scores with the observed failure rate per score bin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lapsecast.functions.numbers import finite, is_finite
from lapsecast.operators.metrics import SCORING_SET_KEY
from lapsecast.sources.keyed_table import KeyedTable
from lapsecast.streaming.files import FileStreamSource, create_upsert_writer

NUM_SCORE_BINS = 10
NULL_SCORE_BIN = -1


def compute_calibration(scores_df: DataFrame) -> DataFrame:
    """Compute the mean score and observed failure rate per scoring set and equal-width score bin.

    Accepts a batch or streaming DataFrame.
    """
    clamped_bin = least(
        greatest(floor(NUM_SCORE_BINS * col("score")), lit(0)), lit(NUM_SCORE_BINS - 1)
    )
    score_bin = (
        when(is_finite("score"), clamped_bin).otherwise(NULL_SCORE_BIN).cast("int")
    )
    labelled_count = count_if(col("outcome").isin(0, 1))
    failure_count = count_if(col("outcome") == 1)
    return scores_df.groupBy(*SCORING_SET_KEY, score_bin.alias("score_band")).agg(
        count("*").alias("row_count"),
        labelled_count.alias("known"),
        failure_count.alias("failures"),
        try_divide(failure_count, labelled_count).alias("failure_rate"),
        avg(finite("score")).alias("mean_score"),
    )


def calibration_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`track_calibration`."""
    return KeyedTable(
        spark, f"{output_dir}/model_monitor", [*SCORING_SET_KEY, "score_band"]
    )


def track_calibration(
    spark: SparkSession, source: FileStreamSource, output_dir: str
) -> StreamingQuery:
    """Start a query that upserts :func:`compute_calibration` results for the score bins affected by each batch."""
    writer = create_upsert_writer(
        compute_calibration(source.read(spark, "run_scores")),
        calibration_table(spark, output_dir),
    )
    return source.start(spark, writer, f"{output_dir}/progress/model_monitor")
