"""Score a stream of feature rows with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lapsecast.models.classifier import Classifier
from lapsecast.sources import filesystem
from lapsecast.sources.schemas import LABEL, to_ddl
from lapsecast.sources.tables import create_small_table
from lapsecast.streaming.files import FileStreamSource, create_append_writer

_SCORES_SCHEMA = {
    "row_id": "bigint",
    "panel_year": "int",
    LABEL: "int",
    "score": "double",
}


def start_scoring_stream(
    spark: SparkSession,
    source: FileStreamSource,
    model_path: str,
    output_dir: str,
    after_year: int,
) -> StreamingQuery:
    """Start a query that appends one score per incoming row, skipping the training years through ``after_year``."""
    features_df = source.read(spark, "saved_features").where(
        col("panel_year") > after_year
    )
    scores_df = (
        Classifier.load(spark, model_path).score(features_df).select(*_SCORES_SCHEMA)
    )
    return source.start(
        spark,
        create_append_writer(scores_df, f"{output_dir}/scores"),
        f"{output_dir}/progress/scores",
    )


def read_streamed_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scores that :func:`start_scoring_stream` has appended so far."""
    if not filesystem.exists(spark, f"{output_dir}/scores"):
        return create_small_table(spark, [], to_ddl(_SCORES_SCHEMA))
    return spark.read.schema(to_ddl(_SCORES_SCHEMA)).parquet(f"{output_dir}/scores")
