"""Example run that applies plugins to the license extract alone. Use it as a template for custom runs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, tanh, upper

from lapsecast.config import RunConfig
from lapsecast.functions.text import squeeze_spaces
from lapsecast.models.classifier import Classifier
from lapsecast.models.grid import expand_grid
from lapsecast.operators.neighborhood import AreaCountFeature
from lapsecast.operators.panel import PANEL_KEY
from lapsecast.operators.records import SITE
from lapsecast.operators.splits import build_as_of_splits
from lapsecast.operators.transforms import fill_with_mean
from lapsecast.plans.panel import FIRST_FULL_YEAR
from lapsecast.plans.runs import Plugins, execute_run
from lapsecast.sources.tables import load_table


def unify_place_names(records: DataFrame) -> DataFrame:
    """Cleaning step: normalize case and whitespace in city and state so that variants map to one dummy variable."""
    return records.withColumns(
        {column: upper(squeeze_spaces(column)) for column in ("city", "state_code")}
    )


def site_age(panel: DataFrame, records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Feature generator: compute the years since each site's first license from the panel."""
    return panel.select(
        *by, *PANEL_KEY, (col("panel_year") - col("first_year")).alias("site_age")
    )


def last_years_terms(
    panel: DataFrame, records: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Feature generator: compute each site's longest license term from the previous year's records."""
    site_years = records.groupBy(
        *by, *SITE, (col("issue_year") + 1).alias("panel_year")
    )
    return site_years.agg(
        F.max(datediff("term_end", "term_start")).alias("longest_term_days")
    )


def margin_between_0_and_1(classifier: Classifier, rows: DataFrame) -> DataFrame:
    """Scoring rule: map a signed margin to [0, 1] with tanh to match the scale of the other models' scores."""
    return classifier.score(rows).withColumn("score", (1 + tanh("score")) / 2)


def custom_feature_generators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest two models on license records alone, with custom cleaning, features, imputation and scoring."""
    config = RunConfig(
        name="licenses-only",
        models=expand_grid({"tree": {"max_depth": [3]}, "svm": {"C": [0.1]}}),
        output_dir=output_dir,
        area_counts=[
            AreaCountFeature("zip_code", "zip_nonrenewals_last_year", lag_years=1)
        ],
        split_column="issued",
        splits=build_as_of_splits(FIRST_FULL_YEAR, train_years=[2013, 2015]),
    )
    plugins = Plugins(
        cleaning=[unify_place_names],
        generators=[site_age, last_years_terms],
        transformations=[partial(fill_with_mean, columns=["longest_term_days"])],
        scoring={"svm": margin_between_0_and_1},
    )
    return execute_run(
        spark, config, load_table(spark, data_dir, "licenses"), plugins
    ).table("scores")
