"""Feature generators: functions that compute additional columns for the business-year panel.

A generator is called as ``generator(panel, records, by)``. ``panel`` contains the panel keys, the label and
the site's location, and ``records`` contains its source license records. Both hold multiple train
and test sets, identified by the ``by`` columns, so every grouping and join must include those columns.

A generator returns a DataFrame with the ``by`` columns, some or all of the panel keys, and its feature
columns. The job fails if the result has duplicate keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_distinct, lit, when

from lapsecast.functions.dates import days_between_or_zero
from lapsecast.operators.joins import attach, lookup_join, require_unique
from lapsecast.operators.neighborhood import (
    count_earlier_nonrenewals_in_radius,
    count_outcomes_in_radius,
)
from lapsecast.operators.panel import PANEL_KEY
from lapsecast.operators.records import SITE, is_granted_renewal

FeatureGenerator = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def join_generated_features(
    df: DataFrame, features_df: DataFrame, by: Sequence[str], generator_name: str
) -> DataFrame:
    """Validate the join keys and column names of a generator's output, then join it to the panel rows."""
    join_keys = [
        column for column in (*PANEL_KEY, *by) if column in features_df.columns
    ]
    if not join_keys or not set(by) <= set(join_keys):
        raise ValueError(
            f"{generator_name} must return {[*by]} and some of {[*PANEL_KEY]}"
        )
    if conflicting_cols := [
        column
        for column in features_df.columns
        if column in df.columns and column not in join_keys
    ]:
        raise ValueError(
            f"{generator_name} returns columns that the panel has already: {conflicting_cols}"
        )
    if set(PANEL_KEY) <= set(join_keys):
        # Business-year keys aren't skewed, so reuse the uniqueness check's partitioning and shuffle the panel only once.
        feature_cols = [
            column for column in features_df.columns if column not in join_keys
        ]
        return df.join(
            require_unique(features_df, join_keys, generator_name), join_keys, "left"
        ).select(*df.columns, *feature_cols)
    return attach(df, features_df, join_keys, generator_name)


def radius_outcomes(
    panel: DataFrame, records: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count failed and surviving businesses within one kilometre in the same year."""
    return count_outcomes_in_radius(panel, by=by)


def earlier_nonrenewals(
    panel: DataFrame, records: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count nonrenewals within one mile over the previous two years."""
    return count_earlier_nonrenewals_in_radius(panel, by=by)


def site_history(
    panel: DataFrame, records: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each site's renewal count, move and expansion flags, and longest issue delay over all prior years.

    Records are pre-aggregated by site and year, so each window partition has only one row per year.
    """
    application_type = col("application_type")
    yearly_stats = records.groupBy(
        *SITE, (col("issue_year") + 1).alias("panel_year"), *by
    ).agg(
        count_distinct(when(is_granted_renewal(), col("license_id"))).alias(
            "prior_renewals"
        ),
        bool_or(application_type == "C_LOC").alias("has_moved"),
        bool_or(application_type == "C_EXPA").alias("has_expanded"),
        F.max(days_between_or_zero("approved", "issued")).alias("max_days_to_issue"),
    )
    cumulative_window = Window.partitionBy(*SITE, *by).orderBy("panel_year")
    return lookup_join(
        panel.select(*by, *PANEL_KEY), yearly_stats, [*PANEL_KEY, *by]
    ).withColumns(
        {
            "prior_renewals": coalesce(
                F.sum("prior_renewals").over(cumulative_window), lit(0)
            ),
            "has_moved": coalesce(
                F.max("has_moved").over(cumulative_window), lit(False)
            ),
            "has_expanded": coalesce(
                F.max("has_expanded").over(cumulative_window), lit(False)
            ),
            "max_days_to_issue": F.max("max_days_to_issue").over(cumulative_window),
        }
    )


# Registry of generators that can be referenced by name in the configuration.
GENERATORS: dict[str, FeatureGenerator] = {
    "radius_outcomes": radius_outcomes,
    "earlier_nonrenewals": earlier_nonrenewals,
    "site_history": site_history,
}
