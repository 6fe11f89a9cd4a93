"""Build business-year feature tables for training, train/test splits and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, lit, struct, when

from lapsecast.functions import ColumnOrName
from lapsecast.functions.arrays import evaluate_once, conditional_array
from lapsecast.functions.geo import COORDINATE_COLUMNS
from lapsecast.operators.dummies import (
    dummy_names,
    nullify_unseen_categories,
    learn_vocabulary,
)
from lapsecast.operators.generators import FeatureGenerator, join_generated_features
from lapsecast.operators.joins import first_per_key, join_group_summary
from lapsecast.operators.neighborhood import TRACT_COUNT, AreaCountFeature
from lapsecast.operators.panel import (
    HORIZON_YEARS,
    PANEL_KEY,
    by_year,
    expand_years,
    filter_active_sites,
    value_for_panel_year,
    nonrenewals,
    num_sites,
    filter_known_outcomes,
    with_site_counts,
)
from lapsecast.operators.records import OBSERVED_UNTIL, SITE, filter_dated
from lapsecast.operators.sites import ACTIVITY_FLAGS, SPAN_COLUMN, summarize_sites
from lapsecast.operators.splits import (
    SET_KEY,
    TRAIN,
    Span,
    Split,
    get_split_sets,
    containing_span_indices,
)
from lapsecast.sources.schemas import LABEL
from lapsecast.sources.workspace import materialize

ATTRIBUTES = (
    "in_ssa",
    "num_renewals",
    "total_pop",
    "medhhinc",
    "share_ba",
    "a35to64_share",
    "metro_gdp",
    "u3_ann_avg",
)
DUMMY_COLUMNS = ("city", "state_code", "which_ssa")


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds features from cleaned license records.

    Every table has ``num_sites``, the ``area_counts``, the activity flags, the location ``dummies``, the
    ``attributes`` of the site's first record of the previous year, and the columns from the ``generators``.
    Each source is validated to have one row per key, which prevents join fan-out.
    """

    attributes: Sequence[str] = ATTRIBUTES
    area_counts: Sequence[AreaCountFeature] = (TRACT_COUNT,)
    generators: Sequence[FeatureGenerator] = ()
    observed_until: date = OBSERVED_UNTIL

    def training_table(self, records: DataFrame) -> DataFrame:
        """Build one labelled row per business-year from all observed records."""
        records = filter_dated(records, self.observed_until)
        sites = filter_known_outcomes(self._sites(records))
        rows = _expand_site_years(
            self._with_yearly_values(sites, nonrenewals(sites), records)
        )
        return self._finish(rows, [*PANEL_KEY, LABEL], expand_years(sites), records)

    def split_sets(self, records: DataFrame, splits: Sequence[Split]) -> DataFrame:
        """Build the train and test sets of all splits, each from only its own records to prevent leakage.

        A test set keeps only its last labelled year, and only the dummies seen in its training set.
        Date ranges shared by several sets are computed once.
        """
        datasets = [
            dataset._replace(span=dataset.span.until(self.observed_until))
            for dataset in get_split_sets(splits)
        ]
        spans = list(dict.fromkeys(dataset.span for dataset in datasets))
        exploded_set_keys = inline(
            conditional_array(
                (col(SPAN_COLUMN) == spans.index(dataset.span), dataset.key())
                for dataset in datasets
            )
        )
        is_train = col("set_role") == TRAIN

        sites = filter_known_outcomes(self._sites(records, spans), by=[SPAN_COLUMN])
        span_summary = materialize(
            sites.groupBy(SPAN_COLUMN, *DUMMY_COLUMNS).agg(
                F.max("final_year").alias("final_year")
            )
        )
        test_years = span_summary.groupBy(SPAN_COLUMN).agg(
            F.max("final_year").alias("test_year")
        )
        vocabulary = learn_vocabulary(
            span_summary.select("*", exploded_set_keys).where(is_train),
            DUMMY_COLUMNS,
            ["split_index"],
        )

        # Labelled years end HORIZON_YEARS before their span ends, and attributes are lagged by one year.
        lookback_records = records.where(
            col("issue_year") < max(span.end.year for span in spans) - HORIZON_YEARS
        )
        site_features = self._with_yearly_values(
            sites, nonrenewals(sites), lookback_records, by=[SPAN_COLUMN]
        )
        site_features = join_group_summary(
            site_features, test_years, [SPAN_COLUMN]
        ).select("*", exploded_set_keys)
        site_features = site_features.where(
            is_train | (col("final_year") == col("test_year"))
        )
        sites_with_set_keys = sites.select("*", exploded_set_keys)
        site_features = nullify_unseen_categories(
            site_features,
            materialize(vocabulary),
            DUMMY_COLUMNS,
            SITE,
            ["split_index"],
            like=sites_with_set_keys,
        )
        rows = _expand_site_years(
            site_features,
            start=when(is_train, col("first_year")).otherwise(col("test_year")),
        )
        span_records = records.withColumn(
            SPAN_COLUMN, explode(containing_span_indices("issued", spans))
        )
        return self._finish(
            rows,
            [*SET_KEY, *PANEL_KEY, LABEL],
            expand_years(sites),
            span_records,
            by=[SPAN_COLUMN],
        )

    def scoring_table(
        self, records: DataFrame, year: int, trained_on: Span | None = None
    ) -> DataFrame:
        """Build unlabelled rows for businesses active in ``year``, with only the dummies seen in ``trained_on``, if given.

        Area counts and generators use only the nonrenewals known as of that year, which excludes any in the year itself.
        """
        scoring_span = Span(end=date(year, 12, 31))
        spans = (
            [scoring_span, trained_on.until(self.observed_until)]
            if trained_on
            else [scoring_span]
        )
        all_sites = self._sites(records, spans)
        sites, train_sites = (
            all_sites.where(col(SPAN_COLUMN) == span_index) for span_index in (0, 1)
        )

        sites = filter_active_sites(sites, until=lit(year))
        is_outcome_known = col("panel_year") <= year - HORIZON_YEARS
        prior_year_records = records.where(col("issue_year") == year - 1)
        site_features = self._with_yearly_values(
            sites.where(col("final_year") == year),
            nonrenewals(sites).where(is_outcome_known),
            prior_year_records,
        )
        if trained_on:
            vocabulary = materialize(
                learn_vocabulary(filter_known_outcomes(train_sites), DUMMY_COLUMNS)
            )
            site_features = nullify_unseen_categories(
                site_features, vocabulary, DUMMY_COLUMNS, SITE, like=sites
            )
        rows = _expand_site_years(site_features, start="final_year")
        panel = expand_years(sites).withColumn(
            LABEL, when(is_outcome_known, col(LABEL)).otherwise(0)
        )
        return self._finish(
            rows, PANEL_KEY, panel, filter_dated(records, scoring_span.end)
        )

    def _sites(
        self, records: DataFrame, spans: Sequence[Span] | None = None
    ) -> DataFrame:
        location_cols = [
            *DUMMY_COLUMNS,
            *(feature.area for feature in self.area_counts),
        ]
        if self.generators:
            location_cols += ["zip_code", *COORDINATE_COLUMNS]
        return materialize(
            summarize_sites(
                records,
                list(dict.fromkeys(location_cols)),
                activities=True,
                spans=spans,
            )
        )

    def _with_yearly_values(
        self,
        sites: DataFrame,
        failures: DataFrame,
        records: DataFrame,
        by: Sequence[str] = (),
    ) -> DataFrame:
        sites = with_site_counts(sites, by)
        for feature in self.area_counts:
            sites = feature.attach(sites, failures, by)
        if not self.attributes:
            return sites
        lagged_records = records.withColumn("panel_year", col("issue_year") + 1)
        yearly_attributes = first_per_key(
            lagged_records, PANEL_KEY, "license_id", self.attributes
        )
        # A site has one row per set, so there is no key skew and a plain join can reuse the maps' partitioning.
        return sites.join(
            by_year(yearly_attributes, SITE, "attributes", struct(*self.attributes)),
            list(SITE),
            "left",
        )

    def _finish(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        panel: DataFrame,
        records: DataFrame,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Run the generators on each set's full ``panel``, join their output to ``rows`` and select the features.

        Each row's values are extracted from the yearly maps first, so the joins don't shuffle every year's values per row.
        """
        yearly_features = {
            "num_sites": num_sites(),
            **{feature.output: feature.value() for feature in self.area_counts},
        }
        if self.attributes:
            # A site's first year has no lagged attributes, so records from before a set's date range cannot leak in.
            has_prior_year = col("panel_year") > col("first_year")
            yearly_features["attributes"] = evaluate_once(
                when(has_prior_year, value_for_panel_year("attributes"))
            )
        rows = rows.withColumns(yearly_features)
        num_base_cols = len(rows.columns)
        for generator in self.generators:
            name = getattr(generator, "__name__", "a feature generator")
            rows = join_generated_features(
                rows, generator(panel, records, by), by, name
            )
        return rows.select(
            *keys,
            "num_sites",
            *(feature.output for feature in self.area_counts),
            *ACTIVITY_FLAGS,
            "dummies",
            *(col("attributes")[name].alias(name) for name in self.attributes),
            *rows.columns[num_base_cols:],
        )


def _expand_site_years(
    sites: DataFrame, start: ColumnOrName = "first_year"
) -> DataFrame:
    """Compute dummy names once per site, then explode to one row per site and year."""
    return expand_years(
        sites.withColumn("dummies", evaluate_once(dummy_names(DUMMY_COLUMNS))), start
    )
