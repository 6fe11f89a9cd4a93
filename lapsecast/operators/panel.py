"""The panel of business-years and its label, "not renewed within two years".

The panel is several times larger than the sites table, so it is built last and never shuffled:
time-varying features are joined to the sites as small maps from year to value.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline_outer,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from lapsecast.functions import ColumnOrName
from lapsecast.operators.joins import (
    require_unique,
    salted_lookup_join,
    with_group_stats,
)
from lapsecast.operators.records import (
    SITE,
    recency_struct,
    filter_dated,
    deduplicate_records,
    is_granted_renewal,
)
from lapsecast.sources.schemas import LABEL

PANEL_KEY = (*SITE, "panel_year")

# A license is valid for up to two years, so nonrenewal can only be inferred after that long without a new record.
HORIZON_YEARS = 2
WINDOW_KINDS = ("expanding", "sliding")


def _closing_year() -> Column:
    return col("last_year") + 1


def _with_censoring_year(sites: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``_threshold``, the first year whose outcome is right-censored (not yet observable)."""
    return with_group_stats(
        sites, by, _threshold=F.max("last_year") - (HORIZON_YEARS - 1)
    )


def filter_active_sites(sites: DataFrame, until: Column | None = None) -> DataFrame:
    """Add each site's ``final_year``: the year after its last license was issued, or ``until`` if that is earlier.

    Sites that start after that year, or have no expiration date, are dropped.
    """
    final_year = _closing_year() if until is None else least(_closing_year(), until)
    sites = sites.withColumn("final_year", final_year)
    return sites.where(
        col("last_expiry").isNotNull() & (col("first_year") <= col("final_year"))
    )


def filter_known_outcomes(sites: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`filter_active_sites` up to the last year with an observable outcome.

    A site with a license from the last two observed years may still renew. Its closing year is
    censored, so it never gets label 1.
    """
    return filter_active_sites(
        _with_censoring_year(sites, by), until=col("_threshold") - 1
    ).drop("_threshold")


def expand_years(
    sites: DataFrame, start_year: ColumnOrName = "first_year"
) -> DataFrame:
    """Explode each site to one row per ``panel_year`` up to ``final_year``, labelled 1 the year after its last issue."""
    panel = sites.withColumn("panel_year", explode(sequence(start_year, "final_year")))
    return panel.withColumn(LABEL, (col("panel_year") == _closing_year()).cast("int"))


def build_labelled_panel(sites: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand site summaries to all business-years whose outcome is known."""
    return expand_years(filter_known_outcomes(sites, by))


def nonrenewals(sites: DataFrame) -> DataFrame:
    """Return the rows of :func:`expand_years` that have label 1, without building the full panel."""
    return sites.where(col("final_year") == _closing_year()).withColumn(
        "panel_year", col("final_year")
    )


def by_year(
    yearly_values: DataFrame, keys: Sequence[str], map_column: str, value: ColumnOrName
) -> DataFrame:
    """Aggregate rows that are unique on ``keys`` and ``panel_year`` into ``map_column``, a map from year to ``value``.

    A duplicate key and year fails the job. Map size is bounded by the number of calendar years.
    """
    entries = collect_list(struct("panel_year", value))
    validated = require_unique(yearly_values, [*keys, "panel_year"], map_column)
    return validated.groupBy(*keys).agg(map_from_entries(entries).alias(map_column))


def value_for_panel_year(map_column: str) -> Column:
    """Look up the row's ``panel_year`` in a map built by :func:`by_year`, returning null if the year is missing."""
    return try_element_at(map_column, "panel_year")


def with_site_counts(sites: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the map of yearly site counts read by :func:`num_sites`. Most accounts have one site and need no entry."""
    keys = ["account_number", *by]
    counts = expand_years(sites).groupBy(*keys, "panel_year").count()
    return salted_lookup_join(
        sites,
        by_year(counts.where(col("count") > 1), keys, "num_sites", "count"),
        keys,
        SITE,
    )


def num_sites() -> Column:
    """Return the account's site count for the row's year."""
    return coalesce(value_for_panel_year("num_sites"), lit(1)).alias("num_sites")


def labelled_panel(sites: DataFrame, last_year: int | None = None) -> DataFrame:
    """Return the key, ``num_sites`` and label of all business-years whose outcome is known.

    If ``sites`` covers only a subset of accounts, pass the full dataset's latest issue year as ``last_year``.
    """
    observed_sites = (
        filter_known_outcomes(sites)
        if last_year is None
        else filter_active_sites(sites, lit(last_year - HORIZON_YEARS))
    )
    return expand_years(with_site_counts(observed_sites)).select(
        *PANEL_KEY, num_sites(), LABEL
    )


def build_censored_panel(sites: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand sites to all active years, with a null label if the license expires after the observation period."""
    expiry_year = F.year("last_expiry")
    censoring_year = col("_threshold")
    no_recent_license = (col("last_year") < censoring_year).cast("int")
    label = when(expiry_year < censoring_year, col(LABEL)).when(
        expiry_year < censoring_year + HORIZON_YEARS, no_recent_license
    )
    return (
        expand_years(filter_active_sites(_with_censoring_year(sites, by)))
        .withColumn(LABEL, label)
        .drop("_threshold")
    )


def compute_failure_rates(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute yearly renewal and nonrenewal counts and the nonrenewal rate, the baseline for model evaluation."""
    counts = panel.groupBy(*by, "panel_year").agg(
        count_if(col(LABEL) == 0).alias("renewed"),
        count_if(col(LABEL) == 1).alias("not_renewed"),
    )
    return counts.withColumn(
        "share_not_renewed",
        try_divide("not_renewed", col("renewed") + col("not_renewed")),
    )


def build_backtest_cohorts(
    records: DataFrame,
    cutoff_years: Iterable[int],
    window_kinds: Sequence[str] = WINDOW_KINDS,
    with_history: bool = False,
) -> DataFrame:
    """Return the sites whose licenses expire within the horizon after each cutoff, and whether they ``renewed``.

    An ``expanding`` window uses all earlier records, while a ``sliding`` window looks back one horizon.
    All cohorts come from one aggregation per site, so no record is replicated. ``with_history`` adds the
    number of ``granted_renewals`` in the window, and the ``license_code`` of its latest record.
    """
    year = col("issue_year")

    def build_cohort_struct(cutoff: int, kind: str) -> Column:
        in_window = (
            year < cutoff
            if kind == "expanding"
            else year.between(cutoff - HORIZON_YEARS, cutoff - 1)
        )
        history_aggs = (
            count_if(in_window & col("renewal")).alias("granted_renewals"),
            F.max(when(in_window, recency_struct("license_code")))[
                "license_code"
            ].alias("license_code"),
        )
        return struct(
            lit(cutoff).alias("cutoff_year"),
            lit(kind).alias("window_kind"),
            count_if(in_window).alias("history_records"),
            F.max(when(in_window, col("term_end"))).alias("last_expiry"),
            bool_or(
                col("renewal") & year.between(cutoff, cutoff + HORIZON_YEARS - 1)
            ).alias("renewed"),
            *(history_aggs if with_history else ()),
        )

    cohorts = [
        build_cohort_struct(cutoff, kind)
        for cutoff in cutoff_years
        for kind in window_kinds
    ]
    history_columns = ("issued", "license_code") if with_history else ()
    output_columns = ["history_records", "last_expiry", "renewed"] + [
        "granted_renewals",
        "license_code",
    ] * with_history
    return (
        deduplicate_records(
            filter_dated(records),
            *SITE,
            year,
            "term_end",
            is_granted_renewal().alias("renewal"),
            *history_columns,
        )
        .groupBy(*SITE)
        .agg(array(*cohorts).alias("cohorts"))
        .select(*SITE, inline_outer("cohorts"))
        .where(
            (F.year("last_expiry") - col("cutoff_year")).between(0, HORIZON_YEARS - 1)
        )
        .select("cutoff_year", "window_kind", *SITE, *output_columns)
    )
