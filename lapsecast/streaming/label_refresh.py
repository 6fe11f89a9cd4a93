"""Incrementally refresh the labelled panel from batches of license records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from lapsecast.operators.panel import HORIZON_YEARS, PANEL_KEY, labelled_panel
from lapsecast.operators.records import SITE, filter_dated
from lapsecast.operators.sites import merge_summaries, summarize_sites
from lapsecast.sources.keyed_table import KeyedTable
from lapsecast.sources.schemas import LABEL
from lapsecast.sources.workspace import materialize, temporary_tables

_VALUE_COLUMNS = ("num_sites", LABEL)


class IncrementalPanel:
    """A stored panel that, after every batch, matches a full rebuild from all records loaded so far.

    One summary row per site is stored instead of the raw records. A batch can add years for sites it does
    not contain and revert the positive label of a site that reappears; only new or changed rows are written.
    ``added_in`` and ``changed_in`` hold the IDs of the batches that inserted and last updated a row.

    A batch recomputes only the accounts it contains and, if it advances the latest year, accounts with a
    site whose outcome was still unresolved. Rows of other accounts may be scanned but are not recomputed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._sites = KeyedTable(spark, f"{path}/sites", SITE)
        self._panel = KeyedTable(spark, f"{path}/panel", PANEL_KEY)

    def merge(self, records: DataFrame, batch_id: int) -> None:
        """Merge a batch into the panel. Batch IDs must increase, and replaying a completed batch is a no-op.

        An interrupted batch must be retried before the next one.
        """
        if self._sites.has_applied(batch_id):
            return
        last_completed_id = self._sites.last_batch()
        if (last_started_id := self._panel.last_batch()) not in (
            last_completed_id,
            batch_id,
        ):
            raise ValueError(
                f"load {last_started_id} was stopped halfway; give it again before load {batch_id}"
            )
        with temporary_tables(self._spark):
            sites_df = materialize(summarize_sites(filter_dated(records)))
            if last_completed_id is None:
                changes_df = labelled_panel(sites_df).withColumn(
                    "added_in", lit(batch_id)
                )
            else:
                sites_df, changes_df = self._changes(sites_df, batch_id)
            # Write the summaries last, so retrying an interrupted batch finds the same affected accounts.
            self._panel.upsert(
                changes_df.withColumn("changed_in", lit(batch_id)), batch_id
            )
            self._sites.upsert(sites_df, batch_id)

    def read(self) -> DataFrame:
        """Read the panel as of the last batch written to it."""
        return self._panel.read()

    def _changes(
        self, batch_sites_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the merged summaries of the batch's sites, and the new or changed panel rows."""
        accounts_df, last_year = self._affected_accounts(batch_sites_df)
        sites_df = materialize(
            merge_summaries(
                batch_sites_df.unionByName(self._sites.matching(accounts_df))
            )
        )
        stored_df = self._panel.matching(accounts_df).select(
            *PANEL_KEY, struct(*_VALUE_COLUMNS).alias("before"), "added_in"
        )
        panel_df = labelled_panel(sites_df, last_year).join(
            stored_df, list(PANEL_KEY), "left"
        )
        changes_df = panel_df.where(~struct(*_VALUE_COLUMNS).eqNullSafe(col("before")))
        added_in = coalesce("added_in", lit(batch_id)).alias("added_in")
        return sites_df.join(batch_sites_df, list(SITE), "semi"), changes_df.select(
            *PANEL_KEY, *_VALUE_COLUMNS, added_in
        )

    def _affected_accounts(self, batch_sites_df: DataFrame) -> tuple[DataFrame, int]:
        """Return the accounts whose rows the batch may change, and the latest issue year after applying it."""
        stored_sites_df = self._sites.unmerged()
        accounts_df = batch_sites_df.select("account_number")
        stored_max_year, batch_max_year = (
            df.agg(F.max("last_year")).first()[0] or 0
            for df in (stored_sites_df, batch_sites_df)
        )
        if batch_max_year > stored_max_year:
            unresolved_df = stored_sites_df.where(
                col("last_year") >= stored_max_year - HORIZON_YEARS
            )
            accounts_df = accounts_df.union(unresolved_df.select("account_number"))
        return accounts_df, max(stored_max_year, batch_max_year)
