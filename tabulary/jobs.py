"""Registry of all jobs that can be run by name, in full-refresh execution order."""

import inspect
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabulary.ingest import ingest
from tabulary.plans import (
    census,
    delivery,
    exports,
    feed_loads,
    gender,
    graduates,
    health,
    households,
    inbox,
    labour,
    mirror,
    monitoring,
    population,
    prices,
    recovery,
    transport,
)
from tabulary.plans.gdp import activity, family, per_capita, quarterly
from tabulary.plans.property import checks, preview, publish, releases
from tabulary.plans.trade import analysis, audit, commodity, points
from tabulary.sinks import Warehouse
from tabulary.streaming import beds, drops, revisions, trade

# Scheduled jobs are part of the full refresh. The other kinds only run when requested by name:
# paused jobs overwrite whole tables, so their preview must be reviewed first; manual jobs repair,
# export or stream data; and reports publish nothing.
SCHEDULED = "scheduled"
PAUSED = "paused"
MANUAL = "manual"
REPORT = "report"


@dataclass(frozen=True)
class Job:
    """A job's function, its kind, and a SQL predicate selecting the result rows it changed.

    ``delivers`` names the published table that is also saved as CSV when the job is run by name.
    """

    function: Callable[..., DataFrame]
    kind: str = SCHEDULED
    changed: str = "true"
    delivers: str | None = None

    @property
    def name(self) -> str:
        """The name used to run the job."""
        return self.function.__name__

    @property
    def summary(self) -> str:
        """The first line of the job function's docstring."""
        return inspect.getdoc(self.function).partition("\n")[0]

    def run(
        self, spark: SparkSession, data_dir: str, warehouse: Warehouse, **settings
    ) -> DataFrame:
        """Run the job with the settings its function accepts, saving the result of a report."""
        params = inspect.signature(self.function).parameters
        kwargs = {"warehouse": warehouse, **settings}
        result = self.function(
            spark, data_dir, **{k: kwargs[k] for k in kwargs if k in params}
        )
        return (
            warehouse.report(self.name, result, logging.INFO)
            if self.kind == REPORT
            else result
        )


_REPORTS = (
    mirror.mirror_inventory,
    prices.price_unapplied_revisions,
    prices.price_load_status,
    quarterly.complete_gdp_hierarchy,
    family.scan_gdp_family,
    per_capita.gdp_per_capita_editions,
    per_capita.gdp_revision_history,
    population.inferred_population,
    population.population_total_check,
    labour.labour_force_tables,
    health.public_hospital_use,
    points.trade_point_releases,
    points.trade_point_subtotals,
    commodity.commodity_releases,
    audit.export_header_drift,
    audit.trade_damage_audit,
    recovery.trade_by_version,
    audit.trade_reconcile_months,
    audit.check_unique_keys,
    audit.trade_month_outliers,
    analysis.trade_balance_cube,
    analysis.top_trading_partners,
    analysis.approx_trade_quantiles,
    analysis.country_rename_candidates,
    releases.sales_releases,
    releases.house_price_releases,
    releases.unsold_releases,
    releases.launch_releases,
    releases.check_releases,
    releases.check_layouts,
    preview.property_preview,
    preview.property_changes_by_period,
    preview.property_failures,
    preview.diff_changed_cells,
    preview.detect_relabels,
    checks.check_table_contracts,
    checks.profile_columns,
    checks.normalise_sheet_dates,
    inbox.inbox_catalog,
    inbox.audit_inbox,
    inbox.scan_workbook_cells,
    inbox.identical_workbooks,
    inbox.misfiled_workbooks,
    monitoring.check_period_gaps,
    monitoring.check_freshness,
    monitoring.approx_column_cardinality,
    exports.sheet_safe_export,
    delivery.check_delivered_csv,
)

JOBS = (
    Job(mirror.mirror_sync, changed="action = 'publish'"),
    Job(prices.cpi_state_refresh, changed="appended", delivers=prices.CPI_STATE.tab),
    Job(
        prices.cpi_national_refresh,
        changed="appended",
        delivers=prices.CPI_NATIONAL.tab,
    ),
    Job(prices.cpi_core_refresh, changed="appended", delivers=prices.CPI_CORE.tab),
    Job(prices.ppi_refresh, changed="appended", delivers=prices.PPI.tab),
    Job(quarterly.gdp_quarterly),
    Job(per_capita.gdp_per_capita, changed="upserted"),
    Job(activity.gdp_by_activity),
    Job(activity.gdp_by_subsector),
    Job(population.population_by_state),
    Job(population.population_labelled),
    Job(population.population_national),
    Job(population.district_ethnicity),
    Job(population.district_sex),
    Job(population.fertility_rates),
    Job(census.census_subdistrict),
    Job(health.bed_admissions),
    Job(health.health_facilities),
    Job(health.bed_history),
    Job(graduates.graduates_by_sector),
    Job(graduates.graduates_by_status),
    Job(households.household_income),
    Job(households.absolute_poverty),
    Job(gender.literacy_rates),
    Job(gender.decision_makers),
    Job(transport.transport_quarterly),
    Job(points.trade_by_point, changed="appended"),
    Job(commodity.trade_by_commodity, changed="appended", delivers=commodity.TABLE),
    Job(publish.property_publish, PAUSED, changed="outcome = 'written'"),
    Job(publish.property_sales, PAUSED),
    Job(publish.house_prices, PAUSED),
    Job(publish.property_unsold, PAUSED),
    Job(publish.property_launches, PAUSED),
    Job(commodity.trade_repair_months, MANUAL, changed="rebuilt"),
    Job(commodity.revise_trade_figures, MANUAL),
    Job(commodity.harmonise_trade_history, MANUAL),
    Job(exports.csv_lossless_rewrite, MANUAL),
    Job(exports.export_price_copies, MANUAL),
    Job(delivery.deliver_published_csv, MANUAL, changed="action != 'current'"),
    Job(ingest, MANUAL, changed="status = 'loaded'"),
    Job(feed_loads.append_any_table, MANUAL, changed="drop_id IS NOT NULL"),
    Job(feed_loads.upsert_any_table, MANUAL, changed="drop_id IS NOT NULL"),
    Job(recovery.table_version_history, MANUAL, changed="drop_id IS NOT NULL"),
    Job(drops.stream_publish_drops, MANUAL, changed="loaded_rows > 0"),
    Job(trade.stream_append_commodity, MANUAL),
    Job(trade.stream_append_points, MANUAL),
    Job(revisions.stream_upsert_gdp, MANUAL, changed="edition IS NOT NULL"),
    Job(revisions.stream_sales_releases, MANUAL),
    Job(beds.stream_bed_history, MANUAL),
    *(Job(function, REPORT, changed="false") for function in _REPORTS),
)
