"""Compare jobs with equivalent SQL queries run by DuckDB on the sample tables."""

import duckdb
import pytest

from tabulary.plans import gender, gender_sql, health, health_sql, prices, prices_sql
from tabulary.plans.gdp import accounts_sql, activity, quarterly
from tabulary.plans.trade import analysis, audit, commodity, commodity_sql
from tabulary.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows

STATEMENTS = {
    prices.cpi_state_refresh: prices_sql.CPI_STATE_AFTER_APPEND,
    prices.cpi_national_refresh: prices_sql.CPI_NATIONAL_AFTER_APPEND,
    prices.cpi_core_refresh: prices_sql.CPI_CORE_AFTER_APPEND,
    prices.ppi_refresh: prices_sql.PPI_AFTER_APPEND,
    prices.price_unapplied_revisions: prices_sql.UNAPPLIED_REVISIONS,
    quarterly.gdp_quarterly: accounts_sql.QUARTERLY_ACCOUNTS,
    activity.gdp_by_subsector: accounts_sql.OUTPUT_BY_SUBSECTOR,
    health.bed_admissions: health_sql.YEARLY_ADMISSIONS,
    health.public_hospital_use: health_sql.PUBLIC_HOSPITAL_USE,
    gender.literacy_rates: gender_sql.LITERACY_RATES,
    gender.decision_makers: gender_sql.DECISION_MAKERS,
    audit.check_unique_keys: commodity_sql.DUPLICATE_KEYS,
    audit.trade_damage_audit: commodity_sql.QUALITY_METRICS_BY_MONTH,
    audit.trade_month_outliers: commodity_sql.MONTHS_AGAINST_TREND,
    analysis.trade_balance_cube: commodity_sql.BALANCE_CUBE,
    analysis.top_trading_partners: commodity_sql.TOP_PARTNERS,
    analysis.country_rename_candidates: commodity_sql.RENAME_CANDIDATES,
    commodity.harmonise_trade_history: commodity_sql.HARMONISED_HISTORY,
}


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
    return connection


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_sql_columns_and_rows(job, spark, sample_dir, database):
    actual = job(spark, sample_dir)
    expected = database.sql(STATEMENTS[job])
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual.collect(), expected.fetchall())
