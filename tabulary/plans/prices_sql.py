"""DuckDB SQL equivalents of the price jobs."""

from tabulary.plans.duckdb_sql import field, number, tab, text_month


def _build_after_append_query(
    dataset: str, predicate: str, default_format: str, columns: str
) -> str:
    return rf"""
    WITH held AS (
        SELECT office_id, line_no, {field("state")} AS state, {field("date")} AS date,
            {field("division")} AS division, {field("series")} AS series,
            {number(field("index"))} AS index, {number(field("index_sa"))} AS index_sa
        FROM {tab(f"live_{dataset}")}
    ), months AS (
        SELECT office_id, {text_month("date")} AS month FROM held
    ), styles AS (
        SELECT office_id,
            regexp_matches(date, '^\d{{4}}-\d\d-\d\d') IS TRUE AS is_iso
        FROM held
        QUALIFY line_no = min(line_no) OVER (PARTITION BY office_id)
    ), incoming AS (
        SELECT *, date_trunc('month', date)::date AS month
        FROM price_feed
        WHERE dataset = '{dataset}' AND date IS NOT NULL AND {predicate}
    )
    SELECT office_id, {columns}, appended FROM (
        SELECT *, false AS appended FROM held
        UNION ALL BY NAME
        SELECT office_id, state, division, nullif(index, 'nan'::double) AS index, true AS appended,
            CASE is_iso WHEN true THEN date::varchar WHEN false THEN strftime(date, '%d/%m/%Y')
                ELSE strftime(date, '{default_format}') END AS date
        FROM incoming ANTI JOIN months USING (office_id, month) LEFT JOIN styles USING (office_id)
    )"""


_LEVELS_FILTER = "coalesce(series, 'abs') = 'abs'"

CPI_STATE_AFTER_APPEND = _build_after_append_query(
    "cpi_state", "true", "%Y-%m-%d", "state, date, division, index"
)
CPI_NATIONAL_AFTER_APPEND = _build_after_append_query(
    "cpi_national",
    f"year(date) >= 2010 AND {_LEVELS_FILTER}",
    "%d/%m/%Y",
    "date, division, index",
)
CPI_CORE_AFTER_APPEND = _build_after_append_query(
    "cpi_core",
    f"year(date) >= 2018 AND {_LEVELS_FILTER}",
    "%d/%m/%Y",
    "date, division, index",
)
PPI_AFTER_APPEND = _build_after_append_query(
    "ppi", "series = 'abs'", "%d/%m/%Y", "series, date, index, index_sa"
)

UNAPPLIED_REVISIONS = f"""
WITH feed AS (
    SELECT office_id, dataset, state, division, date_trunc('month', date)::date AS month,
        max(index) AS feed_index
    FROM price_feed
    WHERE NOT isnan(index) AND {_LEVELS_FILTER}
    GROUP BY ALL
), held AS (
    SELECT office_id, tab[6:] AS dataset, {field("state")} AS state,
        {field("division")} AS division, {text_month(field("date"))} AS month,
        first({number(field("index"))} ORDER BY line_no) AS held_index
    FROM {tab("live_cpi_state", "live_cpi_national", "live_cpi_core", "live_ppi")}
    GROUP BY ALL
)
SELECT office_id, dataset, feed.state, feed.division, month, held_index, feed_index
FROM feed JOIN held USING (office_id, dataset, month)
WHERE feed.state IS NOT DISTINCT FROM held.state
    AND feed.division IS NOT DISTINCT FROM held.division
    AND (held_index IS NULL OR abs(held_index - feed_index) > 1e-6 + 1e-9 * abs(feed_index))
"""
