"""DuckDB SQL reference queries for the GDP accounts jobs."""

from tabulary.plans.duckdb_sql import field, integer, number, recode, tab

QUARTERLY_ACCOUNTS = """
WITH wide AS (
    SELECT office_id, date, coalesce(type, sector) AS code,
        first(value ORDER BY side, line_no) FILTER (basis = 'nominal') AS nominal,
        first(value ORDER BY side, line_no) FILTER (basis = 'real') AS real,
        first(value ORDER BY side, line_no) FILTER (basis = 'real_sa') AS real_sa
    FROM gdp_feed
    WHERE series = 'abs' AND date IS NOT NULL AND NOT isnan(value)
    GROUP BY ALL
), levels AS (
    SELECT *, if(code LIKE 'p%', NULL, code[:2]) AS lvl1,
        if(length(code) > 2, code[:4], NULL) AS lvl2, if(length(code) > 4, code, NULL) AS lvl3
    FROM wide
    WHERE code IS NOT NULL
), labels AS (
    SELECT code AS entry, label, len(string_split(code, '.')) AS depth
    FROM lookups
    WHERE vocabulary = 'gdp_code'
)
SELECT office_id, strftime(date, '%d/%m/%Y') AS date, code, nominal, real,
    if(code IN (SELECT code FROM lookups WHERE vocabulary = 'gdp_no_sa'), NULL, real_sa) AS real_sa,
    lvl1, lvl2, lvl3,
    (SELECT label FROM labels WHERE entry = lvl1 AND depth = 1) AS lvl1_desc,
    (SELECT label FROM labels WHERE entry = lvl2 AND depth = 2) AS lvl2_desc,
    (SELECT label FROM labels WHERE entry = lvl3 AND depth = 3) AS lvl3_desc,
    (SELECT label FROM labels WHERE entry = code) AS description
FROM levels
"""

OUTPUT_BY_SUBSECTOR = rf"""
SELECT * FROM (
    SELECT office_id, 2025 AS updated_as_of,
        CASE right({field("Year")}, 1) WHEN 'e' THEN 'estimate' WHEN 'p' THEN 'preliminary' END
            AS status,
        {integer(field("Base Year"))} AS base_year,
        {integer(f"left({field('Year')}, 4)")} AS year,
        regexp_replace({field("State")}, '^W\.P\.?', 'W.P.') AS state,
        {recode("activity", field("Kind of Economic Activity"))} AS activity,
        {recode("subsector", field("Sub Kind of Economic Activity"))} AS subsector,
        {number(field("Value RM Million"))} AS gdp
    FROM {tab("gdp_state_activity")}
)
WHERE (
    year >= 2015 AND activity = subsector
    AND activity NOT IN ('Agriculture', 'Mining and Quarrying', 'Import Duties')
) IS NOT TRUE
"""
