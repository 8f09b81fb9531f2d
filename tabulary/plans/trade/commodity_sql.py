"""DuckDB SQL for the audits and summaries of the published commodity table."""

from tabulary.plans.duckdb_sql import number, recode, text_month, trim

_TRADE = f"""trade AS (
    SELECT office_id, line_no, state, type_of_trade, hs, country,
        {text_month("month")} AS month, {number("trade_values")} AS value,
        {recode("country", "country")} AS partner,
        CASE length(digits) WHEN 0 THEN hs WHEN 1 THEN '0' || digits ELSE digits END AS chapter
    FROM (SELECT *, regexp_replace(hs, '[^0-9]', '', 'g') AS digits FROM live_trade)
)"""
_IMPORTS = "coalesce(sum(value) FILTER (type_of_trade = 'imports'), 0)"
_EXPORTS = "coalesce(sum(value) FILTER (type_of_trade = 'exports'), 0)"

DUPLICATE_KEYS = """
SELECT *, count(*) OVER same_key AS copies, min(line_no) OVER same_key AS first_line,
    count(DISTINCT trade_values) OVER same_key > 1 AS conflicting
FROM live_trade
WINDOW same_key AS (PARTITION BY office_id, state, type_of_trade, hs, country, month)
QUALIFY copies > 1
"""

QUALITY_METRICS_BY_MONTH = f"""
WITH {_TRADE}, months AS (
    SELECT office_id, state, month, count(*) AS row_count,
        count(*) FILTER (regexp_full_match(hs, '[0-9]')) AS short_codes,
        count(*) - count(value) AS bad_values,
        {_IMPORTS} AS imports_total, {_EXPORTS} AS exports_total
    FROM trade
    GROUP BY ALL
)
SELECT *, (imports_total = 0) != (exports_total = 0) AS wiped,
    month IS NOT NULL
        AND row_count < median(row_count) OVER (PARTITION BY office_id, state, month IS NULL) / 2
        AS thin
FROM months
"""

BALANCE_CUBE = f"""
WITH {_TRADE}
SELECT office_id, year,
    ['hs_country', 'hs', 'country', 'total'][grouping(chapter, partner) + 1] AS grain,
    chapter AS hs, partner AS country, {_EXPORTS} AS exports, {_IMPORTS} AS imports,
    {_EXPORTS} - {_IMPORTS} AS balance
FROM (SELECT *, year(month)::int AS year FROM trade)
WHERE month IS NOT NULL AND type_of_trade IN ('imports', 'exports')
GROUP BY office_id, year, CUBE (chapter, partner)
"""

TOP_PARTNERS = f"""
WITH {_TRADE}, totals AS (
    SELECT office_id, year(month)::int AS year, type_of_trade, partner, sum(value) AS total
    FROM trade
    WHERE month IS NOT NULL AND {trim("country")} != ''
    GROUP BY ALL
    HAVING total > 0
)
SELECT office_id, year, type_of_trade,
    (row_number() OVER (direction ORDER BY total DESC, partner))::int AS place,
    partner AS country, total, total / sum(total) OVER direction AS share
FROM totals
WINDOW direction AS (PARTITION BY office_id, year, type_of_trade)
QUALIFY place <= 5
"""

MONTHS_AGAINST_TREND = f"""
WITH {_TRADE}, months AS (
    SELECT office_id, state, type_of_trade, month, 12 * year(month) + month(month) AS time,
        sum(value) FILTER (value > 0) AS total
    FROM trade
    WHERE month IS NOT NULL
    GROUP BY ALL
), trends AS (
    SELECT office_id, state, type_of_trade,
        regr_intercept(ln(total), time) AS intercept, regr_slope(ln(total), time) AS slope
    FROM months
    GROUP BY ALL
    HAVING count(total) >= 3
)
SELECT *, coalesce(total NOT BETWEEN expected / 2 AND expected * 2, false) AS suspect FROM (
    SELECT office_id, state, type_of_trade, month, coalesce(total, 0) AS total,
        exp(intercept + slope * time) AS expected
    FROM months LEFT JOIN trends USING (office_id, state, type_of_trade)
)
"""

RENAME_CANDIDATES = f"""
WITH {_TRADE}, countries AS (
    SELECT office_id, country, partner, min(month) AS started, max(month) AS stopped,
        list(DISTINCT if(regexp_full_match(hs, '[0-9]'), '0' || hs, hs)) AS chapters
    FROM trade
    WHERE month IS NOT NULL AND {trim("country")} != ''
    GROUP BY ALL
)
SELECT office_id, a.country AS old_country, b.country AS new_country, b.started AS switch_month,
    len(list_intersect(a.chapters, b.chapters)) AS shared_chapters,
    shared_chapters / (len(a.chapters) + len(b.chapters) - shared_chapters) AS similarity,
    a.partner = b.country OR b.partner = a.country AS known
FROM countries a JOIN countries b USING (office_id)
WHERE b.started = a.stopped + INTERVAL 1 MONTH AND similarity >= 0.5
"""

HARMONISED_HISTORY = f"""
WITH RECURSIVE {_TRADE}, renames AS (
    SELECT code, label FROM lookups WHERE vocabulary = 'country' AND label IS NOT NULL
), walks AS (
    SELECT code AS country, [code] AS visited, label AS reached FROM renames
    UNION ALL
    SELECT country, list_append(visited, reached), label
    FROM walks JOIN renames ON code = reached
    WHERE NOT list_contains(visited, reached)
), ends AS (
    SELECT country, reached, len(visited)::int AS steps, list_contains(visited, reached) AS cyclic
    FROM walks
    QUALIFY steps = max(len(visited)) OVER (PARTITION BY country)
)
SELECT office_id, line_no, state, type_of_trade, chapter AS hs,
    if(NOT ends.cyclic, reached, trade.country) AS country, month, value AS trade_values,
    if(NOT ends.cyclic, steps, 0) AS renames, coalesce(ends.cyclic, false) AS cyclic
FROM trade LEFT JOIN ends USING (country)
"""
