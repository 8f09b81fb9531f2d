"""DuckDB SQL reference queries for the gender jobs."""

from tabulary.plans.duckdb_sql import field, integer, number, tab

LITERACY_RATES = f"""
SELECT office_id, {integer(field("Year"))} AS year,
    replace({field("Age group")}, '\N{MINUS SIGN}', '-') AS age_group, {field("Gender")} AS gender,
    {number(field("Literacy rate"))} AS literacy_rate
FROM {tab("literacy")}
"""

DECISION_MAKERS = f"""
SELECT office_id, {integer(field("Year"))} AS year,
    CASE
        WHEN title LIKE '%Dewan Negara%' THEN 'Dewan Negara'
        WHEN title LIKE '%Dewan Rakyat%' THEN 'Dewan Rakyat'
        WHEN title LIKE '%Cabinet%' OR title LIKE '%Kabinet%' THEN 'Cabinet Minister'
        WHEN title LIKE '%Timbalan%' OR title LIKE '%Deputy%' THEN 'Deputy Minister'
        ELSE title
    END AS position,
    CASE sex WHEN 'Female' THEN 'Women' WHEN 'Male' THEN 'Men' ELSE sex END AS gender,
    {integer(field("Number"), "bigint")} AS number
FROM (SELECT *, {field("Position")} AS title, {field("Gender")} AS sex FROM {tab("parliament")})
"""
