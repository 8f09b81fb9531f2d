"""DuckDB SQL reference queries for the hospital jobs."""

from tabulary.plans.duckdb_sql import field, integer, tab

YEARLY_ADMISSIONS = """
SELECT office_id, state, year(date)::int AS year,
    coalesce(sum(admitted), 0)::bigint AS total_admitted
FROM bed_feed
WHERE state IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
"""

PUBLIC_HOSPITAL_USE = f"""
SELECT office_id, {integer(field("Year"))} AS year,
    nullif(nullif({field("State")}, '-'), 'N/A') AS state,
    {integer(field("Admissions"), "bigint")} AS admissions,
    {integer(field("Outpatients"), "bigint")} AS outpatients
FROM {tab("hospital_use")}
WHERE {field("Sector")} = 'Public' AND {field("Sub-sector")} = 'Hospital'
"""
