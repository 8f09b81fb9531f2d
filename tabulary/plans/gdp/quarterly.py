"""Quarterly accounts: three price bases, each by expenditure and by production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, expr, lit, min_by, regexp_count

from tabulary.functions.dates import DAY_FIRST_FORMAT
from tabulary.operators.hierarchy import roll_up_totals
from tabulary.operators.joins import lookup_label
from tabulary.operators.reshape import pivot_first
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

BASES = ("nominal", "real", "real_sa")

# Hierarchy levels of a code such as e1.1.01. Production codes (prefix p) have no first level.
LEVELS = {
    "lvl1": "if(startswith(code, 'p'), NULL, left(code, 2))",
    "lvl2": "if(length(code) > 2, left(code, 4), NULL)",
    "lvl3": "if(length(code) > 4, code, NULL)",
}

# Values have one decimal place, so a total may differ from the sum of its children by this much.
ROUNDING_TOLERANCE = 0.15


def account_levels(feed: DataFrame) -> DataFrame:
    """Return valid GDP levels, excluding growth rates, with one ``code`` column for both sides."""
    levels = feed.filter("series = 'abs'").withColumn(
        "code", coalesce("type", "sector")
    )
    return levels.dropna(subset=["date", "code", "value"])


def quarterly_accounts(
    feed: DataFrame, descriptions: DataFrame, unadjusted_codes: DataFrame
) -> DataFrame:
    """Pivot by basis to one row per office, quarter and code, and add the code's hierarchy.

    ``unadjusted_codes`` lists the codes that have no seasonally adjusted series of their own.
    """
    keys = ["office_id", "date", "code"]
    df = pivot_first(
        account_levels(feed), keys, "basis", BASES, "value", ["side", "line_no"]
    )
    df = lookup_label(
        df, "code", unadjusted_codes.withColumn("label", lit(True)), "unadjusted"
    )
    df = df.withColumns(
        {
            "date": date_format("date", DAY_FIRST_FORMAT),
            "real_sa": expr("if(unadjusted, NULL, real_sa)"),
            **{level: expr(sql_expr) for level, sql_expr in LEVELS.items()},
        }
    )
    for depth, level in enumerate(LEVELS):
        level_descriptions = descriptions.filter(
            regexp_count("code", lit(r"\.")) == depth
        )
        df = lookup_label(df, level, level_descriptions, f"{level}_desc")
    return lookup_label(df, "code", descriptions, "description").drop("unadjusted")


def gdp_quarterly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Combine the six quarterly files, add code descriptions and publish the result as CSV."""
    sources, warehouse = Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    descriptions = sources.vocabulary("gdp_code")
    unadjusted_codes = sources.vocabulary("gdp_no_sa")
    df = materialize(
        quarterly_accounts(sources.feed("gdp_feed"), descriptions, unadjusted_codes)
    )
    run_concurrently(
        spark,
        lambda: warehouse.snapshot("gdp_quarterly", df),
        lambda: warehouse.publish("gdp_quarterly", df, file_format="csv"),
    )
    return df


def complete_gdp_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up missing totals at every level of the code hierarchy.

    Published values are preserved; ``mismatch`` flags those that differ from their children's sum.
    """
    keys = ["office_id", "basis", "side", "date"]
    levels = account_levels(Sources(spark, data_dir).feed("gdp_feed"))
    deduplicated = levels.groupBy(*keys, "code").agg(
        min_by("value", "line_no").alias("value")
    )
    return roll_up_totals(deduplicated, keys).selectExpr(
        *keys,
        "code",
        "coalesce(published, children_sum) AS value",
        "children_sum",
        "if(published IS NULL, 'calculated', 'published') AS status",
        f"coalesce(abs(published - children_sum) > {ROUNDING_TOLERANCE}D, false) AS mismatch",
    )
