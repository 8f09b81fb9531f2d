"""Aggregations of the published commodity table for dashboards and table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    desc,
    expr,
    isnotnull,
    percentile_approx,
    regexp_replace,
    year,
)

from tabulary.functions.labels import normalise_chapter_code
from tabulary.functions.numbers import total
from tabulary.functions.text import is_filled
from tabulary.operators.joins import lookup_label, recode, with_group_totals
from tabulary.operators.numbering import top_n_per_key
from tabulary.operators.similarity import find_similar_sets
from tabulary.plans.trade import commodity
from tabulary.runtime import materialize
from tabulary.sinks import Warehouse
from tabulary.sinks.history import get_current_sources
from tabulary.sources import Sources

TOP_PARTNERS = 5
MIN_RENAME_SIMILARITY = 0.5

# A quartile's rank error is at most its group's row count divided by this value.
QUANTILE_ACCURACY = 1000


def _trade_with_year(sources: Sources) -> DataFrame:
    """Return the published rows with ``year``, nulling the value where the month is unparseable.

    A filter on the parsed month would be pushed below the projection and parse it a second time.
    """
    rows = commodity.cast_trade_lines(sources.table(commodity.TABLE))
    dated_value = expr("if(month IS NULL, NULL, trade_values)")
    return rows.withColumns({"year": year("month"), "trade_values": dated_value})


def trade_balance_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute yearly exports, imports and balance by chapter and country, with all subtotals.

    Rows are pre-aggregated by their raw labels, so only the aggregates are normalised and
    expanded into the four grouping sets.
    """
    sources = get_current_sources(spark, data_dir, warehouse)
    year_keys = ["office_id", "year"]
    pre_aggregated = (
        _trade_with_year(sources)
        .filter("type_of_trade IN ('exports', 'imports')")
        .groupBy(*year_keys, "hs", "country")
        .agg(
            total(expr(commodity.EXPORTS)).alias("exports"),
            total(expr(commodity.IMPORTS)).alias("imports"),
            count("month").alias("dated_rows"),
        )
        .filter("dated_rows > 0")
        .withColumn("hs", normalise_chapter_code("hs"))
    )
    grouping_sets = [
        [*year_keys, "hs", "country"],
        [*year_keys, "hs"],
        [*year_keys, "country"],
        year_keys,
    ]
    grain_expr = (
        "nvl2(hs, nvl2(country, 'hs_country', 'hs'), nvl2(country, 'country', 'total'))"
    )
    return (
        recode(pre_aggregated, "country", sources.vocabulary("country"))
        .groupingSets(grouping_sets, *year_keys, "hs", "country")
        .agg(F.sum("exports").alias("exports"), F.sum("imports").alias("imports"))
        .selectExpr(
            *year_keys,
            f"{grain_expr} AS grain",
            "hs",
            "country",
            "exports",
            "imports",
            "exports - imports AS balance",
        )
    )


def top_trading_partners(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each office's top five partners per year and direction, with their share of trade."""
    sources = get_current_sources(spark, data_dir, warehouse)
    group_keys = ["office_id", "year", "type_of_trade"]
    rows = _trade_with_year(sources).filter(is_filled("country"))
    country_totals = materialize(
        recode(rows, "country", sources.vocabulary("country"))
        .groupBy(*group_keys, "country")
        .agg(F.sum("trade_values").alias("total"))
        .filter("total > 0")
    )
    top_partners = top_n_per_key(
        country_totals, group_keys, [desc("total"), "country"], TOP_PARTNERS
    )
    group_totals = country_totals.groupBy(*group_keys).agg(
        F.sum("total").alias("overall")
    )
    return top_partners.join(group_totals, group_keys).selectExpr(
        *group_keys, "place", "country", "total", "total / overall AS share"
    )


def approx_trade_quantiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise the distribution of positive trade values per year and direction.

    Quartiles use mergeable sketches to avoid sorting each group; the other statistics are exact.
    """
    group_keys = ["office_id", "year", "type_of_trade"]
    statistics = (
        "minimum",
        "q[0] AS p25",
        "mean",
        "q[1] AS median",
        "q[2] AS p75",
        "maximum",
    )
    return (
        _trade_with_year(get_current_sources(spark, data_dir, warehouse))
        .withColumn("trade_values", expr("if(trade_values > 0, trade_values, NULL)"))
        .groupBy(*group_keys)
        .agg(
            count("trade_values").alias("n"),
            F.min("trade_values").alias("minimum"),
            avg("trade_values").alias("mean"),
            F.max("trade_values").alias("maximum"),
            percentile_approx(
                "trade_values", [0.25, 0.5, 0.75], QUANTILE_ACCURACY
            ).alias("q"),
        )
        .filter("n > 0")
        .selectExpr(*group_keys, "n", *statistics)
    )


def country_rename_candidates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Suggest aliases where a partner's trade ends a month before one with similar chapters starts.

    ``known`` flags the pairs already mapped in the country vocabulary.
    """
    sources = get_current_sources(spark, data_dir, warehouse)
    partner_keys = ["office_id", "country"]
    date_range_aggs = (F.min("first").alias("started"), F.max("last").alias("stopped"))
    padded_chapter = regexp_replace("hs", r"^[0-9]\z", "0$0").alias("element")
    chapters = materialize(
        commodity.cast_trade_lines(sources.table(commodity.TABLE))
        .groupBy(*partner_keys, padded_chapter)
        .agg(F.min("month").alias("first"), F.max("month").alias("last"))
        .filter(is_filled("country") & isnotnull("first"))
    )
    chapter_sets = with_group_totals(
        chapters, partner_keys, ["element"], *date_range_aggs
    )
    member_columns = ("office_id", "country AS name", "element")
    pairs = find_similar_sets(
        chapter_sets.selectExpr(
            *member_columns, "add_months(stopped, 1) AS switch_month"
        ),
        chapter_sets.selectExpr(*member_columns, "started AS switch_month"),
        ["office_id", "switch_month"],
        MIN_RENAME_SIMILARITY,
    )
    for side in ("left", "right"):
        pairs = lookup_label(
            pairs, f"{side}_name", sources.vocabulary("country"), f"{side}_alias"
        )
    return pairs.selectExpr(
        "office_id",
        "left_name AS old_country",
        "right_name AS new_country",
        "switch_month",
        "shared AS shared_chapters",
        "similarity",
        "left_alias <=> right_name OR right_alias <=> left_name AS known",
    )
