"""Read each office's six quarterly GDP files, one per price basis and side, as a single table."""

import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, replace

from tabulary.operators.joins import join_skewed
from tabulary.operators.reshape import nested_literal
from tabulary.operators.revisions import deduplicate_keep_last
from tabulary.runtime import materialize
from tabulary.sinks import Warehouse
from tabulary.sources import Sources
from tabulary.sources.drops import DROP_ORDER, FEED_LABELS, feed_drops, open_feeds
from tabulary.sources.folders import read_files

FEED = "gdp_feed"
MEMBER_KEY = ["office_id", "basis", "side"]


def scan_gdp_family(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read each office's six GDP file drops as one table, tagged with basis and side.

    The latest readable version of each file is used. An office with a missing file is reported
    and excluded, so that partial accounts are not mistaken for complete ones.
    """
    drops = Sources(spark, data_dir).table("dropped_files")
    offices = drops.select("office_id").distinct()
    return _read_family_files(
        feed_drops(drops, FEED), offices, warehouse or Warehouse.trial(spark)
    )


def scan_gdp_files(
    offices: DataFrame, folder: str, path_template: str, warehouse: Warehouse
) -> DataFrame:
    """Read GDP files under ``folder`` in the same way as ``scan_gdp_family``; ``drop_id`` is null.

    ``path_template`` is relative to ``folder``, such as ``{office_id}/gdp_{basis}_{side}.parquet``.
    """
    path = lit(path_template)
    for name in MEMBER_KEY:
        path = replace(path, lit(f"{{{name}}}"), col(name).cast("string"))
    files = read_files(
        _expected_members(offices).withColumn("path", path), folder
    ).selectExpr(
        "office_id",
        "concat(basis, '-', side) AS name",
        f"'{FEED}' AS target",
        "bigint(NULL) AS drop_id",
        "CAST(NULL AS timestamp_ntz) AS dropped_at",
        "content",
    )
    return _read_family_files(files, offices, warehouse)


def _expected_members(offices: DataFrame) -> DataFrame:
    pairs = [
        dict(zip(FEED_LABELS[FEED], pair))
        for pair in product(*FEED_LABELS[FEED].values())
    ]
    members = nested_literal(pairs, "array<struct<basis:string, side:string>>")
    return offices.select(col("office_id").cast("bigint"), inline(members))


def _read_family_files(
    files: DataFrame, offices: DataFrame, warehouse: Warehouse
) -> DataFrame:
    parsed = materialize(open_feeds(files, FEED))
    readable = parsed.filter("found IS NOT NULL").select(
        *MEMBER_KEY, *DROP_ORDER, "found"
    )
    missing = _expected_members(offices).join(readable, MEMBER_KEY, "left_anti")
    missing = warehouse.report("gdp_family_lacking_members", missing, logging.ERROR)
    latest = deduplicate_keep_last(readable, MEMBER_KEY, DROP_ORDER).join(
        missing, "office_id", "left_anti"
    )
    join_keys = [*MEMBER_KEY, "drop_id"]
    latest = latest.selectExpr(*join_keys, "array_contains(found, 'type') AS has_type")
    df = join_skewed(parsed.filter("line_no > 0"), latest, join_keys, ["line_no"])
    code_expr = "if(has_type, type, sector) AS code"
    return df.selectExpr(
        *MEMBER_KEY, "line_no", "drop_id", "date", code_expr, "series", "value"
    )
