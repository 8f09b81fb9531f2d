"""Quarterly traffic through airports and ports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tabulary.functions.dates import quarter_start
from tabulary.functions.numbers import to_int
from tabulary.functions.text import extract, trim
from tabulary.operators.reshape import project, union_by_name
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sources import Sources

DATASETS = ("passengers", "aircraft", "air_cargo", "sea_cargo")
PLAUSIBLE_YEARS = (1900, 2100)


def read_dated_traffic(sources: Sources) -> DataFrame:
    """Read all datasets, combining year and quarter into ``date`` (null if either is invalid)."""
    rows = sources.tab(
        *DATASETS,
        year="Year",
        quarter="Quarter",
        airport="Airport",
        port="Port",
        category="Category",
        value="Value",
    )
    year = col("year")
    quarter = extract(trim("quarter"), r"^[Qq]([1-4])\z")
    return project(
        rows.withColumn("year", to_int("year")),
        "office_id",
        dataset="tab",
        date=quarter_start(when(year.between(*PLAUSIBLE_YEARS), year), quarter),
        place=coalesce("airport", "port"),
        category="category",
        value="value",
    )


def transport_quarterly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish passengers, aircraft, air cargo and sea cargo as one table each, dated by quarter.

    All four writes are attempted before any failure is raised.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    traffic = materialize(read_dated_traffic(Sources(spark, data_dir)))

    def publish(dataset: str) -> DataFrame:
        return warehouse.publish(
            f"transport_{dataset}", traffic.filter(col("dataset") == dataset)
        )

    return union_by_name(
        *run_concurrently(spark, *(partial(publish, dataset) for dataset in DATASETS))
    )
