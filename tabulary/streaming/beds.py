"""Append to the hospital bed utilization series as new versions of its CSV are saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabulary.plans.health import build_bed_series
from tabulary.sinks import Warehouse
from tabulary.sources import Sources
from tabulary.streaming.arrivals import run_until_caught_up


def stream_bed_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the records of each new version, and return the stored series.

    Versions are independent. Each batch writes its own partition, which is overwritten if the
    batch is replayed.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    versions = Sources(spark, data_dir).stream("bed_versions", files_per_batch)
    table = warehouse.table("streamed_bed_series", partition="batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace_partitions(
            build_bed_series(batch_df).withColumn("batch", lit(batch_id))
        )

    run_until_caught_up(versions, process_batch, "bed_series", warehouse)
    return table.read(build_bed_series(versions).schema).drop("batch")
