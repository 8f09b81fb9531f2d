"""Helpers for identifying documents and joining results back to them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tabulary.operators.joins import estimated_bytes
from tabulary.runtime import materialize

# Tables up to this measured size are broadcast; larger ones are shuffled.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Per-row hash table overhead, excluding arrays: the key, a few numbers and pointers.
ROW_BYTES = 96

# Intermediate tables need at most one file per this many input bytes.
FILE_BYTES = 32 * 1024 * 1024

# Parquet files are not expected to split below the typical row group size, and input smaller than
# MIN_TASK_BYTES does not justify a separate task.
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_TASK_BYTES = 1024 * 1024

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    The operators do most of their work in the scan stage. If the table has so few files that half
    the cores would be idle, it is first repartitioned and materialized as up to one file per core.
    """
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    size = estimated_bytes(df)
    n_tasks = min(spark.sparkContext.defaultParallelism, size // MIN_TASK_BYTES)
    if (
        2 * max(size // ROW_GROUP_BYTES, 1) > n_tasks
        or 2 * len(df.inputFiles()) > n_tasks
    ):
        return df
    return materialize(df.repartition(n_tasks))


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("bigint").alias("doc_id")


def source_or_null(docs: DataFrame) -> Column:
    """Return ``source`` cast to string, or null if the column is missing."""
    source = col("source") if "source" in docs.columns else lit(None)
    return source.cast("string").alias("source")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the text's UTF-8 bytes, aliased as ``data``."""
    return text_or_empty().cast("binary").alias("data")


def doc_join_key() -> Column:
    """Return ``doc``, a non-null join key that distinguishes different texts with the same id.

    The key defines corpus order: by ``doc_id`` with nulls last, then by a hash of the text.
    """
    sort_id = coalesce(doc_id(), lit(2**63 - 1))
    return struct(
        sort_id.alias("id"), xxhash64(doc_id(), text_or_empty()).alias("key")
    ).alias("doc")


def stored(rows: DataFrame, serial: str | None = None) -> DataFrame:
    """Materialize ``rows`` and let Spark clean up shuffle files that are no longer needed.

    Without cleanup, a multi-step job retains all shuffle files until the next garbage collection.
    ``serial`` names an optional column of unique longs. It is added after the last shuffle so that
    task retries cannot assign ids inconsistently.
    """
    rows = _compact_partitions(rows)
    if serial:
        rows = rows.withColumn(serial, monotonically_increasing_id())
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def _compact_partitions(rows: DataFrame) -> DataFrame:
    """Reduce a small table's partition count when AQE partition coalescing is disabled."""
    spark = rows.sparkSession
    if all(spark.conf.get(setting) == "true" for setting in _AQE_COALESCE_CONFS):
        return rows
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(int(inputs.apply(i).stats().sizeInBytes()) for i in range(inputs.size()))
    n_files = max(spark.sparkContext.defaultParallelism, size // FILE_BYTES)
    is_overpartitioned = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) >= 4 * n_files
    )
    return rows.repartition(n_files) if is_overpartitioned else rows


def broadcast_if_small(rows: DataFrame, array_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits within ``MAX_BROADCAST_BYTES``.

    ``array_bytes`` is the size of the variable-length part of a row.
    """
    size = rows.agg(F.sum(lit(ROW_BYTES).cast("bigint") + array_bytes)).first()[0] or 0
    return broadcast(rows) if size <= MAX_BROADCAST_BYTES else rows


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` on ``doc``, nesting ``docs`` in a ``row`` struct to avoid name clashes."""
    return docs.select(struct("*").alias("row"), doc_join_key()).join(
        results, "doc", how
    )


def apply_text_edits(joined: DataFrame, edited_text: Column) -> DataFrame:
    """Unnest the output of ``join_on_doc_key``, replacing text where ``edited_text`` is not null.

    ``n_chars`` is updated if present. Edited rows with no words left are dropped.
    """
    # The generator blocks filter pushdown, which would compute each text twice.
    rows = joined.select("row", explode(array(edited_text)).alias("edited"))
    row = col("row").withField("text", coalesce("edited", "row.text"))
    if "n_chars" in rows.schema["row"].dataType.names:
        length = F.length("edited").cast(
            rows.schema["row"].dataType["n_chars"].dataType
        )
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    filtered = rows.filter(col("edited").isNull() | col("edited").rlike(WORD_PATTERN))
    return filtered.select(row.alias("row")).select("row.*")


def map_gaps(
    spans: Column, total: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(position, length)`` to each range of ``total`` items not covered by a span.

    ``position`` is one-based. ``spans`` contains structs with zero-based ``start`` and ``stop``,
    both of which must be in ascending order.
    """
    starts = concat(array(lit(0)), spans["stop"].cast("array<int>"))
    stops = concat(spans["start"].cast("array<int>"), array(total))
    return zip_with(starts, stops, lambda a, b: func(a + 1, greatest(b - a, lit(0))))


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may inline a named column into a lambda, where it would run once per element.
    """
    return transform(array(value), lambda x: func(x))[0]
