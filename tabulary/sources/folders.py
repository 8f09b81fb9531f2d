"""List and read raw files in ordinary folders.

Spark's file listing skips empty files and names that start with a dot or an underscore. Users
upload such files too, so tasks list and read folders through Arrow's filesystem API instead.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullifzero,
    raise_error,
    substring_index,
)
from pyspark.sql.types import StructType

from tabulary.functions.names import is_workbook
from tabulary.operators.joins import join_skewed
from tabulary.operators.reshape import union_by_name
from tabulary.runtime import (
    materialize,
    materialize_observed,
    pickle_module_by_value,
    repartition_across_cores,
)
from tabulary.sources.csv_splits import scan_csv
from tabulary.sources.xlsx import parse_workbooks
from tabulary.storage import Storage

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_folder": pa.bool_(),
    }
)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, with relative ``path``, ``name``, ``size`` and UTC ``modified_at``.

    The traversal is breadth-first, with each level's folders distributed across the executors.
    """
    pickle_module_by_value(__name__)
    list_partition = partial(
        _list_batches, Storage(spark, str(folder)).uri(str(folder))
    )
    schema = "path string, size bigint, modified_at timestamp_ntz, is_folder boolean"
    pending_folders = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    levels = []
    subfolder_count = 1
    while subfolder_count:
        listing = repartition_across_cores(pending_folders, "path").mapInArrow(
            list_partition, schema
        )
        entries, (subfolder_count,) = materialize_observed(
            listing, "count_if(is_folder)"
        )
        levels.append(entries.filter("NOT is_folder").drop("is_folder"))
        pending_folders = entries.filter("is_folder").selectExpr("path || '/' AS path")
    return union_by_name(*levels).withColumn("name", substring_index("path", "/", -1))


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Add the ``content`` of each ``path`` under ``folder``, or null if missing or inaccessible."""
    pickle_module_by_value(__name__)
    read_partition = partial(
        _read_batches, Storage(files.sparkSession, str(folder)).uri(str(folder))
    )
    return repartition_across_cores(files, "path").mapInArrow(
        read_partition, f"{files.schema.toDDL()}, content binary"
    )


def scan_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cells of all workbooks under ``folder``, each with its file's ``path``.

    A corrupt workbook yields a single row with ``failed`` set to true.
    """
    workbooks = list_folder(spark, folder).filter(is_workbook("name")).select("path")
    return parse_workbooks(read_files(workbooks, folder))


def scan_csv_tables(files: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """Union CSV files with headers, given their ``path`` relative to ``folder`` and ``size``.

    Columns of ``schema`` that exist in ``files`` are passed through, and ``line_no`` records the
    row order within each file. The rest are resolved by header name; the job fails if a file is
    missing one.
    """
    lines = materialize(scan_csv(files, folder).withColumnRenamed("r", "line_no"))
    csv_fields = [field for field in schema if field.name not in lines.columns]

    def find_position(name: str) -> Column:
        error = raise_error(concat("path", lit(f" has no column {name}")))
        return (
            coalesce(nullifzero(array_position("fields", name)), error).cast("int") - 1
        )

    positions = array(*(find_position(field.name) for field in csv_fields)).alias(
        "places"
    )
    headers = lines.filter("line_no = 0").select("path", positions)
    rows = join_skewed(lines.filter("line_no > 0"), headers, ["path"], ["line_no"])
    typed_columns = {
        field.name: get("fields", col("places")[i]).try_cast(field.dataType)
        for i, field in enumerate(csv_fields)
    }
    return rows.withColumns(typed_columns).select(schema.names)


def _list_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        entries = [
            {
                "path": folder + entry.base_name,
                "size": entry.size,
                "modified_at": (entry.mtime_ns or 0) // 1000,
                "is_folder": entry.type == fs.FileType.Directory,
            }
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{root}/{folder}".rstrip("/"))
            )
        ]
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def _read_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for i, path in enumerate(batch["path"].to_pylist()):
            try:
                with filesystem.open_input_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    content = stream.read()
            except (FileNotFoundError, PermissionError):
                content = None
            yield batch.slice(i, 1).append_column(
                "content", pa.array([content], pa.binary())
            )
