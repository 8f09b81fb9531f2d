"""Mirror the source files listed in a manifest to their destination folders."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    count,
    expr,
    format_string,
    get,
    isnull,
    lit,
    max_by,
    md5,
    regexp_replace,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from tabulary.functions.csv import decode_utf8
from tabulary.functions.text import is_filled, null_to_empty, trim
from tabulary.operators.joins import join_null_safe, with_group_totals
from tabulary.operators.reshape import project, union_by_name, unpivot_groups
from tabulary.operators.revisions import deduplicate_keep_last
from tabulary.runtime import run_concurrently, materialize
from tabulary.sinks import Warehouse
from tabulary.sinks.files import write_files
from tabulary.sinks.published import PublishedTable
from tabulary.sources import Sources

MANIFESTS, LANDED, COPIES = FOLDERS = ("manifest", "landed", "mirror")

# A manifest entry has either a host key and a path, or no host key and a full URL.
URL_TEMPLATE = "https://storage.%s.example/%s"
MISSING_HOST_KEYS = ("", "NA")

# Files whose mirrored copy must not be overwritten from the source.
HELD_FILES = ("ppi.csv", "lfs_qtr_state.csv")

_LEDGER_SCHEMA = (
    "office_id bigint, target string, digest string, error string, sync bigint"
)


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse tab-separated ``manifests`` into entries with a source ``url`` and a ``target``."""

    def get_field(name: str) -> Column:
        position = array_position("header", name).cast("int") - 1
        return trim(null_to_empty(get(split("line", "\t"), position)))

    lines = F.filter(split(decode_utf8("content"), "\n"), is_filled)
    entries = (
        manifests.withColumn("lines", lines)
        .withColumn("header", transform(split(get("lines", 0), "\t"), trim))
        .selectExpr(
            "file_id", "office_id", "header", "posexplode(lines) AS (entry, line)"
        )
        .filter("entry > 0")
    )
    host = get_field("source1")
    path = get_field("source2")
    url = when(host.isin(*MISSING_HOST_KEYS), path).otherwise(
        format_string(URL_TEMPLATE, host, path)
    )
    destination = regexp_replace(get_field("destination"), r"/+\z", "")
    target = concat_ws("/", destination, _file_name("url"))
    return (
        entries.withColumn("url", url)
        .withColumn("target", target)
        .drop("header", "line")
    )


def plan_sync(
    sources: Sources, ledger: PublishedTable, held_files: Sequence[str], force: bool
) -> DataFrame:
    """Assign an ``action`` to each manifest entry. Digests are shuffled, never file contents."""
    metadata_columns = ("office_id", "modified_at")
    digest = sha2("content", 256)
    landed = project(
        sources.files(LANDED),
        *metadata_columns,
        source_id="file_id",
        url="name",
        source_md5=md5("content"),
        source_digest=digest,
    )
    landed = deduplicate_keep_last(
        landed, ["office_id", "url"], ["modified_at", "source_id"]
    )
    copies = project(
        sources.files(COPIES),
        *metadata_columns,
        "file_id",
        target="name",
        digest=digest,
    )
    copies = deduplicate_keep_last(
        copies, ["office_id", "target"], ["modified_at", "file_id"]
    )
    if ledger.exists():
        successful_writes = ledger.read(_LEDGER_SCHEMA).filter("error IS NULL")
        copies = deduplicate_keep_last(
            union_by_name(copies, successful_writes), ["office_id", "target"], ["sync"]
        )
    entries = parse_manifests(sources.files(MANIFESTS))
    entries = join_null_safe(entries, landed, ["office_id", "url"], "left")
    copies = copies.select("office_id", "target", "digest")
    return join_null_safe(entries, copies, ["office_id", "target"], "left").withColumn(
        "action",
        when(isnull("source_digest"), "missing")
        .when(_file_name("url").isin(list(held_files)), "held")
        .when(expr("digest = source_digest") & lit(not force), "unchanged")
        .otherwise("publish"),
    )


def _files_to_copy(plan: DataFrame, sources: Sources) -> DataFrame:
    """Return one file per target to be written. If entries share a target, the last one wins."""
    candidates = plan.filter("action IN ('publish', 'unchanged')")
    deduplicated = deduplicate_keep_last(
        candidates, ["office_id", "target"], ["file_id", "entry"]
    )
    to_copy = deduplicated.filter("action = 'publish'").selectExpr(
        "office_id", "target", "source_id AS file_id", "source_digest AS digest"
    )
    # Usually few files change. Materializing lets Spark broadcast the list, not shuffle contents.
    return materialize(to_copy).join(
        sources.files(LANDED).select("file_id", "content"), "file_id"
    )


def _file_name(url_column: str) -> Column:
    return substring_index(url_column, "/", -1)


def mirror_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    held_files: Sequence[str] = HELD_FILES,
    force: bool = False,
) -> DataFrame:
    """Copy changed source files to ``mirror/<office_id>/``, and return each entry's action.

    Copied files are recorded in a ledger so the next run can skip them without reading the mirror.
    Failed writes are reported and retried on the next run, and do not block other files. Files in
    ``held_files`` are never copied. ``force`` bypasses the ledger check, which repairs copies that
    were modified or deleted outside this job.
    """
    sources, warehouse = Sources(spark, data_dir), warehouse or Warehouse.trial(spark)
    ledger = warehouse.table("mirror_ledger", partition="sync")
    plan = materialize(plan_sync(sources, ledger, held_files, force))

    def copy_files() -> None:
        sync_id = len(ledger.partitions()) + 1
        write_results = write_files(
            _files_to_copy(plan, sources), f"{warehouse.root}/mirror"
        )
        ledger.replace_partitions(write_results.withColumn("sync", lit(sync_id)))
        failed_writes = ledger.read(_LEDGER_SCHEMA).filter(
            f"sync = {sync_id} AND error IS NOT NULL"
        )
        warehouse.report("mirror_sync_failed_files", failed_writes, logging.ERROR)

    counts = plan.groupBy("office_id", "action").agg(count("*").alias("entries"))
    run_concurrently(
        spark,
        copy_files,
        lambda: warehouse.report("mirror_sync_actions", counts, logging.INFO),
    )
    return plan.select(
        "file_id", "entry", "office_id", "url", "target", "action", "source_md5"
    )


def mirror_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed files and mirrored copies are still in use, for review before cleanup.

    A file is an ``orphan`` if no manifest references it, ``superseded`` if a newer file has the
    same name, and ``current`` otherwise.
    """
    sources = Sources(spark, data_dir)
    path_keys = ["office_id", "folder", "name"]
    projections = [
        {"folder": lit(LANDED), "name": "url"},
        {"folder": lit(COPIES), "name": "target"},
    ]
    references = unpivot_groups(
        parse_manifests(sources.files(MANIFESTS)), ["office_id"], projections
    )
    reference_counts = references.groupBy(*path_keys).agg(count("*").alias("entries"))
    latest_id = max_by("file_id", struct("modified_at", "file_id")).alias("latest_id")
    files = with_group_totals(
        sources.files(LANDED, COPIES), path_keys, ["file_id"], latest_id
    )
    return project(
        join_null_safe(files, reference_counts, path_keys, "left"),
        "file_id",
        *path_keys,
        entries=zeroifnull("entries"),
        status=when(isnull("entries"), "orphan")
        .when(expr("file_id != latest_id"), "superseded")
        .otherwise("current"),
    )
