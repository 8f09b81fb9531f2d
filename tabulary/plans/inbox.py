"""Catalog and audit the inbox folders where publications are uploaded."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from tabulary.functions import names
from tabulary.operators.joins import with_group_totals
from tabulary.operators.months import extract_months_from_filenames
from tabulary.operators.numbering import number_rows
from tabulary.operators.quality import compute_fingerprints
from tabulary.operators.reshape import project, union_by_name
from tabulary.operators.revisions import FILE_ORDER
from tabulary.operators.voting import predict_leave_one_out
from tabulary.plans import mirror
from tabulary.plans.gdp import per_capita
from tabulary.plans.trade import commodity, points
from tabulary.runtime import run_concurrently, materialize, repartition_by_size
from tabulary.sources import Sources
from tabulary.sources.xlsx import parse_workbooks

# Alphanumeric tokens. Inner dots are allowed because table numbers like 6.1 are useful features.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.[\p{L}\p{N}]++)*+"


def inbox_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each folder's files in name order, with the kind and periods parsed from each name."""
    sources = Sources(spark, data_dir)
    files = sources.table("stored_files").filter(~col("folder").isin(*mirror.FOLDERS))
    listing = files.select("file_id", "office_id", "folder", "name")
    numbered = number_rows(listing, ["office_id", "folder"], FILE_ORDER)
    with_months = numbered.join(
        extract_months_from_filenames(listing, sources.month_names()), "file_id", "left"
    )
    return with_months.withColumns(
        {
            "kind": names.file_kind("name"),
            "name_quarter": names.quarter_from_filename("name"),
            "name_month": names.month_from_filename("name", col("spelt_month")),
            "name_year": names.year_from_filename("name"),
            "base_year": names.base_year("name"),
            "span_end": names.end_year_from_filename("name"),
        }
    ).drop("spelt_month")


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored workbook with non-null content; a corrupt file yields one failed row.

    ``sources.folders.scan_workbook_folder`` does the same for workbooks in a filesystem directory.
    """
    files = Sources(spark, data_dir).table("stored_files")
    workbooks = files.filter(names.is_workbook("name") & isnotnull("content"))
    cells = parse_workbooks(workbooks.select("file_id", "office_id", "content"))
    cell_keys = ("file_id", "sheet_idx", "r", "c")
    return cells.select(*cell_keys, "office_id", "sheet", "text", "num", "failed")


def audit_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every file in the GDP and trade inboxes as ``ignored``, ``parsed`` or ``no_rows``.

    The load jobs skip unreadable files, so this audit is where layout changes are detected.
    """
    sources = Sources(spark, data_dir)
    files_by_reader = {
        per_capita.read_editions: sources.workbooks(per_capita.FOLDER),
        points.read_releases: sources.workbooks(points.FOLDER),
        commodity.read_exports: sources.files(commodity.FOLDER),
    }

    def count_rows(reader: Callable[[Sources, DataFrame], DataFrame]) -> DataFrame:
        return materialize(
            reader(sources, files_by_reader[reader]).groupBy("file_id").count()
        )

    counts = union_by_name(
        *run_concurrently(
            spark, *(partial(count_rows, reader) for reader in files_by_reader)
        )
    )
    is_export = names.is_csv("name") & (col("folder") == commodity.FOLDER)
    files = sources.files(per_capita.FOLDER, points.FOLDER, commodity.FOLDER)
    return project(
        files.join(counts, "file_id", "left"),
        "file_id",
        "office_id",
        "folder",
        "name",
        row_count=zeroifnull("count"),
        verdict=when(~(names.is_workbook("name") | is_export), "ignored")
        .when(isnull("count"), "no_rows")
        .otherwise("parsed"),
    )


def _all_workbooks(sources: Sources) -> DataFrame:
    files = sources.table("stored_files").filter(names.is_workbook("name"))
    return files.select("file_id", "office_id", "folder", "name")


def identical_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks with identical cells within a folder and identify each group's original.

    Only one fingerprint per workbook is shuffled, and duplicates are found by grouping rather
    than pairwise comparison.
    """
    sources = Sources(spark, data_dir)
    cell_columns = ["sheet", "r", "c", "text", "num"]
    fingerprints = compute_fingerprints(
        sources.table("sheet_cells"), "file_id", cell_columns
    )
    workbooks = materialize(_all_workbooks(sources).join(fingerprints, "file_id"))
    with_copy_counts = with_group_totals(
        workbooks,
        ["office_id", "folder", "row_count", "fingerprint"],
        ["file_id"],
        count("*").alias("copies"),
        min_by("file_id", struct(*FILE_ORDER)).alias("original_id"),
    )
    return with_copy_counts.selectExpr(
        "file_id",
        "office_id",
        "folder",
        "row_count AS cell_count",
        "copies",
        "original_id",
    )


def misfiled_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag workbooks whose tokens predict another folder, using leave-one-out classification."""
    sources = Sources(spark, data_dir)
    cells = sources.table("sheet_cells")
    sheet_names = cells.selectExpr("file_id", "sheet AS text").distinct()
    texts = union_by_name(sheet_names, cells.select("file_id", "text").dropna())
    texts = repartition_by_size(texts, cells.count(), "file_id")
    token = explode_outer(
        regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    ).alias("word")
    labels = _all_workbooks(sources).selectExpr(
        "file_id", "office_id", "folder AS label"
    )
    tokens = materialize(
        texts.select("file_id", token).distinct().join(labels, "file_id")
    )
    documents = tokens.select(labels.columns).distinct()
    return predict_leave_one_out(
        documents, tokens.filter("word IS NOT NULL"), "file_id"
    ).selectExpr(
        "file_id",
        "office_id",
        "label AS folder",
        "predicted AS predicted_folder",
        "(predicted != label) IS TRUE AS misfiled",
    )
