"""Resolve month names by joining against a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, min_by, substring

from tabulary.functions.names import file_stem

PREFIX_LETTERS = 3


def build_month_prefix_lookup(months: DataFrame) -> DataFrame:
    """Map each month-name prefix (``label``) to its best-ranked ``month``."""
    label = substring("month_name", 1, PREFIX_LETTERS).alias("label")
    return months.groupBy(label).agg(min_by("month", "rank").alias("month"))


def extract_months_from_filenames(files: DataFrame, months: DataFrame) -> DataFrame:
    """Return the best-ranked ``spelt_month`` per ``file_id`` whose filename contains a month name.

    Candidates are found by joining the filename's character n-grams to month-name prefixes.
    """
    ngrams = f"""flatten(transform(sequence(1, length(stem)), at ->
        transform(sequence(1, {PREFIX_LETTERS}), letters -> substring(stem, at, letters))))"""
    prefixes = months.withColumn("piece", substring("month_name", 1, PREFIX_LETTERS))
    return (
        files.select("file_id", lower(file_stem("name")).alias("stem"))
        .selectExpr("*", f"explode_outer(array_distinct({ngrams})) AS piece")
        .join(prefixes, "piece")
        .filter("contains(stem, month_name)")
        .groupBy("file_id")
        .agg(min_by("month", "rank").alias("spelt_month"))
    )
