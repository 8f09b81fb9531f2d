"""A five-stage pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last preserve their input columns, regardless of name, and update ``n_chars`` when ``text`` changes.
Texts are processed without truncation, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tabulary.llm.corpus import read_table, stored
from tabulary.llm.line_dedup import drop_repeated_lines
from tabulary.llm.near_dedup import keep_one_per_group
from tabulary.llm.packing import pack_documents
from tabulary.llm.quality_rules import filter_by_quality
from tabulary.llm.queries import word_encoder
from tabulary.llm.substring_dedup import drop_repeated_substrings

# A duplicate passage is removed if it reaches either the word or the byte threshold.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 250


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, fail a quality rule, or come from a rejected source.

    A null source is never rejected. Null ids and duplicate rows get no special handling.
    """
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and drop documents left empty.

    Null ids sort last. Duplicate rows get the same edits; null and empty texts pass through.
    """
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Duplicate rows are reduced to one. Null and empty texts form their own clusters.
    """
    return keep_one_per_group(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every occurrence of a duplicate passage, and drop documents left empty.

    Duplicate rows match each other. Ids are ignored; null and empty texts pass through.
    """
    return drop_repeated_substrings(docs, PASSAGE_BYTES, PASSAGE_WORDS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences; null and empty texts contribute only the EOS token.

    Duplicate rows go to different sequences, and a null source never causes a source conflict.
    """
    return pack_documents(docs, word_encoder(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
