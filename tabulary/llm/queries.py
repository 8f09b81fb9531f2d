"""Queries that run each operator with production parameters on a dataset's ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, make_valid_utf8, sha2, size

from tabulary.llm import (
    byte_bpe,
    language_id,
    quality_classifier,
    quality_rules,
    token_files,
)
from tabulary.llm.corpus import read_table
from tabulary.llm.exact_dedup import exact_duplicates
from tabulary.llm.lexical_search import search
from tabulary.llm.line_dedup import dedup_lines
from tabulary.llm.near_dedup import near_duplicates
from tabulary.llm.packing import pack_documents
from tabulary.llm.substring_dedup import dedup_substrings
from tabulary.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, tokenizer_file
from tabulary.llm.toxicity import fit_toxicity_model, score_toxicity
from tabulary.runtime import scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
PASSAGE_WORDS = 51


def word_encoder(spark: SparkSession) -> TextEncoder:
    """Return the tokenizer used for token files and sequence packing."""
    return TextEncoder(spark, tokenizer_file(WORD_TOKENIZER), by_word=True)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on two thirds of the labels; the rest are ``held_out``."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.fit_line_model(docs, train_labels)
    return quality_classifier.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "line_scores",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify languages, training on 75% of the documents; the rest are ``held_out``."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = language_id.fit_language_model(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    ranks = byte_bpe.read_ranks(spark, tokenizer_file(BYTE_RANKS))
    return byte_bpe.round_trip(read_table(spark, data_dir), ranks).select(
        "doc_id",
        _n_tokens(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("data", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rule and host filters."""
    return quality_rules.evaluate_documents(read_table(spark, data_dir)).select(
        "doc_id",
        *quality_rules.SIGNALS,
        "base_failed",
        "kept",
        "host_rate",
        "host_rejected",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, choosing the largest id in each group as the one to keep."""
    return exact_duplicates(read_table(spark, data_dir), keep_largest=True)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using a 75% Jaccard similarity threshold on 5-word shingles."""
    return near_duplicates(read_table(spark, data_dir)).drop("doc", "leader")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate spans of 400+ bytes, the remaining ``text`` and its digest.

    A span may end inside a multi-byte character, whose leftover bytes become U+FFFD in ``text``.
    ``passages`` lists duplicates of over fifty words, including those too short to be removed.
    """
    return dedup_substrings(
        read_table(spark, data_dir), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
        "spans",
        expr(
            "aggregate(passages, 0L, (n, it) -> n + it.stop - it.start) AS n_passage_words"
        ),
        "passages",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return a summary of each document."""
    output_dir = scratch_path(spark)
    token_files.write_tokens(
        read_table(spark, data_dir), output_dir, word_encoder(spark), END_ID
    )
    return token_files.read_tokens(spark, output_dir).select(
        "doc_id", "start", _n_tokens(), crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to 2,048-token sequences, separating near duplicates."""
    return pack_documents(read_table(spark, data_dir), word_encoder(spark))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, training on 80% of the labels; the rest are ``held_out``."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents per ``benchmark`` item, to check for contamination."""
    return search(read_table(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold)


def _n_tokens() -> Column:
    return expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens")
