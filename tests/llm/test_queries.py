"""Integration tests for the queries and corpus pipeline, using directories of Parquet tables."""

import random
import zlib

import duckdb
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tabulary.llm import queries, queries_sql
from tabulary.llm.corpus import read_table
from tests.compare import assert_same_rows
from tests.llm.samples import to_multiset, edge_case_rows, random_text, table

QUERIES = [
    queries.deduplicated_lines,
    queries.quality_scores,
    queries.document_languages,
    queries.byte_pair_round_trip,
    queries.rule_verdicts,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_substrings,
    queries.stored_tokens,
    queries.packed_sequences,
    queries.toxicity_scores,
    queries.benchmark_matches,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.range(0).selectExpr("id AS doc_id", "1 AS quality", "1 AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = query(spark, str(tmp_path))
    id_column = "item_id" if query is queries.benchmark_matches else "doc_id"
    assert result_df.columns[0] == id_column and result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.rule_verdicts, queries_sql.QUALITY_RULES_SQL),
        (queries.near_copies, queries_sql.NEAR_DUPLICATES_SQL),
        (queries.benchmark_matches, queries_sql.BENCHMARK_MATCHES_SQL),
    ],
    ids=["exact_copies", "rule_verdicts", "near_copies", "benchmark_matches"],
)
def test_results_match_reference_sql(spark, sample_dir, query, sql):
    def to_rounded_multiset(rows):
        return to_multiset(
            [round(v, 9) if isinstance(v, float) else v for v in row] for row in rows
        )

    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    actual = query(spark, sample_dir)
    expected = conn.sql(sql)
    assert actual.columns == expected.columns
    assert to_rounded_multiset(actual.collect()) == to_rounded_multiset(
        expected.fetchall()
    )


def test_predicts_quality_without_leaking_held_out_labels(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = queries.quality_scores(spark, sample_dir)
    predictions = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and row.quality == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0

    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts_df = read_table(spark, sample_dir).select("doc_id", "text")
    texts_df.write.parquet(f"{tmp_path}/documents.parquet")
    rescored_df = queries.quality_scores(spark, str(tmp_path))
    assert sorted(rescored_df.collect()) == sorted(scores_df.collect())


def test_predicts_toxicity_without_leaking_held_out_data(spark, sample_dir, tmp_path):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df = read_table(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    scores_df = queries.toxicity_scores(spark, data_dir)
    predictions = scores_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and row.toxic == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0

    for name, df, column in (
        ("documents", docs_df, "lang"),
        ("labels", labels_df, "toxic"),
    ):
        masked_col = expr(f"if(crc32(string(doc_id)) % 5 = 0, NULL, {column})")
        df.withColumn(column, masked_col).drop("source").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)).collect(), scores_df.collect()
    )


def test_predicts_languages_without_leaking_held_out_labels(
    spark, sample_dir, tmp_path
):
    docs_df = read_table(spark, sample_dir)
    masked_lang = expr("if(crc32(string(doc_id)) % 4 = 2, 'hidden', lang)")
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(span.lang != "hidden" for row in predictions for span in row.spans)
    correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    footer = random_text(1, 12)
    passage = random_text(2, 70)
    original = random_text(3, 200)
    rows = [
        (1, f"{original}\n{footer}"),
        (2, "too short"),
        (3, f"{original}\n{footer}"),
        (4, f"{random_text(4, 80)}\n{footer}"),
        (5, f"{original} and more"),
        (6, f"{random_text(6, 80)}<{passage}>"),
        (7, f"[{passage}]{random_text(7, 80)}"),
    ]
    docs_df = table(spark, rows + edge_case_rows())
    stage_inputs = []
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    def spy_on(stage):
        def wrapper(spark, input_df, data_dir):
            assert input_df.dtypes == docs_df.dtypes
            stage_inputs.append(to_multiset(input_df.select("doc_id", "text")))
            return stage(spark, input_df, data_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    raw, filtered, line_deduped, doc_deduped, substring_deduped = stage_inputs
    assert {doc_id for doc_id, _ in raw - filtered} == {2, 9001, 9002, 9003, None}
    assert (filtered - line_deduped, line_deduped - filtered) == (
        to_multiset(rows[2:4]),
        to_multiset([(4, random_text(4, 80))]),
    )
    assert line_deduped - doc_deduped == to_multiset([rows[4], edge_case_rows()[3]])
    assert substring_deduped - doc_deduped == to_multiset(
        [(6, f"{random_text(6, 80)}<>"), (7, f"[]{random_text(7, 80)}")]
    )
    assert {piece.doc_id for piece in pieces} == {
        doc_id for doc_id, _ in substring_deduped
    }


def test_keeps_short_duplicate_lines_only_in_first_document(spark, tmp_path):
    # The header and footer are synthetic test data.
    bodies = [random_text(n, 20) for n in range(30)]
    rows = [(n, f"Home\n{body}\nAll rights reserved.") for n, body in enumerate(bodies)]
    rows += [(30, "one\n}\ntwo"), (31, "three\n}\nfour")]
    docs_df = table(spark, rows)
    data_dir = str(tmp_path)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    expected = to_multiset(
        [rows[0], *enumerate(bodies[1:], 1), rows[30], (31, "three\nfour")]
    )
    assert (
        to_multiset(
            queries.deduplicated_lines(spark, data_dir).select("doc_id", "text")
        )
        == expected
    )
    assert (
        to_multiset(
            corpus_pipeline.line_dedup(spark, docs_df, data_dir).select(
                "doc_id", "text"
            )
        )
        == expected
    )


def test_packs_near_duplicates_into_separate_sequences(spark, tmp_path):
    rows = [(n, f"{random_text(1, 60)} end{n}", f"near {n}") for n in (1, 2, 3, None)]
    rows += [(None, f"{random_text(2, 60)} end{n}", f"unnamed {n}") for n in range(2)]
    rows += [
        (4, "", "empty 4"),
        (5, None, "empty 5"),
        (1, random_text(3, 60), "unique 1"),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(piece.source for piece in pieces) == sorted(row[2] for row in rows)
    assert len({(piece.bin_id, piece.source.split()[0]) for piece in pieces}) == len(
        rows
    )
    assert len({piece.bin_id for piece in pieces}) == 4


def test_removes_duplicate_passages_over_fifty_words_regardless_of_word_length(spark):
    def random_letters(seed, n_words, alphabet="abcdefgh", separator=" "):
        return separator.join(random.Random(seed).choices(alphabet, k=n_words))

    fifty_words = random_letters(1, 50)
    repeated_passage = random_letters(2, 51)
    passages = [
        fifty_words,
        random_letters(3, 51),
        random_letters(4, 90, separator="\n"),
        random_letters(5, 51, "aé日"),
    ]
    rows = [(n, f"<{n} {passage} {n}>") for n, passage in enumerate(passages * 2)]
    expected = [(n, text if fifty_words in text else f"<{n}  {n}>") for n, text in rows]
    unchanged_rows = [(20, random_letters(6, 60)), (21, None), (22, "")]
    docs_df = table(
        spark,
        [
            *rows,
            *unchanged_rows,
            (23, f"{repeated_passage} and {repeated_passage}"),
            (24, passages[1]),
        ],
    )
    deduped_df = corpus_pipeline.substring_dedup(spark, docs_df, "").select(
        "doc_id", "text"
    )
    assert to_multiset(deduped_df) == to_multiset(
        [*expected, *unchanged_rows, (23, " and ")]
    )


def test_reports_duplicate_passages_over_fifty_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    fifty_words = random_text(1, 50, "a b c")
    fifty_one_words = random_text(2, 51, "a b c")
    rows = [
        (1, f"one {fifty_one_words} end"),
        (2, fifty_one_words),
        (3, f"two {fifty_words} fin"),
        (4, fifty_words),
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.repeated_substrings(spark, str(tmp_path)).sort("doc_id").collect()
    assert [(row.doc_id, row.text, row.n_removed) for row in actual] == [
        (*row, 0) for row in rows
    ]
    assert [row.n_passage_words for row in actual] == [51, 51, 0, 0]
    assert [row.passages for row in actual] == [[(1, 52)], [(0, 51)], [], []]
