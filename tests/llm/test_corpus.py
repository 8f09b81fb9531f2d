from itertools import accumulate

from tabulary.llm import corpus
from tabulary.llm.corpus import read_table, stored
from tabulary.llm.offsets import offsets
from tests.llm.samples import to_multiset, edge_case_rows, table


def test_small_table_is_stored_in_at_most_one_file_per_core(shuffling):
    cores = shuffling.sparkContext.defaultParallelism
    shuffling.conf.set("spark.sql.shuffle.partitions", 5 * cores)
    stored_df = stored(shuffling.range(2000).repartition("id"), serial="number")
    assert len(stored_df.inputFiles()) <= cores
    assert [len(set(column)) for column in zip(*stored_df.collect())] == [2000, 2000]


def test_read_table_repartitions_only_when_there_are_too_few_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "MIN_TASK_BYTES", 1)
    cores = spark.sparkContext.defaultParallelism
    docs_df = table(spark, edge_case_rows() + [(n, "text") for n in range(20 * cores)])
    docs_df.coalesce(1).write.parquet(f"{tmp_path}/one.parquet")
    docs_df.repartition(cores).write.parquet(f"{tmp_path}/many.parquet")
    single_file_df, multi_file_df = (
        read_table(spark, tmp_path, name) for name in ("one", "many")
    )
    assert len(single_file_df.inputFiles()) == cores and to_multiset(
        single_file_df
    ) == to_multiset(docs_df)
    assert all("/many.parquet/" in path for path in multi_file_df.inputFiles())


def test_offsets_accumulate_across_partitions(shuffling):
    df = shuffling.range(500).selectExpr("id", "id % 7 AS size")
    expected = zip(range(500), accumulate((n % 7 for n in range(500)), initial=0))
    assert to_multiset(
        offsets(df, ["id"], "size").select("id", "offset")
    ) == to_multiset(expected)
