"""Compare jobs with their brute-force reference implementations on hand-built and corrupted data."""

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tabulary import runner
from tabulary.jobs import JOBS
from tabulary.sources import catalog
from tests import bruteforce, events, small_office
from tests.bruteforce import values as v
from tests.bruteforce.tables import is_workbook
from tests.compare import assert_same_rows
from tests.damage import DataCorruptor
from tests.inputs import InputBuilder

FUNCTIONS = {job.name: job.function for job in JOBS} | {
    "refresh_all_datasets": runner.refresh_all_datasets
}
BRUTEFORCE_JOBS = [name for name in FUNCTIONS if bruteforce.find(name)]


@pytest.fixture(scope="module", params=["hand-built", "damaged"])
def tables(request, sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "hand-built":
        return bruteforce.Tables(small_office.build(InputBuilder(folder)))
    return bruteforce.Tables(DataCorruptor(seed=2, rate=0.03).copy(sample_dir, folder))


@pytest.fixture(scope="module")
def log_start(spark, event_log):
    """Return the event log offset at which this module's query plans start."""
    return events.get_log_offset(spark, event_log)


@pytest.fixture(scope="module")
def results(spark, tables, log_start):
    """Yield a future of each job's rows. Jobs run concurrently, as one leaves most cores idle."""

    def run_job(job_fn):
        return job_fn(spark, tables.folder).drop("detail").collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_job, job_fn) for name, job_fn in FUNCTIONS.items()}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", BRUTEFORCE_JOBS)
def test_job_matches_bruteforce(job, results, tables):
    rows = results[job].result()
    assert rows
    assert_same_rows(rows, bruteforce.find(job)(tables))


def test_jobs_match_bruteforce_with_broadcast_disabled(shuffling, tables, monkeypatch):
    """The selected jobs cover every workbook reader and every layout vocabulary."""
    jobs = (
        """ppi_refresh house_prices population_labelled check_unique_keys inbox_catalog
        census_subdistrict gdp_per_capita_editions trade_point_releases commodity_releases
        sales_releases unsold_releases launch_releases inferred_population population_by_state
        graduates_by_sector absolute_poverty""".split()
    )
    monkeypatch.setattr(catalog, "MAX_BROADCAST_BYTES", 0)
    with ThreadPoolExecutor(max_workers=4) as pool:
        outputs = list(
            pool.map(
                lambda job: FUNCTIONS[job](shuffling, tables.folder).collect(), jobs
            )
        )
    for job, rows in zip(jobs, outputs):
        assert_same_rows(rows, bruteforce.find(job)(tables))


def test_property_failures_list_exactly_the_offices_without_output(results, tables):
    failed = {
        (row.office_id, row.dataset) for row in results["property_failures"].result()
    }
    assert failed == {
        (file.office_id, dataset)
        for dataset in bruteforce.housing.FOLDERS
        for file in bruteforce.housing.filed(tables, dataset)
        if file.office_id not in bruteforce.housing.built(tables, dataset)
    }


def test_approx_quartiles_are_within_one_percent_rank_error(results, tables):
    positive_rows = (
        row for row in bruteforce.trade.dated_trade(tables) if (row.value or 0) > 0
    )
    groups = v.group_by(
        positive_rows, lambda row: (row.office_id, row.period.year, row.type_of_trade)
    )
    rows = results["approx_trade_quantiles"].result()
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        values = sorted(record.value for record in groups[row[:3]])
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        assert row.mean == pytest.approx(statistics.fmean(values))
        for quantile, estimate in ((0.25, row.p25), (0.5, row.median), (0.75, row.p75)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * row.n) <= 0.01 * row.n + 1 for rank in ranks
            )


def test_approx_distinct_counts_are_within_five_percent(results, tables):
    office_counts = Counter(
        (tab, name)
        for (_, tab), names in tables.headers.items()
        for name in set(filter(v.trim, names))
    )
    rows = results["approx_column_cardinality"].result()
    assert {row[:2]: row.offices for row in rows} == office_counts
    for row in rows:
        non_empty = list(
            filter(
                None, (v.trim(line[row.column_name]) for line in tables.tab(row.tab))
            )
        )
        assert row.filled == len(non_empty)
        assert row.distinct_values == pytest.approx(len(set(non_empty)), rel=0.05)


def test_held_out_folder_prediction_error_is_below_five_percent(spark, sample_dir):
    tables = bruteforce.Tables(sample_dir)
    workbooks = [
        f for f in tables["stored_files"] if is_workbook(f) and tables.cells[f.file_id]
    ]
    rows = FUNCTIONS["misfiled_workbooks"](spark, tables.folder).collect()
    expected = ((file.file_id, file.office_id, file.folder) for file in workbooks)
    assert_same_rows((row[:3] for row in rows), expected)
    assert all(row.misfiled == (row.predicted_folder != row.folder) for row in rows)
    assert statistics.fmean(row.misfiled for row in rows) < 0.05


def test_plans_avoid_cross_joins_and_single_partition_sorts(
    spark, results, event_log, log_start
):
    for future in results.values():
        future.result()
    nodes_by_name = defaultdict(list)

    def visit(node, requires_ordering):
        name = node["nodeName"]
        if requires_ordering and node["simpleString"].startswith(
            "Exchange SinglePartition"
        ):
            name = "SingleTask"
        nodes_by_name[name].append(node["simpleString"])
        for child in node["children"]:
            visit(
                child,
                name in ("Window", "Sort")
                or (requires_ordering and name != "Exchange"),
            )

    for event in events.since(spark, event_log, log_start, "SQLExecutionStart"):
        visit(event["sparkPlanInfo"], requires_ordering=False)
    assert nodes_by_name["Window"]
    for name in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "SingleTask",
    ):
        assert not nodes_by_name[name]
