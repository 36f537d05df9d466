"""Test that streaming results are unaffected by batch boundaries, restarts and redelivered input."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.jobs.parallel import run_in_parallel
from footfall.operators.enrichment import gazetteer_lookup
from footfall.plans import streams, streams_sql, warehouse_sql
from footfall.plans.catalog import named_queries
from footfall.plans.inputs import load_latest_model, create_scratch_warehouse
from footfall.sources.schemas import SCHEMAS
from footfall.sources.store import Change
from footfall.streaming import base
from footfall.streaming.listings import LatestListings, PageMuseumsJob
from footfall.streaming.monitors import LookupHealth, ModelMonitor, RunningFit
from footfall.streaming.replay import replay
from footfall.streaming.warehouse import WarehouseLoader
from tests import by_hand
from tests.awkward import write_edge_case_tables
from tests.pages import make_response, table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    run_sql,
    read_stored_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Run a job over input batches, injecting failures just before the first batch commits and after the second does."""
    input_dir = tmp_path / "inbox"
    original_commit = Change.commit
    input_dir.mkdir()
    monkeypatch.setattr(base, "MAX_UPDATE_FOLDERS", 2)

    def fail_before_commit(change):
        raise ConnectionError("The job is gone")

    def fail_after_commit(change):
        original_commit(change)
        fail_before_commit(change)

    def run_batches(job, batches):
        failures = [fail_after_commit, fail_before_commit]
        for batch_idx, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[job.source_table]),
                input_dir / f"{batch_idx}.parquet",
            )
            if failures:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="The job is gone"
                ):
                    patch.setattr(Change, "commit", failures.pop())
                    job.catch_up(str(input_dir))
            job.catch_up(str(input_dir))
        return job

    return run_batches


def split_into_shuffled_batches(rows):
    rows = random.Random(6).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (LatestListings, streams_sql.STREAM_LATEST_LISTING),
        (LookupHealth, streams_sql.STREAM_LOOKUP_HEALTH),
        (RunningFit, streams_sql.STREAM_RUNNING_FIT),
    ],
    ids=["listings", "health", "fit"],
)
def test_out_of_order_input_matches_batch_result(
    spark, awkward_dir, tmp_path, deliver, job, statement
):
    completed_job = deliver(
        job(spark, f"{tmp_path}/out"),
        split_into_shuffled_batches(read_stored_rows(awkward_dir, job.source_table)),
    )
    assert_same_rows(completed_job.current(), run_sql(statement, awkward_dir))


def test_each_row_is_scored_once(spark, awkward_dir, tmp_path, deliver):
    rows = read_stored_rows(awkward_dir, "enriched_rows")
    model = load_latest_model(spark, awkward_dir)
    monitor = deliver(
        ModelMonitor(spark, f"{tmp_path}/out", model), split_into_shuffled_batches(rows)
    )
    assert_same_rows(
        monitor.current(), run_sql(streams_sql.STREAM_MODEL_MONITOR, awkward_dir)
    )
    assert_same_rows(
        monitor.store.read("predictions").select("row_ord", "model_id", "prediction"),
        {
            (row[0], model.model_id, max(0.0, model.line.at(row[8])))
            for row in rows
            if None not in (row[6], row[8])
        },
    )


def test_streaming_load_matches_batch_load(spark, awkward_dir, deliver):
    rows = sorted(
        set(read_stored_rows(awkward_dir, "enriched_rows")), key=lambda row: row[0]
    )
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    deliver(WarehouseLoader(warehouse), [rows[:50], rows[20:200], rows])
    inserted_rows = [
        row[:-1]
        for row in collect_tuples(
            run_sql(warehouse_sql.INSERT_NEW_MUSEUMS, awkward_dir)
        )
    ]
    assert_same_rows(
        warehouse.read("cities"), run_sql(warehouse_sql.TABLE_SINK, awkward_dir)
    )
    assert_same_rows(
        warehouse.read("museums"),
        read_stored_rows(awkward_dir, "museums") + inserted_rows,
    )
    assert warehouse.read("skipped_records").count() == sum(
        None in row[:8] for row in rows
    )


def test_only_newer_valid_response_replaces_page(spark, tmp_path, deliver):
    def make_page_response(response_id, hour, *names, title="Page", status=200):
        return make_response(
            response_id,
            table(*((name, "Alba", "Avaria", "2 million") for name in names)),
            title,
            hour,
            status,
        )

    lookup = gazetteer_lookup(
        make_df(spark, [(1, "Alba", "Avaria", 100, 0.0, 0.0)], "gazetteer")
    )
    latest_valid_response = make_page_response(3, 5, "New", "New")
    job = deliver(
        PageMuseumsJob(spark, f"{tmp_path}/out", lookup),
        [
            [
                make_page_response(1, 1, "Old", "Older", "Oldest"),
                make_page_response(2, 1, "Other", title="Other"),
            ],
            [latest_valid_response, make_page_response(4, 6, "Failed", status=500)],
            [
                make_page_response(5, 2, "Late"),
                make_page_response(6, 7),
                latest_valid_response,
            ],
        ],
    )
    assert_same_rows(
        job.current().select(
            "page_title", "row_idx", "response_id", "name", "population"
        ),
        [
            ("Page", 0, 3, "New", 100),
            ("Page", 1, 3, "New", 100),
            ("Other", 0, 2, "Other", 100),
        ],
    )
    assert_same_rows(
        job.store.read("page_problems").select("response_id", "failed_stage"),
        [(4, "fetch"), (6, "extract")],
    )


@pytest.mark.parametrize("first_id", [2**60 + 1, 2**63 - 100, -(2**63)])
def test_replay_delivers_each_row_once_with_extreme_and_null_ids(
    spark, tmp_path, first_id
):
    class NoOpJob:
        def catch_up(self, input_dir):
            pass

    ids = [(first_id + n,) for n in range(100)] + [(None,)]
    replay(make_df(spark, ids, "id bigint"), "id", NoOpJob(), f"{tmp_path}/inbox")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/inbox"), ids)


def test_stream_queries_preserve_rows_with_large_ids(spark, tmp_path):
    indexed_ids = list(enumerate(range(2**60 + 1, 2**60 + 101)))
    data_dir = write_tables(
        tmp_path,
        api_responses=[
            make_response(id_, table(("M", "A", "K", "2 million")), f"P{n}")
            for n, id_ in indexed_ids
        ],
        raw_museums=[
            (id_, "P", at(0), f"M{n}", "A", "K", "2 million") for n, id_ in indexed_ids
        ],
        geocoder_replies=[
            (id_, "A", "K", at(n), True, None, 5) for n, id_ in indexed_ids
        ],
        enriched_rows=[
            (id_, 1, at(24 * n), f"M{n}", "A", "K", n, n // 2, n)
            for n, id_ in indexed_ids
        ],
        saved_models=[(1, at(0), 0.0, 1.0)],
    )
    expected = {name: 100 for name in named_queries() if name.startswith("stream_")} | {
        "stream_running_fit": 50
    }
    counts = run_in_parallel(
        spark,
        *(
            lambda name=name: named_queries()[name](spark, data_dir).count()
            for name in expected
        ),
    )
    assert dict(zip(expected, counts)) == expected and len(expected) == 6


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for n in range(3):
        arrow_table = make_arrow_table(
            [(n, "P", at(0), f"M{n}", "A", "K", "2 million")], SCHEMAS["raw_museums"]
        )
        pq.write_table(arrow_table, tmp_path / "inbox" / f"{n}.parquet")
    job = LatestListings(spark, f"{tmp_path}/out")
    job.start(f"{tmp_path}/inbox", max_batch_bytes=1).awaitTermination()
    assert job.store.version() == job.current().count() == 3


def test_stream_etl_pages_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    responses = read_stored_rows(data_dir, "api_responses")
    records = by_hand.build_enriched_records(
        responses, read_stored_rows(data_dir, "gazetteer")
    )
    valid_ids = {record[0] for record in records}
    latest_id_by_title = {
        row[1]: row[0]
        for row in sorted(responses, key=lambda row: (row[2], row[0]))
        if row[0] in valid_ids
    }
    title_by_id = {
        response_id: title for title, response_id in latest_id_by_title.items()
    }
    expected = [
        (title_by_id[response_id], row_idx, response_id, *rest)
        for response_id, row_idx, *rest in records
        if response_id in title_by_id
    ]
    assert_same_rows(streams.stream_etl_pages(spark, data_dir), expected)


def test_running_stream_ingests_new_files_and_uses_rocksdb_state_store(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = LookupHealth(spark, f"{tmp_path}/out")
    query = job.start(str(input_dir), interval="100 milliseconds")
    try:
        for batch_idx, rows in enumerate(
            split_into_shuffled_batches(
                read_stored_rows(awkward_dir, "geocoder_replies")
            )
        ):
            pq.write_table(
                make_arrow_table(rows, SCHEMAS["geocoder_replies"]),
                input_dir / ".arriving",
            )
            (input_dir / ".arriving").rename(input_dir / f"{batch_idx}.parquet")
            query.processAllAvailable()
        assert any(
            "rocksdb" in name
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert_same_rows(
        job.current(), run_sql(streams_sql.STREAM_LOOKUP_HEALTH, awkward_dir)
    )
    assert all(spark.conf.get(name, None) is None for name in base.STATE_SETTINGS)
