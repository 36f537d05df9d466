"""End-to-end tests for the jobs that extract pages to CSV and load the warehouse."""

import shutil
from pathlib import Path

import pytest

from footfall.config import ListingRules
from footfall.jobs import bootstrap
from footfall.jobs.etl import run_etl
from footfall.operators.enrichment import gazetteer_lookup
from footfall.plans import pages, warehouse
from tests import by_hand
from tests.pages import make_response, table
from tests.support import (
    assert_same_rows,
    make_df,
    read_stored_rows,
    collect_tuples,
    write_tables,
)

RESPONSES = [
    make_response(
        7,
        table(
            ("Salt, &quot;Fine&quot;", "Alba[1]", "Avaria", "2,000,000"),
            ("Small", "Alba", "Avaria", "900"),
            ("Old", "Alba", "Avaria", "3,000,000 (2019)"),
            ("Kites", "Brno", "Avaria", "3 million"),
            ("Lost", "[2]", "Avaria", "4 million"),
        ),
    ),
    make_response(
        3,
        table(
            ("Ink", "Eger", "Avaria", "5 million"),
            ("Maps", "Fano", "Avaria", "6 million"),
        ),
    ),
    make_response(4, table(("Nameless", "7 million"), headers=("Title", "Visitors"))),
    make_response(5, "<p>No table</p>"),
    make_response(6, "", status=500),
]
RECORDS = [
    (3, 0, "Ink", "Eger", "Avaria", 5_000_000, 2024, 300),
    (3, 1, "Maps", "Fano", "Avaria", 6_000_000, 2024, None),
    (4, 0, None, None, None, 7_000_000, 2024, None),
    (7, 0, 'Salt, "Fine"', "Alba", "Avaria", 2_000_000, 2024, 100),
    (7, 3, "Kites", "Brno", "Avaria", 3_000_000, 2024, 200),
    (7, 4, "Lost", None, "Avaria", 4_000_000, 2024, None),
]


@pytest.fixture
def responses(spark):
    return make_df(spark, RESPONSES, "api_responses")


@pytest.fixture
def lookup(spark):
    places = [
        (i, city, "Avaria", 100 * i, 0.0, 0.0)
        for i, city in enumerate(["Alba", "Brno", "Eger"], start=1)
    ]
    return gazetteer_lookup(make_df(spark, places, "gazetteer"))


def get_file_mtimes(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_etl_writes_csv_and_reports_counts_and_page_problems(
    spark, responses, lookup, tmp_path
):
    result = run_etl(responses, lookup, f"{tmp_path}/out")
    assert_same_rows(result.records, RECORDS)
    assert collect_tuples(result.first_records) == RECORDS[:5]
    expected_counts = {
        "failed_responses": 2,
        "rows_read": 8,
        "after_year_filter": 7,
        "after_threshold": 6,
        "missing_rows": 3,
    }
    assert result.counts.items() >= expected_counts.items()
    problems_df = spark.read.parquet(f"{tmp_path}/out/page_problems").select(
        "response_id", "failed_stage", "missing_columns"
    )
    assert_same_rows(
        problems_df,
        [
            (4, None, ["name", "city", "country"]),
            (5, "extract", None),
            (6, "fetch", None),
        ],
    )

    rerun = run_etl(
        responses, lookup, f"{tmp_path}/out", ListingRules(min_visitors=5_000_000)
    )
    assert_same_rows(rerun.records, RECORDS[1:3])


def test_etl_writes_no_csv_when_all_rows_are_filtered_out(responses, lookup, tmp_path):
    result = run_etl(responses, lookup, str(tmp_path), ListingRules(min_visitors=10**9))
    assert (
        result.csv_path is None
        and result.records.isEmpty()
        and not list(tmp_path.rglob("*.csv"))
    )


def test_bootstrap_resumes_from_failed_stage_and_is_idempotent(
    responses, lookup, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    job = bootstrap.Bootstrap(responses, lookup, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        bootstrap.StageFailed, match="load"
    ):
        patch.setattr(bootstrap, "load_etl_output", raise_disk_full)
        job.start()
    assert job.artifact_sizes() == {"csv": 6, "cities": 0, "museums": 0, "model": 0}

    assert job.start() == {"extract": "SKIPPED", "load": "RAN", "train": "RAN"}
    assert job.artifact_sizes() == {"csv": 6, "cities": 4, "museums": 4, "model": 2}
    assert_same_rows(job.warehouse.read("museums"), by_hand.load(RECORDS, [], [])[1])

    mtimes_before = get_file_mtimes(tmp_path)
    assert set(
        bootstrap.Bootstrap(responses, lookup, str(tmp_path)).start().values()
    ) == {"SKIPPED"}
    assert get_file_mtimes(tmp_path) == mtimes_before

    mtimes_before = get_file_mtimes(tmp_path / "warehouse")
    shutil.rmtree(tmp_path / "model")
    assert job.start() == {"extract": "SKIPPED", "load": "SKIPPED", "train": "RAN"}
    assert get_file_mtimes(tmp_path / "warehouse") == mtimes_before

    shutil.rmtree(tmp_path / "warehouse" / "cities")
    assert set(job.start().values()) == {"RAN"}
    assert job.artifact_sizes() == {"csv": 6, "cities": 4, "museums": 4, "model": 2}


def test_rebuilt_warehouse_matches_original(spark, tmp_path):
    rebuilt_df = warehouse.rebuild_lost_warehouse(
        spark, write_tables(tmp_path, api_responses=RESPONSES)
    )
    cities, museums, _ = by_hand.load(RECORDS, [], [])
    assert_same_rows(
        rebuilt_df, [(*row, *cities[row[4] - 1][1:3], None) for row in museums]
    )


def test_bootstrap_creates_empty_artifacts_for_empty_input(spark, tmp_path):
    report_df = warehouse.bootstrap_warehouse(spark, write_tables(tmp_path)).drop(
        "artifact"
    )
    assert_same_rows(report_df, [(1, "RAN", 0), (2, "SKIPPED", 0)] * 4)


@pytest.fixture(scope="module")
def sample(data_root):
    data_dir = str(data_root / "sf0.01")
    return data_dir, by_hand.build_enriched_records(
        read_stored_rows(data_dir, "api_responses"),
        read_stored_rows(data_dir, "gazetteer"),
    )


def test_sample_pages_to_csv_matches_reference(spark, sample):
    data_dir, records = sample
    assert_same_rows(pages.etl_pages_to_csv(spark, data_dir), records)


def test_sample_csv_to_warehouse_matches_reference(spark, sample):
    data_dir, _ = sample
    records = by_hand.parse_csv_records(read_stored_rows(data_dir, "csv_files"))
    cities, museums, _ = by_hand.load(
        records,
        read_stored_rows(data_dir, "cities"),
        read_stored_rows(data_dir, "museums"),
    )
    city_by_id = {row[0]: row[1:] for row in cities}
    expected = [(*row, *city_by_id.get(row[4], [None] * 3)) for row in museums]
    assert_same_rows(warehouse.load_csv_to_warehouse(spark, data_dir), expected)


def test_sample_refresh_matches_reference(spark, sample):
    data_dir, records = sample
    existing_cities = read_stored_rows(data_dir, "cities")
    cities, museums, sources = by_hand.load(
        records, existing_cities, read_stored_rows(data_dir, "museums")
    )
    city_by_id = {
        row[0]: (row[3], index >= len(existing_cities))
        for index, row in enumerate(cities)
    }
    expected = [
        (*row, *city_by_id[row[4]], sources[row[0]])
        for row in museums
        if row[0] in sources
    ]
    assert_same_rows(warehouse.refresh_warehouse_from_pages(spark, data_dir), expected)


def test_sample_bootstrap_matches_reference(spark, sample):
    data_dir, records = sample
    cities, museums, _ = by_hand.load(
        [tuple(map(by_hand.missing_to_none, record)) for record in records], [], []
    )
    city_ids_with_population = {row[0] for row in cities if row[3] is not None}
    n_train = sum(row[4] in city_ids_with_population for row in museums) * 4 // 5
    artifact_sizes = {
        "csv": len(records),
        "cities": len(cities),
        "museums": len(museums),
        "model": n_train,
    }
    expected = [
        (run, name, outcome, n)
        for run, outcome in ((1, "RAN"), (2, "SKIPPED"))
        for name, n in artifact_sizes.items()
    ]
    assert_same_rows(warehouse.bootstrap_warehouse(spark, data_dir), expected)
