import shutil

import pytest

from footfall import cli
from footfall.plans import streams_sql
from footfall.plans.catalog import named_queries
from footfall.streaming.monitors import RunningFit
from tests.pages import payload, make_response, table
from tests.support import assert_same_rows, at, run_sql, write_tables


def footfall(command: str) -> int:
    return cli.main(command.split())


def test_end_to_end_pipeline_from_fetch_to_model_evaluation(
    spark, tmp_path, monkeypatch
):
    response_body = payload(
        table(
            *(
                (f"Museum {i}", f"City {i}", "Avaria", f"{i} million")
                for i in range(1, 12)
            )
        )
    )
    data_dir = write_tables(
        tmp_path / "in",
        gazetteer=[(i, f"City {i}", "Avaria", 1000 * i, 0.0, 0.0) for i in range(12)],
    )
    (tmp_path / "titles.txt").write_text("Most_visited\n\n")
    monkeypatch.setattr(
        cli, "Http", lambda user_agent: lambda url: (200, response_body)
    )

    for command in (
        "fetch --titles {0}/titles.txt --archive {0}/archive --user-agent tests",
        "etl --responses {0}/archive --gazetteer {1}/gazetteer.parquet --output {0}/etl",
        "load --warehouse {0}/store --etl-output {0}/etl",
        "train --warehouse {0}/store --model {0}/store --test-share 0.3",
        "evaluate --warehouse {0}/store --model {0}/store --output {0}/evaluation",
        "query prediction_table --data {0}/store --output {0}/predictions",
    ):
        assert footfall(command.format(tmp_path, data_dir)) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/evaluation/metrics").select("n", "r2"),
        [(10, 1.0)],
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions").select(
        "museum_id", "predicted_visitors"
    )
    assert_same_rows(predictions_df, [(i - 1, i * 1_000_000) for i in range(2, 12)])


def test_redirected_title_is_exported_to_csv_with_nearest_place_population(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        api_responses=[
            make_response(4, table(("Salt", "Hamlet", "K", "2 million")), "New"),
            make_response(5, "<p>", "Other"),
        ],
        page_redirects=[(1, "Old", "New", at(0))],
        gazetteer=[(1, "Hamlet", "K", None, 0.0, 0.0), (2, "Town", "K", 900, 0.0, 0.1)],
    )
    (tmp_path / "titles.txt").write_text("Old\n")
    for command in (
        "resolve --titles {0}/titles.txt --redirects {1}/page_redirects.parquet {2} --output {0}/found",
        "etl --responses {0}/found/responses --gazetteer {1}/gazetteer.parquet --nearest-km 20 --output {0}/etl",
        "recover {2} --output {0}/saved",
    ):
        assert (
            footfall(
                command.format(
                    tmp_path, data_dir, f"--responses {data_dir}/api_responses.parquet"
                )
            )
            == 0
        )
    enriched_df = spark.read.csv(f"{tmp_path}/etl/enriched_museums", header=True)
    assert_same_rows(
        enriched_df.select("response_id", "city", "population"),
        [("4", "Hamlet", "900")],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/saved/rows"),
        [(4, 0, "Salt", "Hamlet", "K", "2 million", None)],
    )


def test_lookup_returns_museums_after_merging_duplicate_cities(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        cities=[(1, "Alba", "K", None), (2, "ALBA", "K", None)],
        museums=[(7, "Salt", 5, 2024, 2)],
        gazetteer=[(1, "Alba", "K", 90, 0.0, 0.0)],
        city_requests=[(1, "Alba", "K")],
    )
    for command in (
        "init --warehouse {0}/store --cities {1}/cities.parquet --museums {1}/museums.parquet",
        "unify --warehouse {0}/store --gazetteer {1}/gazetteer.parquet",
        "lookup --warehouse {0}/store --requests {1}/city_requests.parquet --output {0}/answers",
    ):
        assert footfall(command.format(tmp_path, data_dir)) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/answers"),
        [("Alba", "K", None, 7, "Salt", 2024, 5, 90)],
    )


def test_stream_processes_available_data_and_terminates(spark, data_root, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(data_root / "sf0.001" / "enriched_rows.parquet", tmp_path / "inbox")
    assert (
        footfall(f"stream-fit --inbox {tmp_path}/inbox --location {tmp_path}/lines")
        == 0
    )
    expected = run_sql(streams_sql.STREAM_RUNNING_FIT, data_root / "sf0.001")
    assert_same_rows(RunningFit(spark, f"{tmp_path}/lines").current(), expected)


def test_failures_return_nonzero_exit_code(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    (tmp_path / "in" / "api_responses.parquet").write_text("not Parquet")
    input_args = f"--responses {data_dir}/api_responses.parquet --gazetteer {data_dir}/gazetteer.parquet"
    assert footfall(f"bootstrap {input_args} --location {tmp_path}/out") == 1
    assert footfall(f"train --warehouse {tmp_path}/none --model {tmp_path}/model") == 1


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        footfall("query --help")
    assert set(named_queries()) <= set(capsys.readouterr().out.split())
