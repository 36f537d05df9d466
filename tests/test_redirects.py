import math
import random

import pytest

from footfall.jobs.stored_pages import resolve_pages
from footfall.operators import redirects
from footfall.operators.extraction import parse_and_validate_pages
from footfall.operators.redirects import follow_redirects
from tests.pages import make_response, table
from tests.support import assert_same_rows, at, make_df, collect_tuples

REDIRECT_SCHEMA = "page_title string, target_title string"


def resolve_redirect_reference(targets, title):
    seen = set()
    while title in targets and title not in seen:
        seen.add(title)
        title = targets[title]
    return (None, None) if title in seen else (title, len(seen))


@pytest.fixture
def passes(monkeypatch):
    """Capture the optimized plan of each redirect resolution pass."""
    plans, materialize = [], redirects.materialize

    def materialize_spy(df, label):
        if label == "jumps":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(redirects, "materialize", materialize_spy)
    return plans


def test_chains_cycles_and_hot_target_match_reference_in_logarithmic_passes(
    spark, large_cluster, passes
):
    rng = random.Random(0)
    targets = {f"chain {n}": f"chain {n + 1}" for n in range(1000)}
    targets |= {
        f"ring {size}.{n}": f"ring {size}.{(n + 1) % size}"
        for size in (1, 2, 64, 301)
        for n in range(size)
    }
    targets |= {f"tail {n}": f"tail {n - 1}" if n else "ring 2.0" for n in range(1500)}
    targets |= {f"side {n}": rng.choice([*targets, "page"]) for n in range(300)}
    targets |= {f"alias {n}": "chain 7" for n in range(2000)}
    resolved_df = follow_redirects(make_df(spark, targets.items(), REDIRECT_SCHEMA))
    assert_same_rows(
        resolved_df,
        [(title, *resolve_redirect_reference(targets, title)) for title in targets],
    )
    assert len(passes) == math.ceil(math.log2(1000)) + 1 and "_salt" in passes[0]


def test_cycle_only_input_takes_one_pass(spark, passes):
    cycle = [(str(n), str((n + 1) % 5000)) for n in range(5000)]
    assert (
        follow_redirects(make_df(spark, cycle, REDIRECT_SCHEMA))
        .where("hops IS NULL")
        .count()
        == 5000
        and len(passes) == 1
    )


def test_titles_resolve_to_latest_valid_response(spark, either_scale, tmp_path):
    redirect_log = [
        (1, "Old", "Older target", at(1)),
        (2, "Old", "Moved", at(1)),
        (9, "Old", "Stored late", at(0)),
        (3, "Moved", "", at(0)),
        (4, "Lifted", "Moved", at(0)),
        (5, "Lifted", None, at(2)),
        (6, "Self", "Self", at(0)),
        (7, "Into", "Self", at(0)),
        (8, "Case", "lifted", at(0)),
    ]
    museum_table = table(("Salt Museum", "Alba", "Avaria", "2,000,000"))
    responses = [
        make_response(1, museum_table, "Moved"),
        make_response(8, museum_table, "", hour=1),
        make_response(2, museum_table, "", hour=2),
        make_response(3, museum_table, "", hour=2),
        make_response(4, museum_table, "", hour=3, status=503),
        make_response(5, museum_table, "Lifted"),
        make_response(6, "", "Blank"),
        make_response(7, museum_table, "Not asked for"),
    ]
    requested_titles = [
        (title,)
        for title in (
            "Old",
            "Old",
            "Moved",
            "Lifted",
            "Self",
            "Into",
            "Case",
            "Blank",
            "Unknown",
            None,
        )
    ]
    inputs = zip(
        (requested_titles, redirect_log, responses),
        ("page_title string", "page_redirects", "api_responses"),
    )
    result = resolve_pages(
        *(make_df(spark, *rows_and_schema) for rows_and_schema in inputs), str(tmp_path)
    )
    expected_resolved = [
        ("Old", "", 2, "OK", 3),
        ("Moved", "", 1, "OK", 3),
        ("Lifted", "Lifted", 0, "OK", 5),
    ]
    expected_unresolved = [
        ("Self", None, None, "LOOP"),
        ("Into", None, None, "LOOP"),
        ("Case", "lifted", 1, "NO_PAGE"),
        ("Blank", "Blank", 0, "NO_PAGE"),
        ("Unknown", "Unknown", 0, "NO_PAGE"),
    ]
    assert_same_rows(
        result.titles, expected_resolved + [(*row, None) for row in expected_unresolved]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/unresolved_titles"), expected_unresolved
    )
    extracted_df = parse_and_validate_pages(result.responses).select(
        "response_id", "name"
    )
    assert sorted(collect_tuples(extracted_df)) == [
        (3, "Salt Museum"),
        (5, "Salt Museum"),
    ]
