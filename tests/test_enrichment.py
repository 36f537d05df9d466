import io
import json
import time
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from footfall.config import AliasRule, CallPolicy
from footfall.jobs.listings import report_enrichment
from footfall.jobs.services import PopulationCache, ResponseArchive, search_cities
from footfall.operators import enrichment, fetching, geocoding
from footfall.sources.web import Http, GeoNamesClient, WikiClient
from tests.support import assert_same_rows, at, make_df, collect_tuples

CITY = "city string, country string"
NO_WAIT_POLICY = CallPolicy(wait_seconds=0)

PLACES = [
    ("Lyon", "France", 500_000),
    (" LYON\xa0", "france", 400),
    ("Paris", "France", 2_000_000),
    ("Twin", "France", 2_000_000),
    ("Void", "France", 0),
    ("Rome", "Italy", 2_800_000),
    ("London", "United Kingdom", 9_000_000),
    ("Lyon, Void", "France", 7),
    (None, "France", 5),
]
EXPECTED_RESOLVED_CITIES = [
    ("Lyon", "France", 1, "OK", 500_000, "Lyon"),
    ("Vatican City", "Vatican City", 1, "OK", 2_800_000, "Rome"),
    ("Vatican City, Rome", "Italy", 2, "OK", 2_800_000, "Rome"),
    ("South Kensington, London", "UK", 1, "OK", 9_000_000, "London"),
    ("Nowhere, Lyon, twin ,Paris", "France", 4, "OK", 2_000_000, "twin"),
    ("Lyon, Void", "France", 2, "OK", 500_000, "Lyon"),
    ("Void", "France", 1, "NO_DATA_FOR_CITY", None, None),
    ("Lyon", "Italy", 1, "FETCH_ERROR", None, None),
    ("Void, Nowhere", "France", 2, "NO_DATA_FOR_COMPOUND_CITY", None, None),
    (" , ", "France", 0, "NO_DATA_FOR_COMPOUND_CITY", None, None),
    ("", "France", 0, "NO_DATA_FOR_COMPOUND_CITY", None, None),
    ("South Kensington, London", None, 1, None, None, None),
    (None, "France", 0, None, None, None),
]


@pytest.fixture
def lookup(spark):
    return enrichment.gazetteer_lookup(
        make_df(
            spark, [(i, *row, 0.0, 0.0) for i, row in enumerate(PLACES)], "gazetteer"
        )
    )


def test_cities_resolve_to_most_populous_matched_part(spark, either_scale, lookup):
    assert_same_rows(
        enrichment.resolve_cities(
            make_df(spark, [row[:2] for row in EXPECTED_RESOLVED_CITIES], CITY), lookup
        ),
        EXPECTED_RESOLVED_CITIES,
    )


@pytest.mark.parametrize(
    ("aliases", "population"),
    [([], None), ([AliasRule(("LUG",), (), "Lyon", "France")], 500_000)],
)
def test_alias_rules_are_configurable(spark, lookup, aliases, population):
    enriched = enrichment.enrich(
        make_df(spark, [("Lugdunum", "Gaul")], CITY), lookup, aliases
    )
    assert collect_tuples(enriched.rows) == [("Lugdunum", "Gaul", population)]


def test_enrichment_preserves_rows_and_reports_missing_populations(
    spark, lookup, tmp_path
):
    enriched = enrichment.enrich(
        make_df(spark, [row[:2] for row in EXPECTED_RESOLVED_CITIES] * 2, CITY), lookup
    )
    assert_same_rows(
        enriched.rows, [(*row[:2], row[4]) for row in EXPECTED_RESOLVED_CITIES] * 2
    )
    counts = report_enrichment(enriched, str(tmp_path))
    assert (counts["valid_rows"], counts["failed_rows"], counts["keyless_rows"]) == (
        12,
        10,
        4,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/missing_population"),
        [(*row[:2], row[3], 2) for row in EXPECTED_RESOLVED_CITIES if not row[4]],
    )


def test_missing_key_column_is_logged_and_yields_null_population(spark, lookup, caplog):
    assert collect_tuples(
        enrichment.enrich(make_df(spark, [("Lyon",)], "city string"), lookup).rows
    ) == [("Lyon", None)]
    assert "['country']" in caplog.text


def make_fake_resolver(log_dir: Path):
    """Return a fake resolver that logs each call's timestamp under ``log_dir``.

    The city name encodes the response sequence: "no-yes" fails once, then succeeds.
    """

    def resolve(*names):
        city = names[0].partition(",")[0]
        with open(log_dir / city, "a") as call_log:
            print(time.time(), file=call_log)
        outcome = city.split("-")[len((log_dir / city).read_text().split()) - 1]
        if outcome == "raise":
            raise ConnectionError("reset")
        return {
            "ok": outcome != "no",
            "population": {"yes": 1_234_567, "no": 99, "zero": 0, "junk": "many"}[
                outcome
            ],
        }

    return resolve


def read_call_times(log_dir: Path) -> dict[str, list[float]]:
    return {
        log.name: list(map(float, log.read_text().split())) for log in log_dir.iterdir()
    }


def test_lookup_retries_failures_without_redundant_calls(spark, tmp_path):
    expected = [
        ("yes", "K", 1, "OK", 1_234_567),
        ("zero-yes", "K", 1, "NO_DATA_FOR_CITY", None),
        ("junk-yes", "K", 2, "OK", 1_234_567),
        ("raise-no-yes", "K", 3, "OK", 1_234_567),
        ("no-raise-no-yes", "K", 3, "FETCH_ERROR", None),
    ]
    service = geocoding.resolver_service(make_fake_resolver(tmp_path), NO_WAIT_POLICY)
    results_df = geocoding.look_up_populations(
        make_df(spark, [row[:2] for row in expected] * 3, CITY), service, NO_WAIT_POLICY
    )
    assert_same_rows(results_df.drop("message"), expected)
    assert results_df.count() == len(expected)
    assert {city: len(times) for city, times in read_call_times(tmp_path).items()} == {
        row[0]: row[2] for row in expected
    }


def test_max_attempts_and_retry_delay_are_configurable(spark, tmp_path):
    policy = CallPolicy(attempts=2, wait_seconds=1.5, concurrency=1)
    service = geocoding.resolver_service(make_fake_resolver(tmp_path), policy)
    results_df = geocoding.look_up_populations(
        make_df(spark, [("no-no-yes", "K")], CITY), service, policy
    )
    assert collect_tuples(results_df.select("attempts", "status", "population")) == [
        (2, "FETCH_ERROR", None)
    ]
    first_call_time, second_call_time = read_call_times(tmp_path)["no-no-yes"]
    assert second_call_time - first_call_time >= 1.5


def test_calls_are_rate_limited(spark, tmp_path):
    policy = CallPolicy(concurrency=2, calls_per_hour=10 * 3600)
    service = geocoding.resolver_service(make_fake_resolver(tmp_path), policy)
    geocoding.look_up_populations(
        make_df(spark, [(f"yes-{i}", "K") for i in range(12)], CITY), service, policy
    )
    call_times = sorted(
        timestamp for times in read_call_times(tmp_path).values() for timestamp in times
    )
    assert len(call_times) == 12 and all(
        later - earlier > 0.15 for earlier, later in zip(call_times, call_times[2:])
    )


def test_enrichment_calls_service_once_per_place(spark, tmp_path):
    lookup = geocoding.service_lookup(
        geocoding.resolver_service(make_fake_resolver(tmp_path), NO_WAIT_POLICY),
        NO_WAIT_POLICY,
    )
    rows = [
        ("yes", "K", 1_234_567),
        ("zero, yes", "K", 1_234_567),
        ("zero", "K", None),
        (None, "K", None),
    ] * 2
    assert_same_rows(
        enrichment.enrich(make_df(spark, [row[:2] for row in rows], CITY), lookup).rows,
        rows,
    )
    assert {city: len(times) for city, times in read_call_times(tmp_path).items()} == {
        "yes": 1,
        "zero": 1,
    }


def test_geonames_client_sends_free_text_query_and_parses_top_match(spark):
    # The username and responses are fake.
    def transport(url):
        query = parse_qs(urlsplit(url).query)
        assert query["username"] == ["someone"]
        responses = {
            "St. Gallen, CH": (200, {"geonames": [{"population": 76_000}]}),
            "Hamlet, CH": (200, {"geonames": [{}]}),
            "Nowhere, CH": (200, {"geonames": []}),
            "Late, CH": (200, {"status": {"message": "database timeout", "value": 13}}),
            "Down, CH": (503, "busy"),
        }
        status, body = responses[query["q"][0]]
        return status, json.dumps(body)

    cities_df = make_df(
        spark,
        [(city, "CH") for city in ("St. Gallen", "Hamlet", "Nowhere", "Late", "Down")],
        CITY,
    )
    service = geocoding.resolver_service(
        GeoNamesClient("someone", transport=transport), NO_WAIT_POLICY
    )
    assert_same_rows(
        geocoding.look_up_populations(cities_df, service, NO_WAIT_POLICY).select(
            "city", "status", "population", "message"
        ),
        [
            ("St. Gallen", "OK", 76_000, None),
            ("Hamlet", "NO_DATA_FOR_CITY", None, None),
            ("Nowhere", "FETCH_ERROR", None, "No such place"),
            ("Late", "FETCH_ERROR", None, "database timeout"),
            ("Down", "FETCH_ERROR", None, "HTTP status 503"),
        ],
    )


def test_exhausted_quota_delays_searches_without_dropping_any(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    # Fake service that returns a quota error for the first eight calls.
    def transport(url):
        with open(call_log_path, "a") as log:
            print(time.time(), file=log)
        if len(call_log_path.read_text().split()) <= 8:
            return 200, json.dumps(
                {"status": {"message": "hourly limit reached", "value": 19}}
            )
        return 200, json.dumps({"geonames": [{"population": 7}] * ("alba" in url)})

    policy = CallPolicy(wait_seconds=0, concurrency=1, quota_wait_seconds=0.2)
    service = geocoding.resolver_service(
        GeoNamesClient("someone", transport=transport), policy
    )
    cities_df = make_df(spark, [("Alba", "K"), (" ALBA", "k"), ("Nowhere", "K")], CITY)
    resolved_df = search_cities(cities_df, service, str(tmp_path), policy).select(
        "city", "population", "n_calls"
    )
    assert_same_rows(
        resolved_df, [("Alba", 7, 5), (" ALBA", 7, 5), ("Nowhere", None, 7)]
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/failed_searches")) == [
        ("nowhere, k", 7, "No such place")
    ]
    call_times = list(map(float, call_log_path.read_text().split()))
    assert len(call_times) == 12 and call_times[1] - call_times[0] >= 0.2


def test_http_transport_sends_user_agent_and_returns_http_error_as_response(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        assert (request.get_header("User-agent"), timeout) == ("tests", 5)
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {},
            io.BytesIO("später".encode()),
        )

    monkeypatch.setattr("footfall.sources.web.urlopen", fake_urlopen)
    assert Http("tests", timeout_seconds=5)("https://wiki.invalid/api") == (
        429,
        "später",
    )


def test_fetched_pages_and_failures_are_archived_under_new_ids(spark, tmp_path):
    def transport(url):
        query = {name: value for name, [value] in parse_qs(urlsplit(url).query).items()}
        title = query.pop("page")
        assert query == {
            "action": "parse",
            "prop": "text",
            "format": "json",
            "redirects": "1",
        }
        return {"Art & Ink": 200, "Busy": 429, "Gone": 404}[title], f"reply to {title}"

    archive = ResponseArchive(spark, str(tmp_path))
    service = fetching.client_service(WikiClient(transport=transport), NO_WAIT_POLICY)
    for titles in (
        ["Gone", "Art & Ink", "Busy", "Silent", "Gone", None],
        ["Art & Ink"],
    ):
        archive.fetch(
            make_df(spark, [(title,) for title in titles], "page_title string"),
            service,
            NO_WAIT_POLICY,
        )
    assert_same_rows(
        archive.responses().dropna(subset="fetched_at").drop("fetched_at", "error"),
        [
            (1, "Art & Ink", 200, "reply to Art & Ink", 1),
            (2, "Busy", 429, "reply to Busy", 3),
            (3, "Gone", 404, "reply to Gone", 1),
            (4, "Silent", None, None, 3),
            (5, "Art & Ink", 200, "reply to Art & Ink", 1),
        ],
    )
    assert collect_tuples(
        archive.responses().select("response_id", "error").dropna()
    ) == [(4, "KeyError('Silent')")]


def test_cache_merges_incremental_response_batches(spark, tmp_path):
    def make_responses_df(*rows):
        return make_df(
            spark,
            [
                (i, city, "K", at(hour), ok, None, population)
                for i, city, hour, ok, population in rows
            ],
            "geocoder_replies",
        )

    cache = PopulationCache(spark, str(tmp_path))
    cache.merge(
        make_responses_df(
            (1, "Alba", 10, True, 100),
            (2, "Brno", 9, True, 200),
            (3, "Eger", 0, True, 300),
        )
    )
    cache.merge(
        make_responses_df(
            (4, " ALBA", 5, True, 1),
            (5, "Brno", 730, False, 2),
            (6, "eger", 20, True, 0),
        )
    )
    cache.merge(make_responses_df((1, "Alba", 10, True, 100)))
    lookup_keys_df = make_df(
        spark,
        [(city, "k") for city in ("Alba", "Brno", "Eger", "Fano")],
        "lookup_city string, lookup_country string",
    )
    assert_same_rows(
        cache.states(lookup_keys_df).drop("country_key"),
        [
            ("alba", "HIT", at(10), 100),
            ("brno", "STALE", at(9), 200),
            ("eger", "HIT", at(20), None),
            ("fano", "MISS", None, None),
        ],
    )
