"""Test queries against hand-calculated results on small synthetic datasets with ties, nulls and boundary values."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans.catalog import named_queries
from tests.support import assert_same_rows, at, write_tables

M = 1_000_000


def listings(*rows):
    return {
        "raw_museums": [
            (n, page, at(0), name, city, "K", cell)
            for n, (page, name, city, cell) in enumerate(rows)
        ]
    }


def places(*rows):
    return {
        "gazetteer": [
            (n, city, "K", population, latitude, 0.0)
            for n, (city, population, latitude) in enumerate(rows)
        ]
    }


def make_scraped_tables(*rows):
    return {
        "scraped_tables": [
            (table_id, "Page", at(hour), headers, body)
            for table_id, hour, headers, body in rows
        ]
    }


VISITOR_CELL_TABLES = listings(
    ("P", "Salt", "Alba", "3,000,000[4]"),
    ("P", "Salt", "Alba", "3,000,000"),
    ("P", "Salt", "Alba", "1,250,001"),
    ("P", "Ink", "Alba", "1,250,000"),
    ("Q", "Ink", "Alba", "2 Million (2023)"),
    ("Q", "Ink", "Alba", None),
)

# The (population, visitors) pairs are (1, 10), (2, 30), (3, 20) and (4, 40), with regression line y = 5 + 8x.
# Eger has a null population, and museum 6 has no matching city.
WAREHOUSE_TABLES = {
    "cities": [
        (1, "Alba", "K", 1),
        (2, "Brno", "K", 2),
        (3, "Cork", "L", 3),
        (4, "", "L", 4),
        (5, "Eger", "L", None),
    ],
    "museums": [
        (n, "M", count, 2024, n)
        for n, count in enumerate([10, 30, 20, 40, 40, 99], start=1)
    ],
    "saved_models": [(7, at(0), -15.0, 10.0), (8, at(0), math.nan, 1.0)],
}

VISITOR_HISTORY_TABLES = {
    "museums": [
        (1, "Rising", 10, 2020, 1),
        (2, "Rising", 20, 2021, 1),
        (3, "Rising", 40, 2023, 1),
        (4, "Falling", 90, 2020, 1),
        (5, "Falling", 20, 2021, 1),
        (6, "Falling", 0, 2022, 1),
        (7, "Falling", 3, 2023, 1),
        (8, "Young", 5, 2021, 2),
    ]
}

LOAD_INPUT_TABLES = {
    "cities": [(1, "Alba", "K", 5), (2, "Alba", "K", None)],
    "museums": [
        (1, "Salt", 100, 2024, 1),
        (2, "Lost", 1, 2024, 9),
        (3, "Lost", 2, 2024, 9),
    ],
    "enriched_rows": [
        (1, 1, at(1), "Salt", "Alba", "K", 100, 2024, 50),
        (2, 1, at(0), "Ink", "Brno", "K", 7, 2024, None),
        (2, 1, at(0), "Ink", "Brno", "K", 7, 2024, None),
        (3, 2, at(3), "Salt", "Alba", "K", 101, 2024, 99),
        (4, 2, at(3), None, "Alba", "K", 1, 2024, 60),
        (5, 2, at(2), "Ink", "Brno", "K", 7, 2024, 8),
        (6, 2, at(9), "Maps", "Alba", "K", None, 2024, 50),
        (7, 2, at(4), "Maps", "Alba", "K", 3, 2024, 0),
        (8, 2, at(5), "Kites", "Alba", "K", 3, None, 60),
    ],
}

HEADERS = ["Name", "City", "Country", "Visitors"]

EXAMPLES = {
    "cleaning_funnel": (
        VISITOR_CELL_TABLES,
        [("P", 4, 0, 4, 3), ("Q", 2, 2, 0, 0), (None, 6, 2, 4, 3)],
    ),
    "conflicting_visitor_counts": (
        VISITOR_CELL_TABLES,
        [("Salt", "Alba", "K", 3, 2, 1_250_001, 3 * M, 3 * M, 1_250_001, 1)],
    ),
    "visitor_cell_shapes": (
        VISITOR_CELL_TABLES,
        [
            ("9,9,9", 4, 0, 1_250_000, 3 * M, "3,000,000[4]"),
            ("9 million (9)", 1, 0, 2 * M, 2 * M, "2 Million (2023)"),
            ("", 1, 1, None, None, None),
        ],
    ),
    "header_drift": (
        make_scraped_tables(
            (9, 0, ["Name", "Visitors"], []),
            (1, 1, [" NAME", "visitors"], []),
            (2, 1, ["Visitors", "Name"], []),
            (3, 2, ["Name", "Guests", "City"], []),
        ),
        [
            (2, "Page", 1, [], [], "OK", "OK"),
            (3, "Page", 2, ["city", "guests"], ["visitors"], "OK", "NO_VISITOR_COLUMN"),
        ],
    ),
    "listing_changes": (
        make_scraped_tables(
            (
                1,
                0,
                HEADERS,
                [["Salt", None, "K", "2000000"], ["Ink", "A", "K", "3000000"]],
            ),
            (2, 1, ["Name"], [["Unusable"]]),
            (
                3,
                2,
                HEADERS,
                [["Salt", None, "K", n] for n in ("4000000", "2000000")]
                + [["Maps", "A", "K", "5000000"]],
            ),
        ),
        [
            (3, "Salt", None, "K", "CHANGED", 2 * M, 4 * M),
            (3, "Ink", "A", "K", "REMOVED", 3 * M, None),
            (3, "Maps", "A", "K", "ADDED", None, 5 * M),
        ],
    ),
    "load_counts": (LOAD_INPUT_TABLES, [(1, 2, 0, 1, 1, 1, 0), (2, 6, 3, 0, 1, 1, 1)]),
    "constraint_violations": (
        LOAD_INPUT_TABLES,
        [
            (table, rule, violations)
            for table, counts in {
                "cities": (0, 0, 1),
                "museums": (0, 0, 1, 2),
                "enriched_rows": (3, 1, 4, 3),
            }.items()
            for rule, violations in zip(
                ("not_null", "primary_key", "unique", "foreign_key"), counts
            )
        ],
    ),
    "city_population_history": (
        LOAD_INPUT_TABLES,
        [
            ("Alba", "K", 1, 50, at(1), at(3)),
            ("Alba", "K", 2, 60, at(3), at(9)),
            ("Alba", "K", 3, 50, at(9), None),
            ("Brno", "K", 1, 8, at(2), None),
        ],
    ),
    "population_as_of": (
        LOAD_INPUT_TABLES,
        [(2, "Brno", "K", None, None), (7, "Alba", "K", 60, at(3))],
    ),
    "load_into_database": (
        LOAD_INPUT_TABLES,
        [
            (1, "Salt", 100, 2024, 1, "Alba", "K", 5, False),
            (2, "Ink", 7, 2024, 2, "Brno", "K", None, True),
            (3, "Maps", 3, 2024, 1, "Alba", "K", 5, True),
        ],
    ),
    "warehouse_key_lookup": (
        LOAD_INPUT_TABLES
        | {
            "museums": [
                (1, "Salt", 100, 2024, 1),
                (2, "Salt", 90, 2020, 2),
                (3, "Lost", 1, 2024, 9),
            ]
        },
        [
            ("Alba", "K", 2024, 1, "Salt", 2024, 100, 5),
            ("Alba", "K", None, 1, "Salt", 2024, 100, 5),
            ("Alba", "K", None, 2, "Salt", 2020, 90, None),
            ("Brno", "K", 2024, None, None, None, None, None),
        ],
    ),
    "merge_duplicate_cities": (
        places(("Alba", 500, 0.0), ("Ely", 20, 0.0), ("Brno", 0, 0.0))
        | {
            "cities": [
                (1, "Ely, ALBA", "K", None),
                (2, "Alba", "K", 7),
                (3, "Ely", "K", 1),
                (4, "Brno", "K", 9),
            ],
            "museums": [
                (n, "M", 10 * n, 2024, city_id)
                for n, city_id in enumerate([2, 1, 3, 4, 99], start=1)
            ],
        },
        [
            (1, "M", 10, 2024, 1, "Ely, ALBA", "K", 500, 2),
            (3, "M", 30, 2024, 3, "Ely", "K", 20, 1),
            (4, "M", 40, 2024, 4, "Brno", "K", 9, 1),
            (5, "M", 50, 2024, 99, None, None, None, 1),
        ],
    ),
    "live_population_search": (
        {
            "city_requests": [
                (1, "NYC", "US "),
                (2, "nyc, Gone, NYC", "us"),
                (3, "Gone", "US"),
                (4, ",", "US"),
                (5, None, "US"),
            ],
            "search_replies": [
                (reply_id, query, at(reply_id), ok, text, 8 * M)
                for reply_id, query, ok, text in [
                    *[
                        (n, "NYC, US", False, "quota used up")
                        for n in (1, 1, 2, 3, 4, 6)
                    ],
                    (5, "nyc, us", None, "quota used up"),
                    (7, "nyc, US", True, None),
                    (8, "nyc, US", False, "quota used up"),
                    (9, "gone, us", False, "no such place"),
                    (10, "gone, us", False, "quota used up"),
                ]
            ],
        },
        [
            ("NYC", "US ", 1, "OK", 8 * M, "NYC", 7),
            ("nyc, Gone, NYC", "us", 3, "OK", 8 * M, "nyc", 11),
            ("Gone", "US", 1, "FETCH_ERROR", None, None, 4),
            (",", "US", 0, "NO_DATA_FOR_COMPOUND_CITY", None, None, 0),
        ],
    ),
    "feature_profile": (
        WAREHOUSE_TABLES,
        [
            ("population", "bigint", 4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4),
            (
                "visitors_count",
                "bigint",
                4,
                25.0,
                math.sqrt(500 / 3),
                10,
                17.5,
                25.0,
                32.5,
                40,
            ),
        ],
    ),
    "padded_ranges": (WAREHOUSE_TABLES, [(0.7, 4.3, 7.0, 43.0)]),
    "fit_line": (
        WAREHOUSE_TABLES,
        [(1, 1, 0.0), (2, 2, 5.0), (3, 3, 15.0), (4, 4, 25.0)],
    ),
    "residual_bands": (
        WAREHOUSE_TABLES,
        [
            (band, 1, prediction, prediction, residual, None, residual)
            for band, prediction, residual in [
                (1, 0.0, 10.0),
                (3, 5.0, 25.0),
                (6, 15.0, 5.0),
                (8, 25.0, 15.0),
            ]
        ],
    ),
    "fit_by_country": (
        WAREHOUSE_TABLES,
        [
            ("K", 2, -10.0, 20.0, 1.0, "Good"),
            ("L", 2, -40.0, 20.0, 1.0, "Good"),
            (None, 4, 5.0, 8.0, 0.64, "Moderate"),
        ],
    ),
    "city_total_fit": (
        WAREHOUSE_TABLES
        | {
            "museums": [
                *WAREHOUSE_TABLES["museums"],
                (7, "Second", 10, 2024, 3),
                (8, "Alone", 1, 2023, 1),
            ]
        },
        [(2024, 4, 5.0, 9.0, 405 / 475)],
    ),
    "attendance_rollup": (
        WAREHOUSE_TABLES,
        [
            (2024, "CITY", "K", "Alba", 1, 10, 1, 10.0),
            (2024, "CITY", "K", "Brno", 1, 30, 2, 15.0),
            (2024, "CITY", "L", "Cork", 1, 20, 3, 20 / 3),
            (2024, "CITY", "L", "", 1, 40, 4, 10.0),
            (2024, "CITY", "L", "Eger", 1, 40, None, None),
            (2024, "COUNTRY", "K", None, 2, 40, 3, 40 / 3),
            (2024, "COUNTRY", "L", None, 3, 100, 7, 60 / 7),
            (2024, "WORLD", None, None, 5, 140, 10, 10.0),
        ],
    ),
    "top_museums_per_country": (
        WAREHOUSE_TABLES
        | {
            "museums": [(n, "M", 10 if n < 12 else 90, 2024, 1) for n in range(1, 13)]
            + [(13, "M", 0, 2024, 5)]
        },
        [
            ("K", 2024, 1, 12, "M", "Alba", 90, 0.45),
            *[("K", 2024, n + 1, n, "M", "Alba", 10, 0.05) for n in range(1, 10)],
            ("L", 2024, 1, 13, "M", "Eger", 0, None),
        ],
    ),
    "population_correlation": (
        WAREHOUSE_TABLES
        | {
            "museums": [
                (1, "M", 1, 2024, 1),
                (2, "M", 4, 2024, 2),
                (3, "M", 4, 2024, 4),
                (4, "M", 0, 2024, 3),
                (5, "M", 9, 2023, 1),
            ]
        },
        [
            (2024, 3, 2 / math.sqrt(7), math.sqrt(3) / 2, math.sqrt(3) / 2, 1.0),
            (2023, 1, None, None, None, None),
        ],
    ),
    "museum_year_ranking": (
        VISITOR_HISTORY_TABLES,
        [
            (1, 2020, 10, 2, None, None, None),
            (2, 2021, 20, 1, 10, 2, 1.0),
            (3, 2023, 40, 1, None, None, None),
            (4, 2020, 90, 1, None, None, None),
            (5, 2021, 20, 1, 90, 1, -7 / 9),
            (6, 2022, 0, 1, 20, 1, -1.0),
            (7, 2023, 3, 2, 0, 1, None),
            (8, 2021, 5, 3, None, None, None),
        ],
    ),
    "visitor_trend_forecast": (
        VISITOR_HISTORY_TABLES,
        [(1, "Rising", 3, 2024, 40, 50.0), (1, "Falling", 4, 2024, 3, 0.0)],
    ),
    "suspect_visitor_counts": (
        {
            "museums": [
                (n, "M", count, 2015 + n, 1)
                for n, count in enumerate([100, 0, 500, 19, 1000, 100, 100])
            ]
        },
        [(3, "M", 1, 2018, 19, 100.0, 0.19), (4, "M", 1, 2019, 1000, 100.0, 10.0)],
    ),
    "metro_groups": (
        listings(
            *(
                ("P", "M", city, "2 million")
                for city in (
                    "Brno, Alba",
                    "Brno, Cork",
                    "Cork, Nowhere",
                    "Nowhere, Ely",
                )
            )
        )
        | places(("Alba", 5, 0.0), ("Brno", 1, 0.0), ("Cork", 5, 0.0), ("Ely", 2, 0.0)),
        [
            *[(city, "k", "alba", 3, 11) for city in ("alba", "brno", "cork")],
            ("ely", "k", "ely", 1, 2),
        ],
    ),
    "raw_population_fit": (
        listings(
            *(
                ("P", "M", city, f"{n} million")
                for city, n in [
                    ("Alba", 2),
                    ("Alba", 4),
                    ("Brno", 6),
                    ("Ely", 9),
                    ("Brno", 1),
                ]
            )
        )
        | places(("Alba", 100, 0.0), ("Brno", 200, 0.0)),
        [(3, 0.0, 30_000.0, 0.75)],
    ),
    # 0.1 degrees of latitude is about 11 km, so Ely is in Alba's metro area and Fano is outside both metro areas.
    "metro_population_fit": (
        listings(("P", "M", "Alba", "5 million"), ("P", "M", "Brno", "2 million"))
        | places(
            ("Alba", 100, 0.0),
            ("Ely", 400, 0.1),
            ("Fano", 900, -0.2),
            ("Brno", 200, 9.0),
        ),
        [
            ("city_population", 2, 8e6, -30_000.0, 1.0),
            ("metro_population", 2, 0.0, 10_000.0, 1.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently to save time and return their futures, keyed by query name."""

    def run_query(name, data_dir):
        return named_queries()[name](
            spark, write_tables(data_dir, **EXAMPLES[name][0])
        ).toArrow()

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in selected_queries
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
