import random

import pytest

from footfall.config import ListingRules
from footfall.jobs.listings import clean_and_report_tables, split_listings
from footfall.operators.cleaning import clean_rows, parse_visitors
from footfall.operators.frames import MissingColumnsError
from footfall.operators.headers import UnusableHeadersError, standardize_columns
from footfall.plans import listings
from tests import by_hand
from tests.awkward import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    read_stored_rows,
    collect_tuples,
)

CELLS = {
    "2,825,000": (2_825_000, 2024),
    "[3]8,700,000[12]": (8_700_000, 2024),
    "2,000,000 (2023)": (2_000_000, 2023),
    "1.3 million": (1_300_000, 2024),
    "2,5 million [in 2023]": (2_500_000, 2024),
    "4.1 million": (4_099_999, 2024),
    "3 MILLION": (3_000_000, 2024),
    "1,250,000 million": (None, 2024),
    "2.825.000 (2021)": (None, 2021),
    "2 825 000": (2, 2024),
    "approx. 3,000,000": (None, 2024),
    "(2024) 3,000,000": (2024, 2024),
    "3,000,000 (2023/24)": (3_000_000, 2024),
    "-3,000,000.": (3_000_000, 2024),
    "1.2 billion": (1, 2024),
    "9223372036854775807": (None, 2024),
    "9" * 400: (None, 2024),
    "٣٣٣": (None, 2024),
    "": (None, 2024),
    None: (None, 2024),
}


def test_parses_visitor_count_and_year(spark):
    parsed_df = parse_visitors(
        make_df(spark, [(cell,) for cell in CELLS], "visitors string")
    )
    assert_same_rows(parsed_df, [(cell, *expected) for cell, expected in CELLS.items()])


def test_parsing_random_cells_matches_reference(spark):
    rng = random.Random(3)
    tokens = [
        "1",
        "25",
        "000",
        "2023",
        ",",
        ".",
        "(",
        ")",
        "[",
        "]",
        " ",
        "\n",
        "Million",
        "-",
        "e",
        "(2020)",
        "[7]",
    ]
    cells = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(5000)}
    parsed_df = parse_visitors(
        make_df(spark, [(cell,) for cell in cells], "visitors string")
    )
    assert_same_rows(parsed_df, [(cell, *by_hand.visitors(cell)) for cell in cells])


def test_year_and_threshold_are_configurable(spark):
    rows = [
        ("A", "\xa0Alba[1] ", " Avaria[2]", cell)
        for cell in ("101", "100", "500 (2024)", "500 (2019)")
    ]
    raw_df = make_df(
        spark,
        rows,
        "name string, city string, country string, `Visitors in 2019` string",
    )
    rules = ListingRules(year=2019, min_visitors=100)
    assert_same_rows(
        clean_rows(standardize_columns(raw_df, rules), rules),
        [
            ("A", "Alba", " Avaria[2]", 101, 2019),
            ("A", "Alba", " Avaria[2]", 500, 2019),
        ],
    )


def test_cleans_flat_table_with_nonstandard_headers(spark):
    raw_df = make_df(
        spark,
        [(7, "x", 2_825_000, "Salt Museum", "Alba[1]")],
        "a int, b string, c bigint, d string, e string",
    )
    raw_df = raw_df.toDF(
        "file_name", "No. of `rooms`", "visitors_in_2024", "Museum Name", "  City  "
    )
    cleaned_df = clean_rows(
        standardize_columns(raw_df, keep=["file_name"]), keep=["file_name"]
    )
    assert collect_tuples(cleaned_df) == [
        (7, "Salt Museum", "Alba", None, 2_825_000, 2024)
    ]


@pytest.mark.parametrize(
    ("headers", "problem"),
    [
        (("Name", "Visitor total"), "NO_VISITOR_COLUMN"),
        (("City name", "Visitors"), "AMBIGUOUS"),
    ],
)
def test_rejects_unusable_headers(spark, headers, problem):
    with pytest.raises(UnusableHeadersError, match=problem):
        standardize_columns(make_df(spark, [], "a string, b string").toDF(*headers))


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match=r"\['country', 'visitors'\]"):
        clean_rows(make_df(spark, [], "name string, city string"))


def test_valid_and_rejected_rows_are_written_separately_and_overwritten_on_rerun(
    spark, tmp_path
):
    def make_raw_df(*cells):
        return make_df(
            spark,
            [(i, "P", at(0), "N", "C", "K", cell) for i, cell in enumerate(cells)],
            "raw_museums",
        )

    split_listings(make_raw_df(*["9 million", "9"] * 5), str(tmp_path))
    valid_df, rejected_df = split_listings(
        make_raw_df("1,250,001", "1,250,000", "none", "none (2020)"), str(tmp_path)
    )
    assert collect_tuples(valid_df.select("row_ord")) == [(0,)]
    assert_same_rows(
        rejected_df.select("row_ord", "reason"),
        [(1, "BELOW_THRESHOLD"), (2, "UNPARSED"), (3, "OTHER_YEAR")],
    )


def test_unusable_and_incomplete_tables_are_reported(spark, tmp_path):
    headers = [
        ["Name", "City", "Country", "Visitors"],
        ["Name", "Town", "Land", "Visitors"],
        ["Name", "City", "Country"],
    ]
    tables = [
        (i, "P", at(0), names, [["N", "C", "K", "2 million"]])
        for i, names in enumerate(headers)
    ]
    cleaned_df = clean_and_report_tables(
        make_df(spark, tables, "scraped_tables"), str(tmp_path)
    )
    assert_same_rows(
        cleaned_df,
        [
            (0, 0, "N", "C", "K", 2_000_000, 2024),
            (1, 0, "N", None, None, 2_000_000, 2024),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table_problems").select(
            "table_id", "status", "missing_columns"
        ),
        [(1, "OK", ["city", "country"]), (2, "NO_VISITOR_COLUMN", ["visitors"])],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_coverage_estimates_are_close_to_exact_counts(
    spark, large_cluster, data_root, tmp_path, tables
):
    data_dir = (
        str(data_root / "sf0.1")
        if tables == "sample"
        else write_edge_case_tables(tmp_path)
    )
    keys_by_day = {}
    for _, _, scraped_at, *museum_key, _ in read_stored_rows(data_dir, "raw_museums"):
        keys_by_day.setdefault(scraped_at.date(), []).append(tuple(museum_key))
    coverage_rows = sorted(
        collect_tuples(listings.approx_scrape_coverage(spark, data_dir))
    )
    assert [row[:2] for row in coverage_rows] == sorted(
        (day, len(keys)) for day, keys in keys_by_day.items()
    )
    all_museums, all_cities = set(), set()
    for day, _, *estimates in coverage_rows:
        museums, cities = (
            {key[start:] for key in keys_by_day[day] if None not in key[start:]}
            for start in (0, 1)
        )
        all_museums |= museums
        all_cities |= cities
        assert estimates == pytest.approx(
            list(map(len, (museums, cities, all_museums, all_cities))), rel=0.03, abs=1
        )
