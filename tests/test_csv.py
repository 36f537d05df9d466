import csv
import io
import random
from itertools import product
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from footfall.functions.numbers import parse_integer
from footfall.plans.warehouse import csv_scan
from footfall.sources.csv import (
    count_records,
    parse_csv_files,
    read_csv_folder,
    write_csv,
)
from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    session_settings,
    read_stored_rows,
    collect_tuples,
)

HEADER = "name,city,country,visitors_count,visitors_year,population"
EDGE_CASE_TEXT = [
    '"',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "\t",
    "#",
    "NA",
    "é",
    "🏛",
    "a",
]

# These files are synthetic, and several are intentionally malformed.
FILES = {
    f'\N{BOM}{HEADER}\r\n\r\n"Ink, ""Paper""\r\nand\\",Alba, Avaria ,81310.0,2024,1.7e+06\r\n\nNA,"",x': None,
    '\nvisitors_year,"city",extra,name,country,visitors_count,name\n2020,Brno,e,first,K,unknown,second\n': None,
    f'{HEADER}\n5" Nails,A,K,1,2,3\n': None,
    f'{HEADER}\n5" Nails,A\nBetween,"A\n""B"""\n7" Discs,A\n': None,
    f"{HEADER}\n": None,
    f'{HEADER}\nA,B,C,1,2,3\n"Cut, off': "ENDS_INSIDE_QUOTES",
    f"{HEADER}\nA,B,C,1,2,3\nA,B,C,1,2,3,\n": "RECORD_LONGER_THAN_HEADER",
    "Name,city,visitors_count,visitors_year\nA,B,1,2\n": "MISSING_COLUMNS: name, country",
    "\n\n": "EMPTY_FILE",
    "": "EMPTY_FILE",
    None: "EMPTY_FILE",
}
RECORDS = [
    (0, 1, 'Ink, "Paper"\r\nand\\', "Alba", " Avaria ", 81310, 2024, 1_700_000),
    (0, 2, None, None, "x", None, None, None),
    (1, 1, "first", "Brno", "K", None, 2020, None),
    (2, 1, '5" Nails', "A", "K", 1, 2, 3),
    (3, 1, '5" Nails', "A", None, None, None, None),
    (3, 2, "Between", 'A\n"B"', None, None, None, None),
    (3, 3, '7" Discs', "A", None, None, None, None),
]


def make_csv_files_df(spark, texts):
    return make_df(
        spark,
        [(file_id, at(0), text) for file_id, text in enumerate(texts)],
        "csv_files",
    )


def generate_csv_files(n_files):
    rng = random.Random(4)
    for _ in range(n_files):
        header = rng.sample(HEADER.split(","), 6)
        buffer = io.StringIO()
        rows = [
            [
                rng.choice(["12", " 1e3", "".join(rng.choices(EDGE_CASE_TEXT, k=3))])
                for _ in range(rng.choice([2, 6, 6]))
            ]
            for _ in range(rng.randrange(6))
        ]
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([0, 0, csv.QUOTE_ALL]),
        )
        writer.writerows([header, *rows])
        yield buffer.getvalue()[: rng.choice([None, None, rng.randrange(200)])]


def generate_malformed_csv_files(n_files):
    rng = random.Random(5)
    return (
        f"{HEADER}\n" + "".join(rng.choices(['"', '"', "a", ",", "\n", "\r\n"], k=40))
        for _ in range(n_files)
    )


def test_files_are_fully_parsed_or_rejected_with_reason(spark):
    result = parse_csv_files(make_csv_files_df(spark, FILES))
    assert_same_rows(result.records, RECORDS)
    assert_same_rows(
        result.rejected_files,
        [(i, reason) for i, reason in enumerate(FILES.values()) if reason],
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 150, 0], ids=["whole", "mixed", "in splits"]
)
def test_read_csv_folder_matches_parse_csv_files(
    spark, large_cluster, tmp_path, whole_file_bytes
):
    texts = [text for text in FILES if text is not None] + [
        *generate_csv_files(25),
        *generate_malformed_csv_files(25),
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.é 50%.csv").write_bytes(text.encode())
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        result = read_csv_folder(
            spark, str(tmp_path), whole_file_bytes=whole_file_bytes
        )
    for actual_df, expected_df in zip(
        result, parse_csv_files(make_csv_files_df(spark, texts))
    ):
        rows_with_file_id = [
            (int(Path(path).name.partition(".")[0]), *rest)
            for path, *rest in collect_tuples(actual_df)
        ]
        assert_same_rows(rows_with_file_id, expected_df)


def test_parsing_random_files_matches_reference(spark):
    texts = [
        *generate_csv_files(400),
        f'{HEADER}\n"{"long, " * 20_000}",A,K,1,2,3\n' + "A,B,C,1,2,3\n" * 20_000,
    ]
    files_df = make_csv_files_df(spark, texts)
    assert_same_rows(
        parse_csv_files(files_df).records,
        by_hand.parse_csv_records(collect_tuples(files_df)),
    )


def test_parsing_sample_files_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        csv_scan(spark, data_dir),
        by_hand.parse_csv_records(read_stored_rows(data_dir, "csv_files")),
    )


def test_parse_integer_truncates_without_precision_loss(spark):
    rng = random.Random(5)
    texts = {
        *(
            "9223372036854775807.9",
            "9223372036854775808",
            "-9223372036854775808",
            "2147483648",
            "-2147483648.5",
        ),
        *(
            "0.99999999999999999999",
            "1e400",
            "0e400",
            "1e-400",
            "0" * 30 + "7",
            "inf",
            "NaN",
            "1d",
            "0x1",
            "1_0",
            "1\n",
        ),
        *(
            "".join(
                rng.choices(
                    ["0", "1", "95", ".", "e", "E-", "+", "-", " "], k=rng.randrange(7)
                )
            )
            for _ in range(4000)
        ),
    }
    parsed_df = make_df(spark, [(text,) for text in texts], "text string").select(
        "text", parse_integer(col("text"), "bigint"), parse_integer(col("text"), "int")
    )
    assert_same_rows(
        parsed_df,
        [
            (text, by_hand.whole_number(text, 64), by_hand.whole_number(text, 32))
            for text in texts
        ],
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=["generate"],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.text(),
            st.lists(st.sampled_from(EDGE_CASE_TEXT)).map("".join),
        ),
        min_size=60,
    )
)
def test_write_csv_round_trips_and_overwrites_previous_output(spark, tmp_path, rows):
    written_df = write_csv(
        make_df(spark, rows, "number bigint, a string, b string"),
        f"{tmp_path}/new/folder",
    )
    assert_same_rows(
        written_df, [(number, a or None, b or None) for number, a, b in rows]
    )
    assert count_records(spark, f"{tmp_path}/new/folder") == len(rows)


def test_all_short_special_character_combinations_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('",\0a\n\r \\\N{BOM}', repeat=length)
    ]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    assert_same_rows(
        write_csv(
            make_df(spark, rows, "a string, number int, b string"), f"{tmp_path}/out"
        ),
        rows,
    )


@pytest.mark.parametrize("target", ["mine [1]", "mine [1]/notes.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    notes_path = tmp_path / "mine [1]" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), f"{tmp_path}/{target}")
    assert notes_path.read_text() == "keep"


def test_write_csv_output_format(spark, tmp_path):
    df = make_df(
        spark,
        [(1, ' "a", b', "c\\ ", None), (2, "", "x\ny", 3)],
        "id int, a string, b string, n bigint",
    )
    write_csv(df.coalesce(1), f"{tmp_path}/out")
    [csv_path] = (tmp_path / "out").glob("*.csv")
    assert csv_path.read_bytes() == b'id,a,b,n\n1," ""a"", b",c\\ ,\n2,,"x\ny",3\n'
