import json
import random
import sys
from html import escape

import pytest

from footfall.config import ListingRules
from footfall.functions import grids, markup
from footfall.jobs.etl import run_etl
from footfall.jobs.stored_pages import recover_pages
from footfall.operators import extraction
from footfall.operators.enrichment import gazetteer_lookup
from footfall.operators.history import fetch_history
from footfall.plans import pages
from tests import by_hand
from tests.pages import HEADERS, payload, make_response, table
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    read_stored_rows,
    collect_tuples,
    write_tables,
)

SALT_MUSEUM_ROW = ("Salt Museum", "Alba", "Avaria", "2,000,000")
KITE_HALL_ROW = ("Kite Hall", "Brno", "Borduria", "3 million")


def make_html_df(spark, *documents):
    return make_df(spark, list(enumerate(documents)), "response_id bigint, html string")


# Synthetic payloads, most of them deliberately malformed.
PAYLOADS = {
    '{"parse":{"text":{"*":"<p>\\u00e9\\n\\"\\ud83c\\udfdb</p>"}},"other":[1,{"a":2,"a":3}]}': "OK",
    ' {"parse":{"text":{"*":"5"}}}\n': "OK",
    '{"parse":{"text":{"*":"first","*":"last"}}}': "OK",
    '{"parse":5,"parse":{"text":{"*":"last"}}}': "OK",
    '{"parse":{"text":{"*":"first"}},"parse":5}': "NO_TEXT",
    '{"parse":{"text":{"*":"first"},"text":"plain"}}': "NO_TEXT",
    '{"parse":{"text":{"*":"first"}},"parse":{}}': "NO_TEXT",
    '{"parse":{"text":{"*":"first"},"text":"{\\"*\\":\\"\\"}"}}': "NO_TEXT",
    '{"parse":{"text":{"*":5,"*":"[5]"}}}': "OK",
    '{"parse":{"text":{"*":"true","*":true}}}': "NO_TEXT",
    '{"parse":{"text":{"*":""}}}': "EMPTY",
    '{"parse":{"text":{"*":5}}}': "NO_TEXT",
    '{"parse":{"text":{"*":null}}}': "NO_TEXT",
    '{"parse":{"text":{"*":["a"]}}}': "NO_TEXT",
    '{"parse":{"text":"{\\"*\\":\\"a\\"}"}}': "NO_TEXT",
    '{"Parse":{"text":{"*":"a"}}}': "NO_TEXT",
    '[{"parse":{"text":{"*":"a"}}}]': "NO_TEXT",
    '{"error":{"*":"See the help page"}}': "NO_TEXT",
    "null": "NO_TEXT",
    "12": "NO_TEXT",
    '{"parse":{"text":{"*":"whole"}}': "BAD_JSON",
    '{"parse":{"text":{"*":"a"}}} trailing': "BAD_JSON",
    "{},{}": "BAD_JSON",
    "1,2] x": "BAD_JSON",
    '1,"a":2': "BAD_JSON",
    '"open': "BAD_JSON",
    "[1": "BAD_JSON",
    "{'parse':1}": "BAD_JSON",
    '{"a":NaN}': "BAD_JSON",
    "<html></html>": "BAD_JSON",
    "": "BAD_JSON",
    None: "BAD_JSON",
}


def test_payloads_are_classified_and_unwrapped(spark):
    rows = [(200, text) for text in PAYLOADS] + [
        (status, payload("x")) for status in (None, 399, 400, 599, 600)
    ]
    unwrapped_df = extraction.unwrap_payloads(
        make_df(spark, rows, "http_status int, payload string")
    )
    assert [by_hand.parse_payload(200, text)[0] for text in PAYLOADS] == list(
        PAYLOADS.values()
    )
    assert_same_rows(
        unwrapped_df.select("http_status", "payload", "fetch_status", "html"),
        [(*row, *by_hand.parse_payload(*row)) for row in rows],
    )


def test_unwrap_handles_deeply_nested_json_and_long_numbers(spark):
    nested_array = "[" * 50_000 + "]" * 50_000
    long_number = "7" * 5000
    cases = [
        ('{"other":%s,"parse":{"text":{"*":"page"}}}' % nested_array, "OK", "page"),
        (
            '{"parse":{"text":{"n":%s,"*":"12","other":%s}}}'
            % (long_number, nested_array),
            "OK",
            "12",
        ),
        ('{"parse":{"text":{"*":%s}}}' % nested_array, "NO_TEXT", None),
        ('{"parse":{"text":{"*":%s}}}' % long_number, "NO_TEXT", None),
        (nested_array[:-1], "BAD_JSON", None),
    ]
    responses_df = make_df(
        spark,
        [(n, 200, case[0]) for n, case in enumerate(cases)],
        "n int, http_status int, payload string",
    )
    unwrapped_df = extraction.unwrap_payloads(responses_df).select(
        "n", "fetch_status", "html"
    )
    assert_same_rows(unwrapped_df, [(n, *case[1:]) for n, case in enumerate(cases)])


# Each prefix contains hidden or raw-text content and must not affect the table that follows it.
TABLE_PREFIXES = [
    '<p style="display:none">a<p>b</p>',
    '<p style="display:none">a',
    '<div><p style="display:none"><b>a</b></div>',
    '<ul><li style="display:none">a<li>b</ul>',
    '<ul><li style="display:none"><ul><li><p>a<li><table><tr><td>x</table></ul></ul>',
    '<dl><dt style="display:none">a<dd>b</dl>',
    '<select><option style="display:none">a</select>',
    '<svg><path style="display:none"/></svg>',
    '<svg><g style="display:none"><g/><title/></g></svg>',
    '<script>let t = "<table><tr><th>Visitors in 2024</table><!--"</SCRIPT >',
    "<textarea><table><tr><td>x</table></textarea>",
    '<div><span style="display:none">a</div>',
    '<div style="display:none"><td>x</td><table><tr><td>x</table></div>',
    '<table style="display:none"><tr><td>x</td></tr>',
]

MARKUP_CASES = {
    **{
        f"{prefix}<table><tr><td>y</table>": [(["0"], [["y"]])]
        for prefix in TABLE_PREFIXES
    },
    '<table><caption style="display:none">c<tr><td><p style="display:none">a<p>b<td>c</table>': [
        (["0", "1"], [["b", "c"]])
    ],
    "<table><tr><td><script>a<td>&amp;</script>!</table>": [(["0"], [["a<td>&amp;!"]])],
    "<table><tr><td colspan=1500>a<td>b</table>": [
        (list(map(str, range(1501))), [["a"] * 1500 + ["b"]])
    ],
    f"<p>&#{'9' * 5000};<table><tr><td>&#{'0' * 5000}65;&#{'9' * 5000};</table>": [
        (["0"], [["A\ufffd"]])
    ],
    "<p>No table here</p>": [],
    "<table></table><table><tr></tr></table>": [],
    "<table><tr><td>a<td>b<tr><td>c</table>": [(["0", "1"], [["a", "b"], ["c", ""]])],
    "<TABLE><TR><TH>A</TH></TR><TR><TH>r</TH><TD>1</TD></TR></TABLE>": [
        (["A", ""], [["r", "1"]])
    ],
    "<table><tr><th rowspan=2>A<th colspan='2'>B<tr><th>x<th>y</table>": [
        (["A A", "B x", "B y"], [])
    ],
    "<table><thead><tr><td>H</thead><tfoot><tr><td>sum</tfoot><tbody><tr><th>1</table>": [
        (["H"], [["1"], ["sum"]])
    ],
    '<table><tr><td>a<td>b<td rowspan="9">c<tr><td>d</table>': [
        (["0", "1", "2"], [["a", "b", "c"], ["d", "", "c"]])
    ],
    "<table><tr><td colspan=0>a<td rowspan=x colspan=-2>b</table>": [
        (["0", "1"], [["a", "b"]])
    ],
    "<table><tr><td> a<br>b \n c&nbsp;d&#160;&#160;e\n</table>": [
        (["0"], [["a b c\xa0d e"]])
    ],
    '<table><tr><td><i title="x > y">1 &lt; 2 < 3</i> &amp;lt;</table>': [
        (["0"], [["1 < 2 < 3 &lt;"]])
    ],
    "<table><tr><td>a<!-- <td>b --><style>td > b {}</style>c</table>": [
        (["0"], [["ac"]])
    ],
    '<table><tr><td><span style="a:b; display : none"><span>0</span><br>9</span>1</table>': [
        (["0"], [["1"]])
    ],
    '<table><tr style="display:none"><td>x<tr><td style="display:none">y<td>z</table>': [
        (["0"], [["z"]])
    ],
    '<table><tr><td>a<td style="display:none">b</td>c<tbody style="display:none"><td>d</table>': [
        (["0"], [["a"]])
    ],
    "<table><tr><th>A<th rowspan=2>B<tr><td>a</table>": [(["A", "B"], [["a", "B"]])],
    "<table><tr><td>a<td rowspan=2>b<tr><td colspan=3>c<td>d</table>": [
        (["0", "1", "2", "3"], [["a", "b", "", ""], ["c", "b", "c", "d"]])
    ],
    f"<table><tr><td rowspan={'9' * 40}>a<tr></table>": [(["0"], [["a"], ["a"]])],
    '<table><tr><td title="style=display:none">seen</table>': [(["0"], [["seen"]])],
    '<div style="display:none"><div></div><table><tr><td>x</table></div><table><tr><td>y</table>': [
        (["0"], [["y"]])
    ],
    '<table style="display:none"><tr><td><table><tr><td>x</table></table>': [],
    "<table><tr><td>a <table><tr><td>b<td>c</table><td>d</table>": [
        (["0", "1"], [["a bc", "d"]]),
        (["0", "1"], [["b", "c"]]),
    ],
}


def test_extract_tables_returns_headers_and_rectangular_body(spark):
    tables_df = extraction.extract_tables(make_html_df(spark, *MARKUP_CASES)).select(
        "response_id", "table_idx", "headers", "body"
    )
    expected = [
        (response_id, table_idx, *layout)
        for response_id, layouts in enumerate(MARKUP_CASES.values())
        for table_idx, layout in enumerate(layouts)
    ]
    assert_same_rows(tables_df, expected)


def test_random_span_expansion_matches_reference(spark):
    rng = random.Random(3)

    def make_random_row(cell_tags):
        spans = (
            (rng.choice([1, 1, 2, 4]), rng.choice([1, 1, 2, 7]))
            for _ in range(rng.randrange(5))
        )
        return "<tr>" + "".join(
            f"<{rng.choice(cell_tags)} rowspan={rowspan} colspan={colspan}>{rng.random():.3}"
            for rowspan, colspan in spans
        )

    documents = [
        f"<table>{make_random_row(['th'])}{make_random_row(['th'])}{''.join(make_random_row(['th', 'td']) for _ in range(rng.randrange(7)))}</table>"
        for _ in range(1000)
    ]
    expected = [
        (response_id, *parsed_table[1:])
        for response_id, html in enumerate(documents)
        for parsed_table in by_hand.tables(html)
    ]
    html_df = make_html_df(spark, *documents)
    assert_same_rows(
        extraction.extract_tables(html_df).select("response_id", "headers", "body"),
        expected,
    )
    assert_same_rows(
        extraction.explode_cells(extraction.choose_table(html_df)),
        [
            (response_id, row_idx, col_idx, headers[col_idx], cell or None)
            for response_id, headers, body in expected
            for row_idx, cells in enumerate(body)
            for col_idx, cell in enumerate(cells)
        ],
    )


def make_wide_table(n_cols):
    return f"<table><tr><td colspan={n_cols}>a</table>"


# Tables too large for a Spark row: two are too wide, one needs too much padding, and one repeats long text too often.
OVERSIZED_TABLES = [
    make_wide_table(17_000_000),
    make_wide_table(99_999_999_999),
    "<table><tr>" + "<td>" * 7000 + "<tr>" * 7000 + "</table>",
    f"<table><tr><td rowspan=9999>{'long ' * 20_000}{'<tr>' * 9999}</table>",
]


def test_valid_tables_keep_their_indexes_around_oversized_table(spark):
    tables_df = extraction.extract_tables(
        make_html_df(
            spark,
            *(
                table(SALT_MUSEUM_ROW) + oversized + table(KITE_HALL_ROW)
                for oversized in OVERSIZED_TABLES
            ),
        )
    )
    expected = [
        (0, False, list(HEADERS), [list(SALT_MUSEUM_ROW)]),
        (1, True, None, None),
        (2, False, list(HEADERS), [list(KITE_HALL_ROW)]),
    ]
    assert_same_rows(
        tables_df.select("table_idx", "is_oversized", "headers", "body"),
        expected * len(OVERSIZED_TABLES),
    )


def test_table_selection_uses_spans_when_all_tables_are_oversized(spark, monkeypatch):
    documents = [
        make_wide_table(3)
        + make_wide_table(17_000_000)
        + "<table><tr><td rowspan=2 colspan=8500001><tr></table>",
        make_wide_table(17_000_000)
        + f"<table><tr><th colspan={10**15}>Name</table>"
        + make_wide_table(17_000_000),
        make_wide_table(99_999_999_998) + make_wide_table(99_999_999_999),
        make_wide_table(99_999_999_999) + table(SALT_MUSEUM_ROW),
    ]
    monkeypatch.setattr(grids, "MAX_VALUE_BYTES", 0)
    assert_same_rows(
        extraction.describe_choice(
            extraction.choose_table(make_html_df(spark, *documents))
        ).drop("missing_columns"),
        [
            (0, 2, "LARGEST", 2, 8_500_001),
            (1, 0, "LARGEST", 1, 17_000_000),
            (2, 1, "LARGEST", 1, None),
            (3, 1, "MATCH", 1, 4),
        ],
    )


def test_oversized_tables_do_not_affect_selected_table_cells(spark):
    selected_df = extraction.choose_table(
        make_html_df(
            spark,
            *(
                oversized + table(SALT_MUSEUM_ROW) + oversized
                for oversized in OVERSIZED_TABLES
            ),
        )
    )
    expected_cells = [
        (0, col_idx, *header_and_value)
        for col_idx, header_and_value in enumerate(zip(HEADERS, SALT_MUSEUM_ROW))
    ]
    assert_same_rows(
        extraction.explode_cells(selected_df).drop("response_id"),
        expected_cells * len(OVERSIZED_TABLES),
    )


def test_oversized_selected_table_is_still_exploded_into_cells(spark):
    cells_df = extraction.explode_cells(
        extraction.choose_table(
            make_html_df(
                spark, make_wide_table(17_000_000), make_wide_table(99_999_999_999)
            )
        )
    )
    summary_df = cells_df.selectExpr(
        "max(response_id)",
        "count_if(cell = 'a' AND column_name = col_idx)",
        "sum(col_idx)",
    )
    assert collect_tuples(summary_df) == [(0, 17_000_000, sum(range(17_000_000)))]


def test_etl_reports_oversized_tables_without_dropping_museums(spark, tmp_path):
    wide_footer_table = table(KITE_HALL_ROW).replace(
        "</table>", "<tfoot><td colspan=99999999999>Source</table>"
    )
    documents = [
        table(SALT_MUSEUM_ROW) + OVERSIZED_TABLES[0],
        OVERSIZED_TABLES[1] + table(SALT_MUSEUM_ROW),
        wide_footer_table,
        table(KITE_HALL_ROW),
        OVERSIZED_TABLES[2],
    ]
    responses_df = make_df(
        spark,
        [make_response(*id_and_html) for id_and_html in enumerate(documents)],
        "api_responses",
    )
    records_df = run_etl(
        responses_df, gazetteer_lookup(make_df(spark, [], "gazetteer")), str(tmp_path)
    ).records
    assert_same_rows(
        records_df.select("response_id", "name"),
        enumerate(
            [SALT_MUSEUM_ROW[0], SALT_MUSEUM_ROW[0], KITE_HALL_ROW[0], KITE_HALL_ROW[0]]
        ),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/page_problems").select(
            "response_id", "failed_stage", "oversized_tables"
        ),
        [(0, None, [1]), (1, None, [0]), (2, None, [0]), (4, "extract", [0])],
    )


def test_deeply_nested_tables_with_long_text_are_not_oversized(spark):
    nested_tables = "<table><tr><td>" * 3000 + "long " * 100_000 + "</table>" * 3000
    selected_df = extraction.choose_table(
        make_html_df(spark, nested_tables + table(SALT_MUSEUM_ROW))
    )
    assert collect_tuples(
        selected_df.select("table_idx", "body", "oversized_tables")
    ) == [(3000, [list(SALT_MUSEUM_ROW)], [])]


def test_rendered_tables_round_trip(spark):
    rng = random.Random(1)

    def make_random_strings(n):
        return [
            "".join(rng.choices("a<>&\"'/=;#é🏛-!", k=rng.randrange(8)))
            for _ in range(n)
        ]

    layouts = [
        (
            make_random_strings(width),
            [make_random_strings(width) for _ in range(rng.randrange(5))],
        )
        for width in rng.choices(range(1, 6), k=200)
    ]
    documents = [
        table(*(map(escape, row) for row in body), headers=map(escape, headers))
        for headers, body in layouts
    ]
    tables_df = extraction.extract_tables(make_html_df(spark, *documents)).select(
        "response_id", "headers", "body"
    )
    assert_same_rows(
        tables_df,
        [(response_id, *layout) for response_id, layout in enumerate(layouts)],
    )


@pytest.mark.parametrize("is_cut", [False, True])
def test_fuzzed_html_does_not_fail_the_job(spark, is_cut):
    rng = random.Random(2)
    tags = "table thead tbody tfoot caption tr td th div span br style".split()
    fragments = [
        *(
            f"<{tag}{attributes}>"
            for tag in tags
            for attributes in ("", "", " style=display:none", " rowspan=3 colspan=2")
        ),
        *(f"</{tag}>" for tag in tags),
        *(
            "text",
            "<",
            "<!--",
            "-->",
            '<td a="',
            "&#xD800;",
            "<td colspan=" + "9" * 17 + ">",
        ),
    ]
    documents = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ]
    documents += ["<table><tr><td>" * 1200, "<table><tr><td>&#" + "9" * 5000 + ";"]
    selected_tables = (
        extraction.choose_table(make_html_df(spark, *documents), is_cut=is_cut)
        .select("headers", "body")
        .collect()
    )
    assert len(selected_tables) == len(documents)
    assert all(
        len(row) == len(headers)
        for headers, body in selected_tables
        for row in body or []
    )


def test_selects_first_matching_table_or_falls_back_to_first_largest(spark):
    non_matching_headers = ("Title", "City", "Country", "Visitors per year")
    documents = [
        table(SALT_MUSEUM_ROW, KITE_HALL_ROW, headers=non_matching_headers)
        + table()
        + table(SALT_MUSEUM_ROW),
        "<p>Visitors in 2024</p>"
        + table(SALT_MUSEUM_ROW, headers=non_matching_headers)
        + table(SALT_MUSEUM_ROW, KITE_HALL_ROW, headers=non_matching_headers) * 2,
        table(headers=["Visitors in <b>2024</b>"])
        + table(headers=["visitors in 2024"])
        + table(["x"], headers=["name"]),
        "<p>Nothing</p>",
    ]
    assert_same_rows(
        extraction.describe_choice(
            extraction.choose_table(make_html_df(spark, *documents))
        ),
        [
            (0, 1, "MATCH", 0, 4, []),
            (1, 1, "LARGEST", 2, 4, ["Name"]),
            (2, 2, "LARGEST", 1, 1, ["Name", "City"]),
        ],
    )
    custom_pattern_df = extraction.choose_table(
        make_html_df(spark, documents[0]), ListingRules(table_pattern="per (day|year)")
    )
    assert collect_tuples(custom_pattern_df.select("table_idx", "matched")) == [
        (0, True)
    ]


def test_fetch_history_reports_outcomes_and_last_successful_response(
    spark, either_scale
):
    responses = [
        make_response(1, table(SALT_MUSEUM_ROW), status=503, hour=1),
        make_response(
            9, table(SALT_MUSEUM_ROW, ("Small", "Alba", "Avaria", "12")), hour=2
        ),
        make_response(2, table(), hour=3),
        make_response(
            3,
            table(SALT_MUSEUM_ROW, headers=("Name", "City", "Country", "Guests")),
            hour=3,
        ),
        make_response(4, table(KITE_HALL_ROW), hour=3),
        make_response(
            5, table(SALT_MUSEUM_ROW[1:], headers=("City name", *HEADERS[2:])), hour=4
        ),
        make_response(
            6,
            table(("Old", "Alba", "Avaria", "2,000,000 (2019)")),
            title="Other",
            hour=5,
        ),
    ]
    summaries_df = extraction.summarize_pages(
        extraction.parse_and_validate_pages(make_df(spark, responses, "api_responses"))
    )
    assert_same_rows(
        fetch_history(summaries_df),
        [
            (1, "Page", "FETCH_FAILED", 0, 0, None),
            (9, "Page", "OK", 2, 1, 9),
            (2, "Page", "NO_TABLE", 0, 0, 9),
            (3, "Page", "NO_VISITOR_COLUMN", 1, 0, 9),
            (4, "Page", "OK", 1, 1, 4),
            (5, "Page", "AMBIGUOUS", 1, 0, 4),
            (6, "Other", "NO_ROWS_LEFT", 1, 0, None),
        ],
    )


def test_recovers_malformed_html_and_reports_unrecoverable_responses(spark, tmp_path):
    # Each page is the same listing with one deliberate defect.
    valid_html = table(SALT_MUSEUM_ROW, KITE_HALL_ROW)
    recoverable = {
        payload(valid_html): None,
        payload(valid_html.replace("</table>", "")): "UNCLOSED_TABLE",
        payload(
            valid_html.replace("</table>", table(["decoy"], headers=["Other"]))
        ): "UNCLOSED_TABLE",
        payload(valid_html.replace("<tr><td>Kite", "<td>Kite")): "STRAY_CELLS",
        payload(
            valid_html.replace("</td></tr>", "</tr></td>").replace(
                "Alba</td>", "<b>Alba</td></b>"
            )
        ): "MISNESTED_TAGS",
        payload(
            "<div>"
            + valid_html.replace(
                "Alba</td>", 'Al</div>ba<i style="display:none">0</th>'
            )
        ): None,
        json.dumps({"parse": {"text": valid_html}}): "MISSHAPEN",
        payload(valid_html.removesuffix("</td></tr></tbody></table>"))[:-2]: "CUT",
    }
    unrecoverable = {
        payload(valid_html.replace("<table>", "")): "NO_TABLE",
        payload(table()): "NO_ROWS",
        payload(table(SALT_MUSEUM_ROW, headers="abcd")): "NO_VISITOR_COLUMN",
        json.dumps({"error": {"text": valid_html}}): "NO_PAGE",
        None: "NO_PAGE",
    }
    responses = [
        (response_id, "Page", at(0), 200, text)
        for response_id, text in enumerate([*recoverable, *unrecoverable])
    ]
    responses.append(make_response(-1, valid_html, status=500))
    recovered_df = recover_pages(
        make_df(spark, responses, "api_responses"), str(tmp_path)
    )
    rows = [(0, *SALT_MUSEUM_ROW), (1, *KITE_HALL_ROW)]
    assert_same_rows(
        recovered_df,
        [
            (response_id, *row, damage)
            for response_id, damage in enumerate(recoverable.values())
            for row in rows
        ],
    )
    report_df = spark.read.parquet(f"{tmp_path}/unrecovered_responses").select(
        "response_id", "reason"
    )
    assert_same_rows(
        report_df,
        [(-1, "HTTP_ERROR"), *enumerate(unrecoverable.values(), len(recoverable))],
    )


def test_payload_truncated_at_any_offset_yields_exactly_its_complete_rows(
    spark, tmp_path
):
    rows = [
        SALT_MUSEUM_ROW,
        ('Musée "É" 🏛', "Céret", "Avaria", "1,234,567"),
        KITE_HALL_ROW,
    ]
    full_payload = payload(table(*rows))
    truncated_responses = [
        (length, "Page", at(0), 200, full_payload[:length])
        for length in range(len(full_payload))
    ]
    recovered_df = recover_pages(
        make_df(spark, truncated_responses, "api_responses"), str(tmp_path)
    )
    expected = [
        (response[0], i, *rows[i], "CUT")
        for response in truncated_responses
        for i in range(response[-1].count("</td></tr>"))
    ]
    assert_same_rows(recovered_df, expected)


@pytest.fixture(scope="module")
def sample(data_root):
    data_dir = str(data_root / "sf0.01")
    responses = read_stored_rows(data_dir, "api_responses")
    return (
        data_dir,
        responses,
        {
            row[0]: by_hand.tables(by_hand.parse_payload(*row[3:])[1])
            for row in responses
        },
    )


def test_sample_payloads_and_tables_match_reference(spark, sample):
    data_dir, responses, tables_by_response = sample
    assert_same_rows(
        pages.api_payload_html(spark, data_dir),
        [(row[0], *by_hand.parse_payload(*row[3:])) for row in responses],
    )
    assert_same_rows(
        pages.html_tables(spark, data_dir),
        [
            (response_id, table_idx, *layout)
            for response_id, layouts in tables_by_response.items()
            for table_idx, layout in enumerate(layouts)
        ],
    )


def test_sample_table_selection_and_cells_match_reference(spark, sample):
    data_dir, _, tables_by_response = sample
    selected_tables = [
        (
            response_id,
            by_hand.select_listing_index(tables),
            *tables[by_hand.select_listing_index(tables)],
        )
        for response_id, tables in tables_by_response.items()
        if tables
    ]
    expected_selections = [
        (
            response_id,
            table_idx,
            "MATCH" if matched else "LARGEST",
            len(body),
            len(headers),
            [h for h in HEADERS[:2] if h not in headers],
        )
        for response_id, table_idx, matched, headers, body in selected_tables
    ]
    expected_cells = [
        (response_id, row_idx, col_idx, headers[col_idx], by_hand.missing_to_none(cell))
        for response_id, _, _, headers, body in selected_tables
        for row_idx, row in enumerate(body)
        for col_idx, cell in enumerate(row)
    ]
    assert_same_rows(pages.html_table_select(spark, data_dir), expected_selections)
    assert_same_rows(pages.html_table_records(spark, data_dir), expected_cells)


def test_sample_outcomes_match_reference(spark, sample):
    data_dir, responses, _ = sample
    expected, last_success_by_title = [], {}
    for response_id, title, _, *status_and_payload in sorted(
        responses, key=lambda row: (row[2], row[0])
    ):
        outcome, n_extracted, valid_rows = by_hand.process_page(*status_and_payload)
        if valid_rows:
            last_success_by_title[title] = response_id
        expected.append(
            (
                response_id,
                title,
                outcome,
                n_extracted,
                len(valid_rows),
                last_success_by_title.get(title),
            )
        )
    assert_same_rows(pages.page_outcomes(spark, data_dir), expected)


def test_sample_recovery_matches_reference(spark, sample):
    data_dir, _, _ = sample
    assert_same_rows(
        pages.broken_html_recovery(spark, data_dir).drop("damage"),
        [
            (response_id, row_idx, *row, source)
            for source in ("api_responses", "damaged_responses")
            for response_id, _, _, *status_and_payload in read_stored_rows(
                data_dir, source
            )
            for row_idx, row in enumerate(by_hand.recover_rows(*status_and_payload))
        ],
    )


def test_most_damaged_sample_pages_yield_visitor_counts(spark, sample):
    data_dir, _, _ = sample
    recovered_df = pages.broken_html_recovery(spark, data_dir).where(
        "source = 'damaged_responses' AND visitors RLIKE '[0-9]'"
    )
    assert (
        recovered_df.select("response_id").distinct().count()
        > len(read_stored_rows(data_dir, "damaged_responses")) / 2
    )


@pytest.mark.parametrize(
    "query", [pages.html_tables, pages.page_outcomes, pages.broken_html_recovery]
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()


@pytest.fixture
def little_python_memory(monkeypatch):
    """Fail the task if its Python worker accumulates too many allocated memory blocks across pages."""
    original_read_page = markup._read_page
    block_counts = []

    def read_page_with_memory_check(html, is_cut):
        block_counts.append(sys.getallocatedblocks())
        if block_counts[-1] - block_counts[0] > 200_000:
            raise MemoryError(
                f"{block_counts[-1] - block_counts[0]} more objects after {len(block_counts)} pages"
            )
        return original_read_page(html, is_cut)

    monkeypatch.setattr(markup, "_read_page", read_page_with_memory_check)


def test_extract_tables_handles_large_batch_with_bounded_memory(
    spark, little_python_memory
):
    bodies = [
        [[f"Museum {response_id}", *SALT_MUSEUM_ROW[1:]]]
        * (4000 if response_id == 600 else 50)
        for response_id in range(1200)
    ]
    html_df = make_html_df(
        spark, *(table(*body) for body in bodies), None, ""
    ).coalesce(1)
    tables_df = extraction.extract_tables(html_df).select(
        "response_id", "table_idx", "headers", "body"
    )
    assert sorted(collect_tuples(tables_df)) == [
        (response_id, 0, list(HEADERS), body) for response_id, body in enumerate(bodies)
    ]


def test_choose_table_handles_large_batch_with_bounded_memory(
    spark, little_python_memory
):
    def make_document(response_id):
        return table(("note",), headers=("Notes",)) * (response_id % 3) + table(
            *[SALT_MUSEUM_ROW] * (50 + response_id % 11)
        )

    html_df = make_html_df(
        spark,
        *(
            make_document(response_id) if response_id % 7 else None
            for response_id in range(1200)
        ),
    ).coalesce(1)
    assert_same_rows(
        extraction.describe_choice(extraction.choose_table(html_df)),
        [
            (response_id, response_id % 3, "MATCH", 50 + response_id % 11, 4, [])
            for response_id in range(1200)
            if response_id % 7
        ],
    )
