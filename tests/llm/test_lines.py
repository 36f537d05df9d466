import random

from footfall.llm.lines import remove_repeated_lines
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def deduplicate_lines_reference(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            content = tuple(lines[i].strip() for i in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_removes_later_duplicate_windows_and_preserves_edge_case_rows(spark):
    cases = [
        (5, "top\n a\nb\t\n\nc\r\nd\nend", "top\nend", 5),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", 0),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", 0),
        (6, "a\nb\nX\nc\nd\n", "a\nb\nX\nc\nd\n", 0),
        (7, "p\nq\nr\n-\np\nq\nr", "p\nq\nr\n-", 3),
        (8, "b\nc\nd", "", 3),
        (None, "a\nb\nc\n\nmine", "\nmine", 3),
        (9, "a\nb", "a\nb", 0),
        (10, "\n\n\n\n\n", "\n\n\n\n\n", 0),
        (11, "", "", 0),
        (12, None, None, 0),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    )
    assert_same_rows(
        result.select("doc_id", "text", "n_lines_removed"),
        [(case[0], *case[2:]) for case in cases],
    )
    assert preserves_conflicting_columns(result)


def test_corpus_with_frequent_footer_matches_sequential_reference(spark, large_cluster):
    rng = random.Random(0)

    def make_text(n_lines, n_distinct):
        return "\n".join(
            rng.choice(["", " ", *map(str, range(n_distinct))]) for _ in range(n_lines)
        )

    rows = [
        (n, make_text(rng.randint(0, 12), 9) + "\nall\nrights\nreserved" * (n % 3 == 0))
        for n in range(-200, 200)
    ]
    rows.append((1000, make_text(30_000, 40)))
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows[::-1])),
        list(deduplicate_lines_reference(rows)),
    )


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "a\nb\nc\nfirst"), (1, "a\nb\nc\nsecond")]
    forward, backward = (
        sorted(remove_repeated_lines(documents(spark, ordering)).collect())
        for ordering in (rows, rows[::-1])
    )
    assert forward == backward and sorted(row.n_lines_removed for row in forward) == [
        0,
        3,
    ]


def test_no_documents(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
