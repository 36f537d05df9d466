import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import exchange, substrings, suffix_runs
from footfall.llm.arrays import Ragged
from footfall.llm.substrings import remove_repeated_substrings
from footfall.llm.suffix_anchors import Anchors
from footfall.llm.suffix_runs import Run, merge
from footfall.scratch import materialize
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

STRINGS = st.lists(
    st.text("ab\0", max_size=24).map(str.encode), min_size=1, max_size=8
).map(sorted)


def make_suffix_run(suffixes):
    return Run.of(
        suffixes,
        [suffix[::-1] for suffix in suffixes],
        np.arange(3 * len(suffixes)).reshape(-1, 3),
    )


def deduplicate_substrings_reference(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, kept_bytes, tuple(
            match.span() for match in re.finditer(b"\1+", removed_mask)
        )


def outcome(result_df):
    return Counter(
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed)))
        for row in result_df.collect()
    )


@given(st.lists(STRINGS, min_size=1, max_size=7))
def test_front_coded_runs_merge_in_sorted_order_with_lcp_lengths(suffix_lists):
    runs = [Run.decode(make_suffix_run(suffixes).encode()) for suffixes in suffix_lists]
    assert [run[:3] for run in runs] == [
        make_suffix_run(suffixes)[:3] for suffixes in suffix_lists
    ]
    sorted_suffixes = sorted(suffix for suffixes in suffix_lists for suffix in suffixes)
    lcps = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert [
        (runs[run].suffixes[index], lcp) for run, index, lcp in merge(runs)
    ] == list(zip(sorted_suffixes, lcps))


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(0)
    match_lengths = []
    original_common_prefix = suffix_runs.common_prefix
    runs = [
        make_suffix_run(sorted(b"x" * 500 + rng.randbytes(4) for _ in range(50)))
        for _ in range(8)
    ]

    def common_prefix_spy(left, right, known_length):
        match_lengths.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + match_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    lcp_increase = sum(lcp for _, _, lcp in merge(runs)) - sum(
        sum(run.shared) for run in runs
    )
    assert sum(match_lengths) == lcp_increase


def test_each_window_has_one_anchor_and_equal_windows_share_its_offset():
    rng = random.Random(1)
    passage = generate_text(rng, 9000)
    texts = Ragged.from_binary(
        pa.array([passage, "short", None, "x" + passage + "ab" * 90]), np.uint8
    )
    data = texts.values.tobytes()
    offsets = {}
    n_windows = 0
    for _, start, anchor, end in zip(*Anchors.of(texts, 40, 30)):
        for window in range(start, end - 39):
            assert (
                0
                <= offsets.setdefault(data[window : window + 40], anchor - window)
                == anchor - window
                < 30
            )
            n_windows += 1
    assert n_windows == np.maximum(texts.sizes - 39, 0).sum()


def test_handles_duplicates_near_min_length_and_edge_case_rows(spark):
    rng = random.Random(2)
    source = generate_text(rng, 400).replace("é", "e")
    long_text = generate_text(rng, 30_000)
    rows = [
        (0, source),
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 300)),
        (3, None),
        (4, ""),
        (5, "é" * 200),
        (6, "ü" * 201),
    ]
    rows += [
        (
            10 + n,
            f"{generate_text(rng, 30)}<{source[500 * n :][: 398 + n]}>{generate_text(rng, 30)}",
        )
        for n in range(4)
    ]
    rows += [
        (20, source[2000:2200]),
        (21, source[2200:2400]),
        (None, generate_text(rng, 90) * 2),
        (None, "y" * 400),
    ]
    rows += [(30, generate_text(rng, 99))] * 2 + [
        (30, generate_text(rng, 99)),
        (31, "tiny"),
        (32, "tiny"),
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows))
    )
    assert outcome(result_df) == Counter(deduplicate_substrings_reference(rows, 400))
    assert preserves_conflicting_columns(result_df)


@pytest.mark.parametrize("length", [12, 60])
def test_frequent_passages_trigger_extra_sort_passes_and_match_reference(
    spark, large_cluster, monkeypatch, length
):
    rng = random.Random(3)
    reach_per_pass = []
    original_sort = substrings._sort

    def generate_noise(max_length):
        return "".join(rng.choices("abc", k=rng.randint(0, max_length)))

    short_text, long_text = (
        generate_text(rng, 99).replace("é", "e")[:size]
        for size in (length - 5, 2 * length)
    )
    rows = [
        (
            n,
            generate_noise(length)
            + rng.choice([short_text, short_text, long_text, "ab" * length, ""])
            + generate_noise(length),
        )
        for n in range(600)
    ]
    monkeypatch.setattr(
        substrings,
        "_sort",
        lambda *args: reach_per_pass.append(args[1].reach) or original_sort(*args),
    )
    result_df = remove_repeated_substrings(
        documents(spark, rows), length, suffixes_per_range=32
    )
    assert outcome(result_df) == Counter(deduplicate_substrings_reference(rows, length))
    assert len(reach_per_pass) > 1


def test_runs_are_not_fragmented_when_range_count_exceeds_batch_size(
    spark, monkeypatch
):
    rng = random.Random(4)
    hop_stats = []
    original_deliver = exchange.deliver

    def deliver_spy(hop, runs_df):
        runs_df = materialize(runs_df, "runs")
        run_sizes = [
            len(Run.decode(row.data).suffixes)
            for row in runs_df.where("range >= 0").collect()
        ]
        hop_stats.append(
            (
                hop.n_ranges,
                len(run_sizes),
                sum(run_sizes),
                original_deliver(hop, runs_df).rdd.getNumPartitions(),
            )
        )
        return original_deliver(hop, runs_df)

    monkeypatch.setattr(exchange, "FAN_OUT", 5)
    monkeypatch.setattr(substrings, "deliver", deliver_spy)
    monkeypatch.setattr(substrings, "_RUN_BYTES", 2500)
    passages = [generate_text(rng, 20) for _ in range(200)]
    rows = [
        (n, f"{generate_text(rng, 50)} {rng.choice(passages)} {generate_text(rng, 50)}")
        for n in range(400)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, rows), 60, suffixes_per_range=96
    )
    assert outcome(result_df) == Counter(deduplicate_substrings_reference(rows, 60))
    assert len(hop_stats) == 3
    for n_ranges, n_runs, n_suffixes, n_tasks in hop_stats:
        assert (
            n_ranges > 4 * 2500 / (60 + 52)
            and n_suffixes > 10 * n_runs
            and n_tasks >= n_ranges / 8
        )


def test_no_documents(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
