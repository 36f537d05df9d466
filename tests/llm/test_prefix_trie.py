"""Prefix trie tests. All conversations are synthetic."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import trie_batches
from footfall.llm.prefix_trie import ROOT, build_trie, digest_turns
from footfall.llm.queries import trie_report
from footfall.llm.z_fast import ZFastTrie, two_fattest
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, session_settings, collect_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def prefixes(string):
    return [string[:end] for end in range(1, len(string) + 1)]


def prefix_trie_reference(rows, empty_conv_ids=()):
    turns_by_conv = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    keys = [
        (conv, turn is not None, turn or 0, role or "", text or "")
        for conv, turn, role, text in rows
    ]
    for conv_id, _, _, *turn in sorted(key for key in keys if key[0] is not None):
        turns_by_conv[conv_id] += (tuple(turn),)
    nodes = []

    def visit(members, depth, parent):
        children = defaultdict(list)
        for member in members:
            children[turns_by_conv[member][depth : depth + 1]].append(member)
        terminal_ids_hash = hashlib.sha256(
            ",".join(map(str, children.pop((), []))).encode()
        ).hexdigest()
        child_totals = [
            visit(child_members, depth + 1, members[0])
            for child_members in children.values()
        ]
        node_bytes_saved = (
            (len(members) - 1) * len(turns_by_conv[members[0]][depth - 1][1].encode())
            if depth
            else 0
        )
        totals = sum(leaves for leaves, _ in child_totals) or 1, node_bytes_saved + sum(
            saved for _, saved in child_totals
        )
        nodes.append(
            (
                members[0],
                depth,
                parent,
                len(members),
                len(children),
                *totals,
                terminal_ids_hash,
            )
        )
        return totals

    visit(sorted(turns_by_conv), 0, None)
    return nodes


def test_two_fattest_number_has_most_trailing_zeros():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest(low, high) == max(
                range(low + 1, high + 1), key=lambda number: number & -number
            )


@given(st.lists(st.text("ab", min_size=1, max_size=14), max_size=40))
def test_insert_returns_exit_node_at_longest_common_prefix(strings):
    trie = ZFastTrie()
    for i, string in enumerate(strings):
        prefix_lengths = [
            len(os.path.commonprefix([string, earlier])) for earlier in strings[:i]
        ]
        node, depth = trie.insert(prefixes(string))
        assert depth == max(prefix_lengths, default=0)
        if depth:
            assert (
                node.top < depth <= node.bottom
                and node.owner[-1] == strings[prefix_lengths.index(depth)]
            )


def test_locate_uses_logarithmic_probes_in_deep_trie():
    class ProbeCountingList(list):
        n_probes = 0

        def __getitem__(self, index):
            self.n_probes += 1
            return super().__getitem__(index)

    trie = ZFastTrie()
    for length in range(1000):
        trie.insert(prefixes("a" * length + "b"))
    path = ProbeCountingList(prefixes("a" * 777 + "c" * 100))
    assert trie.locate(path).depth == 777 and path.n_probes <= 13


def test_trie_matches_hand_computed_example(spark):
    conversations = {
        7: ["hé", "yes", "bye"],
        3: ["hé", "yes"],
        5: ["hé", "no"],
        10: ["hé", "yes"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_trie(digest_turns(make_df(spark, rows, TURN_SCHEMA)))
    assert_same_rows(
        trie.nodes.drop("node", "parent"),
        [
            (0, 3, None, 0, 4, 1, 2, 15),
            (1, 3, 3, 3, 4, 2, 2, 15),
            (2, 3, 3, 3, 3, 1, 1, 6),
            (2, 5, 3, 2, 1, 0, 1, 0),
            (3, 7, 3, 3, 1, 0, 1, 0),
        ],
    )
    parents = dict(collect_tuples(trie.nodes.select("node", "parent")))
    end_nodes = dict(collect_tuples(trie.ends))
    assert (
        parents[end_nodes[7]] == end_nodes[3] == end_nodes[10]
        and parents[parents[end_nodes[5]]] == ROOT
        and parents[ROOT] is None
    )


def test_edge_cases_long_conversations_and_duplicates_match_brute_force(
    spark, large_cluster
):
    rng = random.Random(0)
    conversations = [
        ["prompt", *rng.choices(["a", "bé", ""], k=rng.randrange(9))]
        for _ in range(200)
    ]
    conversations += [["same", "again"]] * 150 + [
        ["x"] * length + ["end"] for length in range(0, 90, 3)
    ]
    conversations += [["long " * 10**5]] * 2
    ids = rng.sample(range(-500, 5000), len(conversations))
    roles = ("user", "assistant")
    rows = [
        (conv, 2 * i, roles[i % 2], text)
        for conv, texts in zip(ids, conversations)
        for i, text in enumerate(texts)
    ]
    rows += [
        (9001, 0, "user", None),
        (9001, None, "user", "prompt"),
        (9002, -1, None, "b"),
        (9002, -1, "", "a"),
    ]
    rows += [
        (9003, 1, "", "a"),
        (9003, 2, None, "b"),
        (9004, 0, "us", "erprompt"),
        (None, 0, "user", "prompt"),
    ]
    rows += [(2**63 - 1, 5, "user", "x")] * 40
    digests = digest_turns(
        with_conflicting_columns(
            make_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
        )
    )
    trie = build_trie(
        digests,
        make_df(spark, [(-900,), (9900,), (9900,)], "conv_id bigint"),
        path_turns=7,
        batch_size=6,
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        assert_same_rows(trie_report(trie), prefix_trie_reference(rows, [-900, 9900]))


def test_shared_first_turn_avoids_tile_skew_and_needs_few_passes(spark, monkeypatch):
    max_tile_sizes = []
    assign_tiles = trie_batches._deal

    def record_max_tile_size(*args):
        tiled = assign_tiles(*args)
        max_tile_sizes.append(
            max(
                row["count"] for row in tiled.groupBy("group", "tile").count().collect()
            )
        )
        return tiled

    monkeypatch.setattr(trie_batches, "_deal", record_max_tile_size)
    turns = spark.range(20_000).selectExpr(
        "id AS conv_id",
        "'user' AS role",
        "posexplode(array('prompt', string(id % 3), string(id))) AS (turn, text)",
    )
    assert build_trie(digest_turns(turns)).nodes.count() == 20_005
    assert len(max_tile_sizes) <= 3 and max(max_tile_sizes) < 500


@pytest.mark.parametrize("turnless", [[], [4]])
def test_no_turns(spark, turnless):
    ids = make_df(spark, [(conv_id,) for conv_id in turnless], "conv_id bigint")
    report = trie_report(build_trie(digest_turns(make_df(spark, [], TURN_SCHEMA)), ids))
    assert_same_rows(report, prefix_trie_reference([], turnless) if turnless else [])
