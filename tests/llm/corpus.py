"""Small synthetic corpora and reference implementations for tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "key",
    "row",
    "size",
    "spans",
    "hash",
    "draw",
    "_salt",
    "_id0",
    "_cut0",
    "_words0",
    "a.b",
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words mixed with a few real stop words."""
    stop_words = ("the", "a", "is", "of", "and")
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices("abdeghiklmnoprstué", k=rng.randint(2, 11)))
        )
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(df) -> bool:
    return {
        tuple(row)
        for row in df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    } == {("own",) * len(CONFLICTING_COLUMNS)}


def remove_repeats_reference(
    texts, min_words: int, min_length: int
) -> list[tuple[bytes, int]]:
    """Remove repeated word and byte windows by brute force. Return (remaining bytes, repeated word count) per text."""

    def find_repeat_starts(sequences, size):
        windows = [
            [hash(seq[i : i + size]) for i in range(len(seq) - size + 1)]
            for seq in sequences
        ]
        counts = Counter(window for seq_windows in windows for window in seq_windows)
        return [
            [i for i, window in enumerate(seq_windows) if counts[window] > 1]
            for seq_windows in windows
        ]

    encoded = [(text or "").encode() for text in texts]
    word_repeat_starts = find_repeat_starts(
        [tuple(text.split()) for text in encoded], min_words
    )
    results = []
    for text, word_starts, byte_starts in zip(
        encoded, word_repeat_starts, find_repeat_starts(encoded, min_length)
    ):
        words = list(re.finditer(rb"\S+", text))
        is_removed = np.zeros(len(text), bool)
        is_repeated = np.zeros(len(words), bool)
        for start in byte_starts:
            is_removed[start : start + min_length] = True
        for start in word_starts:
            is_repeated[start : start + min_words] = True
        for run in re.finditer(b"\1+", is_repeated.tobytes()):
            is_removed[words[run.start()].start() : words[run.end() - 1].end()] = True
        results.append(
            (
                np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
                int(is_repeated.sum()),
            )
        )
    return results


def find_connected_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component, given the pairs in ``edges``."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_vectors_at_cosine(rng, vectors, cosine):
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.normal(size=vectors.shape)
    noise -= vectors * (noise * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def cosine_clusters_reference(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in range(len(normalized))
    ]
