"""Document fingerprints based on spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is a common word (the anchor) plus a chain of the content words that follow it. Anchors are frequent
in prose but rare in lists and tables, where other words serve as fallback anchors so that no long section of a
text goes uncovered. Similar fingerprints are found with an inverted index, partitioned by length.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from footfall.llm.arrays import (
    GOLDEN,
    WHITESPACE,
    Ragged,
    Words,
    make_translation_table,
    mix64,
    ranges,
    is_run_start,
)
from footfall.llm.documents import make_text_udf
from footfall.llm.join_method import DifferenceBound, JoinMethod
from footfall.llm.set_join import TILE_BYTES, group_similar
from footfall.llm.word_sets import feature_sets
from footfall.operators.frames import unique_column_name

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    "a an the is are was were be "
    "der die das den dem des ein eine ist sind "
    "le la les un une est sont "
    "el los las una es son"
).split()

# Other function words in these languages. Chains skip both these and anchors.
STOP_WORDS = (
    "and as at by for from in it of on or that this to with "
    "als auf für im mit nicht sich und von zu "
    "au avec dans de du en et par pas pour que qui sur "
    "al con del lo no para por se su y"
).split()

_WORD_BYTES = make_translation_table(WHITESPACE + string.punctuation.encode())


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for extracting spot signatures.

    Text is tokenized on ASCII whitespace and punctuation, and A-Z is lowercased. A chain takes every
    ``distance``-th content word after its anchor and contains between one and ``chain_length`` words.

    Lists and other languages have no anchors. When ``window`` consecutive words contain no anchor with a chain,
    the word with the longest chain becomes a fallback anchor, with ties broken by the lowest signature. A shorter
    text is treated as one window. The rule is independent of text length, so an edit changes only nearby signatures.
    In punctuation-only text, runs of punctuation count as words, so only blank text has no signature.

    ``window=None`` disables the fallback, so only anchors produce signatures.
    """

    anchors: Sequence[str] = tuple(ANCHORS)
    stop_words: Sequence[str] = tuple(STOP_WORDS)
    distance: int = 1
    chain_length: int = 2
    window: int | None = 5

    def __post_init__(self):
        if (
            min(
                self.distance,
                self.chain_length,
                1 if self.window is None else self.window,
            )
            < 1
        ):
            raise ValueError("distance, chain_length and window must be positive")

    def signatures(self, texts: pa.Array) -> Ragged:
        """Return each text's signature set as ascending 48-bit hashes. Very long texts are processed in chunks."""
        sets = feature_sets(texts, _WORD_BYTES, self)
        empty_rows = np.flatnonzero(sets.sizes == 0)
        row_indices = np.arange(len(texts))
        if not (self.window and len(empty_rows)):
            return sets
        row_indices[empty_rows] = len(texts) + np.arange(len(empty_rows))
        return Ragged.concatenate(
            [sets, feature_sets(texts.take(empty_rows), make_translation_table(), self)]
        ).take(row_indices)

    def n_settled(self, words: np.ndarray) -> int:
        """Count the leading words that start a window in which every chain is complete."""
        content_indices = np.flatnonzero(
            ~_is_in_word_list(words, [*self.anchors, *self.stop_words])
        )
        span = self.chain_length * self.distance
        return (
            content_indices[-span] - (self.window or 1) + 1
            if len(content_indices) >= span
            else 0
        )

    def starting_in(self, words: Ragged, n_words: int | None = None) -> Ragged:
        """Return the signatures of the anchors and windows that start within the first ``n_words`` words."""
        row_indices = words.owners
        is_anchor = _is_in_word_list(words.values, self.anchors)
        is_content = ~is_anchor & ~_is_in_word_list(words.values, self.stop_words)
        content_hashes = np.append(words.values[is_content], np.uint64(0))
        n_content_before = np.cumulative_sum(is_content, include_initial=True)
        next_content = n_content_before[1:]
        content_end = n_content_before[words.bounds[1:]][row_indices]
        chain_hashes = words.values
        n_missing = np.zeros_like(words.values)
        for step in range(1, self.chain_length + 1):
            positions = next_content + step * self.distance - 1
            is_missing = positions >= content_end
            chain_hashes = (
                chain_hashes * GOLDEN
                + content_hashes[np.where(is_missing, -1, positions)]
            )
            n_missing += is_missing
        # A rank packs the number of missing chain words above the 48-bit signature. Anchors with a chain use -1,
        # so they are the minimum of any window that contains them, which suppresses the fallback.
        ranks = (n_missing << 48 | mix64(chain_hashes) >> 16).view(np.int64)
        is_valid_anchor = is_anchor & (n_missing < self.chain_length)
        candidates = Ragged(np.where(is_valid_anchor, -1, ranks), words.bounds)
        selected_ranks = np.where(
            is_valid_anchor,
            ranks,
            _window_minima(candidates, self.window) if self.window else -1,
        )
        selected_indices = np.flatnonzero(
            ((selected_ranks >= 0) & is_run_start(selected_ranks, row_indices))[
                :n_words
            ]
        )
        return Ragged(
            selected_ranks[selected_indices].view(np.uint64) & (2**48 - 1),
            np.searchsorted(selected_indices, words.bounds),
        )


class SpotSignatureMatcher(JoinMethod):
    """Matches signature sets within length partitions, using an inverted index of their rarest signatures."""

    def __init__(self, threshold: float, rules: SpotSignatureConfig):
        super().__init__(threshold)
        self.rules = rules

    def sets(self, texts: pa.Array) -> Ragged:
        return self.rules.signatures(texts)

    def keys(self, sets: Ragged, bands: np.ndarray) -> tuple[Ragged, np.ndarray]:
        return self.element_keys(sets, bands)

    def difference_bound(self, sets: Ragged) -> DifferenceBound:
        _, signature_ids, posting_sizes = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        postings = Ragged.of_sizes(
            sets.owners[np.argsort(signature_ids)], posting_sizes
        )
        set_signatures = Ragged(signature_ids, sets.bounds)
        sizes = sets.sizes

        def count_symmetric_difference(
            probe: int, candidates: np.ndarray
        ) -> np.ndarray:
            posting_indices = ranges(
                postings.bounds[set_signatures.at(probe)],
                posting_sizes[set_signatures.at(probe)],
            )
            return (
                sizes[probe]
                + sizes[candidates]
                - 2
                * np.bincount(postings.values[posting_indices], minlength=len(sizes))[
                    candidates
                ]
            )

        return count_symmetric_difference


def fingerprint(
    text: Column | str, rules: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Concatenate a text's signatures in ascending order, as 12 hex digits each. Null yields an empty string."""
    return make_text_udf(lambda texts: _to_hex(rules.signatures(texts)), "string")(text)


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints. Null counts as empty, and two empty fingerprints score 1."""
    jaccard_udf = make_text_udf(
        lambda left, right: pa.array(_jaccard(_from_hex(left), _from_hex(right))),
        "double",
    )
    return jaccard_udf(left_col, right_col)


def compare_texts(
    docs: DataFrame,
    rules: SpotSignatureConfig = SpotSignatureConfig(),
    **others: Column | str,
) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, plus ``NAME_fingerprint`` and similarity ``near_NAME`` for each other text.

    Equivalent to applying ``fingerprint`` and ``fingerprint_similarity`` to each row, but runs in a single pass.
    """
    fields = [
        "fingerprint string",
        *(f"`{name}_fingerprint` string, `near_{name}` double" for name in others),
    ]
    names = [
        "fingerprint",
        *(
            column
            for name in others
            for column in (f"{name}_fingerprint", f"near_{name}")
        ),
    ]

    def compare(*texts: pa.Array) -> pa.Array:
        base_sets, *other_sets = map(rules.signatures, texts)
        columns = [
            _to_hex(base_sets),
            *(
                column
                for sets in other_sets
                for column in (_to_hex(sets), _jaccard(base_sets, sets))
            ),
        ]
        return pa.StructArray.from_arrays(columns, names)

    temp_col = unique_column_name(docs, "found")
    compared = docs.withColumn(
        temp_col, make_text_udf(compare, ", ".join(fields))("text", *others.values())
    )
    return compared.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def group_by_signatures(
    docs: DataFrame,
    threshold: float = 0.8,
    rules: SpotSignatureConfig = SpotSignatureConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Group documents into connected components, linking pairs with fingerprint similarity of at least ``threshold``.

    There are no false negatives. Null or blank texts never match. Rows with a null ``doc_id`` never match either,
    and get a null component. Rows with the same ``doc_id`` are all returned, in the same component.

    Returns:
        Per row: ``doc_id``, ``n_signatures`` and ``component_id``, the smallest ``doc_id`` in its group.
    """
    return group_similar(
        docs, SpotSignatureMatcher(threshold, rules), tile_bytes
    ).withColumnRenamed("size", "n_signatures")


def _is_in_word_list(hashes: np.ndarray, words: Sequence[str]) -> np.ndarray:
    word_hashes = Words.of(pa.array(words, pa.string()), _WORD_BYTES).hashes().values
    return pc.is_in(hashes, pa.array(word_hashes)).to_numpy(zero_copy_only=False)


def _window_minima(lists: Ragged, width: int) -> np.ndarray:
    """Return the minimum of the ``width`` values starting at each position, or -1 where fewer remain.

    A list shorter than ``width`` is treated as a single window.
    """
    minima, covered = lists.values.copy(), 1
    n_remaining = np.repeat(lists.bounds[1:], lists.sizes) - np.arange(len(minima))
    while step := min(covered, width - covered):
        np.minimum(
            minima[:-step],
            minima[step:],
            out=minima[:-step],
            where=n_remaining[:-step] > step,
        )
        covered += step
    is_window_start = n_remaining >= width
    is_window_start[lists.bounds[:-1][lists.sizes > 0]] = True
    return np.where(is_window_start, minima, -1)


def _jaccard(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the row-wise Jaccard similarity.

    The row index is packed above each 48-bit signature, so a single search covers the whole slice.
    """
    left_keys, right_keys = (
        sets.owners << 48 | sets.values.view(np.int64) for sets in (left, right)
    )
    intersection_sizes = Ragged(
        np.append(right_keys, -1)[np.searchsorted(right_keys, left_keys)] == left_keys,
        left.bounds,
    ).sums()
    union_sizes = left.sizes + right.sizes - intersection_sizes
    return np.divide(
        intersection_sizes,
        union_sizes,
        out=np.ones(left.n_lists),
        where=union_sizes > 0,
    )


def _to_hex(sets: Ragged) -> pa.Array:
    digits = (
        sets.values.astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, 2:]
        .tobytes()
        .hex()
        .encode()
    )
    return (
        Ragged(np.frombuffer(digits, np.uint8), 12 * sets.bounds)
        .to_binary()
        .cast(pa.string())
    )


def _from_hex(fingerprints: pa.Array) -> Ragged:
    digits = Ragged.from_binary(fingerprints, np.uint8)
    signature_bytes = np.frombuffer(
        bytes.fromhex(digits.values.tobytes().decode()), np.uint8
    ).reshape(-1, 6)
    return Ragged(
        np.pad(signature_bytes, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64),
        digits.bounds // 12,
    )
