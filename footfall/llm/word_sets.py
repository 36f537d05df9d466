"""Extract sets of word-level features, such as shingles, from texts of any length."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    Ragged,
    Words,
    ngram_hashes,
    is_oversized_text,
    iter_slices,
    is_run_start,
)


class WordFeatures(Protocol):
    """An extractor whose features each depend only on a starting word and some of the words after it."""

    def starting_in(self, words: Ragged, n_words: int | None = None) -> Ragged:
        """Extract features per list of word hashes. For one list, ``n_words`` limits the starting positions."""

    def n_settled(self, words: np.ndarray) -> int:
        """Return the number of leading words whose features cannot change if more words are appended."""


@dataclass(frozen=True)
class Shingles:
    width: int

    def starting_in(self, words: Ragged, n_words: int | None = None) -> Ragged:
        ngrams = ngram_hashes(words, self.width)
        return ngrams if n_words is None else Ragged.of_one(ngrams.values[:n_words])

    def n_settled(self, words: np.ndarray) -> int:
        return len(words) - self.width + 1


def feature_sets(
    texts: pa.Array, translation_table: bytes, extractor: WordFeatures
) -> Ragged:
    """Return each text's distinct features in ascending order. Long texts are tokenized one chunk at a time."""

    def extract_features(text_slice: pa.Array) -> Ragged:
        if is_oversized_text(text_slice):
            return Ragged.of_one(
                _long_text_features(text_slice, translation_table, extractor)
            )
        return extractor.starting_in(
            Words.of(text_slice, translation_table).hashes()
        ).distinct()

    return Ragged.concatenate(
        extract_features(texts[span]) for span in list(iter_slices(texts)) or [slice(0)]
    )


def _long_text_features(
    text: pa.Array, translation_table: bytes, extractor: WordFeatures
) -> np.ndarray:
    buffer, features = np.zeros(0, np.uint64), []
    for words in Words.in_stretches(text, translation_table):
        buffer = np.concatenate([buffer, words.hashes().values])
        if (n_complete := extractor.n_settled(buffer)) > 0:
            features.append(
                extractor.starting_in(Ragged.of_one(buffer), n_complete).values
            )
            # Keep one processed word in the buffer so the tail is never treated as a separate short text.
            buffer = buffer[n_complete - 1 :]
    features = np.concatenate(
        [*features, extractor.starting_in(Ragged.of_one(buffer)).values]
    )
    features.sort()
    return features[is_run_start(features)]
