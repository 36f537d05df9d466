"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.arrays import (
    SPACE,
    Ragged,
    is_oversized_text,
    iter_slices,
    iter_text_chunks,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A worker stops caching new words once the cached words and token ids reach this size.
MAX_CACHE_BYTES = 2**25

_WORDS_PER_CALL, _BYTES_AT_ONCE = 256, 2**21
_BREAKS, _MARKS = b" \n", b".,"
_AFFIXES = ("continuing_subword_prefix", "end_of_word_suffix")


def default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The encoder stores the tokenizer definition, so only the process that creates it needs the file. A byte-level
    tokenizer never merges across word boundaries, so each distinct word is encoded once and cached, and long
    texts are processed in chunks. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._token_bytes = _token_bytes(json.loads(self._definition))
        self._tokenizer: Tokenizer | None = None
        self._known = pa.table(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the uint32 token ids of each text. A null text produces no tokens."""
        if self._token_bytes is None:
            return self._encode(Ragged.from_binary(texts, np.uint8))
        if is_oversized_text(texts):
            return Ragged.of_one(
                Ragged.concatenate(
                    map(self._encode_by_word, iter_text_chunks(texts, _ends_word))
                ).values
            )
        return self._encode_by_word(texts)

    def documents(
        self, batches: Iterator[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        """For each batch slice, yield the ``doc_id`` values and each ``text``'s token ids with ``end_id`` appended."""
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _BYTES_AT_ONCE):
                ids = self.encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
                yield batch["doc_id"][row_slice], Ragged.of_sizes(
                    terminated_ids, ids.sizes + 1
                )

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.from_binary(texts, np.uint8)
        word_bounds = _word_bounds(text_bytes)
        words = Ragged(text_bytes.values, word_bounds).to_binary().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(word_bounds, text_bytes.bounds)]
        )

    def _look_up(self, words: pa.Array) -> Ragged:
        indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(
            Ragged.from_binary(new_words, np.uint8)
        ).to_binary()
        if self._known.nbytes < MAX_CACHE_BYTES:
            new_entries = pa.table({"word": new_words, "ids": new_ids})
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        ids = Ragged.from_binary(
            pa.chunked_array([*cached_ids.chunks, new_ids]), np.uint32
        )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: Ragged) -> Ragged:
        """Batch words that cannot merge into one tokenizer call, then split the ids by word using token byte lengths."""
        is_batch_boundary = ~_ends_word(words.values)[words.bounds]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids = self._encode(Ragged(words.values, words.bounds[is_batch_boundary])).values
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), words.bounds, side="right"
            ),
        )

    def _encode(self, texts: Ragged) -> Ragged:
        if self._tokenizer is None:
            # Spark already runs a worker on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        strings = texts.to_binary().cast(pa.string()).to_pylist()
        ids = [
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids
            for string in strings
        ]
        return Ragged.of_sizes(
            np.fromiter(chain.from_iterable(ids), np.uint32), list(map(len, ids))
        )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length, or None unless the tokenizer is byte-level and splits at ``_ends_word``."""
    splitter = config.get("pre_tokenizer") or {}
    model = config["model"]
    added = config["added_tokens"]
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    alters_text = config.get("normalizer") or any(map(model.get, _AFFIXES))
    spans_words = any(
        set(token["content"].encode()) & set(_BREAKS + _MARKS)
        or token["lstrip"]
        or token["rstrip"]
        for token in added
    )
    if not is_byte_level or model.get("type") != "BPE" or alters_text or spans_words:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _word_bounds(text_bytes: Ragged) -> np.ndarray:
    is_boundary = _ends_word(text_bytes.values)
    is_boundary[text_bytes.bounds] = True
    return np.flatnonzero(is_boundary)


def _ends_word(data: np.ndarray) -> np.ndarray:
    """Return a word boundary mask over byte offsets 0 through ``len(data)``.

    A word ends where a space or newline follows a visible character, or a period or comma follows a letter a-z.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > SPACE) & (before < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 up, such as accented, Greek and Cyrillic letters, are never whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_space, is_punct = (
        np.logical_or(*(after == byte for byte in pair)) for pair in (_BREAKS, _MARKS)
    )
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_visible & is_space | is_letter & is_punct
    return is_word_end
