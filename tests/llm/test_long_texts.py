"""Long texts are processed in chunks, which must not change results and must bound memory overhead beyond the output."""

import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import arrays
from footfall.llm.jaccard import ParitySketchJoin
from footfall.llm.join_method import KeyGenerator
from footfall.llm.quality import term_frequencies
from footfall.llm.spot_signatures import SpotSignatureConfig
from footfall.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.corpus import generate_text

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "  ",
        "\n",
        "the ",
        "of ",
        "cat ",
        "dog ",
        "Été",
        "a-very-long-word",
        ".",
        "😀",
    ]
)


@pytest.fixture(scope="module")
def readers():
    encoder = Encoder(default_tokenizer_path())
    sketch_join = ParitySketchJoin(0.8, 5)
    return {
        "tokens": lambda texts: encoder.encode(texts).values,
        "shingles": lambda texts: sketch_join.sets(texts).values,
        "signatures": lambda texts: SpotSignatureConfig().signatures(texts).values,
        "terms": term_frequencies,
        "anchors": lambda texts: SpotSignatureConfig(distance=2, window=None)
        .signatures(texts)
        .values,
        "keys": lambda texts: KeyGenerator(sketch_join)
        .list_keys(pa.record_batch({"text": texts}))[1]
        .values,
    }


@settings(deadline=None)
@given(
    text=st.lists(TEXT_FRAGMENTS, min_size=5, max_size=80).map("".join),
    chunk_bytes=st.integers(2, 40),
)
def test_results_are_independent_of_chunk_size(readers, text, chunk_bytes):
    for name, read in readers.items():
        expected = read(pa.array([text]))
        with patch.object(arrays, "SLICE_BYTES", chunk_bytes):
            assert np.array_equal(read(pa.array([text])), expected), name


@pytest.mark.parametrize("name", ["tokens", "shingles", "signatures", "terms"])
def test_peak_memory_is_bounded_for_25_mb_text(readers, name):
    text = pa.array([generate_text(random.Random(0), 40_000) * 100])
    tracemalloc.start()
    try:
        readers[name](text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert text.nbytes > 25e6 and peak < (130e6 if name == "tokens" else 90e6)
