import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm.arrays import Words, make_translation_table, mix64
from footfall.llm.quality import (
    N_TERMS,
    SHAPE_TERMS,
    WORD_TERMS,
    fit_quality_model,
    score_quality,
)
from footfall.llm.queries import is_held_out, train_quality_model, quality_scores
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, label int"


def corpus():
    """Return synthetic documents: clean text for odd ids and deliberately corrupted text for even ids."""
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(120)]
    return [
        (n, text if n % 2 else text.upper().replace(" ", "!! "))
        for n, text in enumerate(texts)
    ]


def test_held_out_documents_are_classified_correctly(spark, data_root):
    labels = pq.read_table(data_root / "sf0.01" / "labels.parquet").to_pydict()
    quality = dict(zip(labels["doc_id"], labels["quality"]))
    predictions = [
        row
        for row in quality_scores(spark, str(data_root / "sf0.01"))
        .where("held_out")
        .collect()
        if row.doc_id in quality
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in predictions
                    if quality[row.doc_id] == label
                ]
            )
            >= 0.9
        )


def test_scores_are_weighted_votes_of_nearest_neighbours(spark):
    rows = corpus()
    labels = make_df(
        spark,
        [(n, int(n % 2 or n % 10 == 0)) for n in range(200)] + [(None, 1), (3, None)],
        LABEL_SCHEMA,
    )
    model = fit_quality_model(
        documents(spark, rows + rows), labels, max_examples=50, n_neighbours=5
    )
    assert len(model.labels) == 50
    for row in score_quality(documents(spark, rows), model).collect():
        cosines = model.examples @ model.embed(pa.array([row.text]))[0]
        nearest = np.argsort(-cosines)[:5]
        weights = (cosines[nearest] / (1.05 - cosines[nearest])) ** 2
        assert row.score == pytest.approx(
            np.average(model.labels[nearest], weights=weights), abs=1e-8
        )

    edge_cases = [
        (None, rows[1][1]),
        (1, None),
        (1, ""),
        (2, " \n"),
        (3, generate_text(random.Random(1), 150_000)),
    ]
    scored = score_quality(
        with_conflicting_columns(documents(spark, edge_cases)), model
    )
    assert {row.text: round(row.score) for row in scored.collect()} == dict(
        zip([text for _, text in edge_cases], [1, 0, 0, 0, 1])
    )
    assert preserves_conflicting_columns(scored)


def term_features_reference(text):
    words = text.encode().split()
    counts = np.zeros(N_TERMS)
    for word, word_hash in zip(
        words,
        Words.of(pa.array(words), make_translation_table(lower=False))
        .hashes()
        .values.tolist(),
    ):
        char_classes = re.sub(
            rb"[a-z\x80-\xff]",
            b"a",
            re.sub(rb"[A-Z]", b"A", re.sub(rb"[0-9]", b"0", word)),
        )
        shape = bytes(
            [
                char_classes[0],
                char_classes[len(word) // 2],
                char_classes[-1],
                min(len(word) // 4, 4),
            ]
        )
        counts[(word_hash >> 32) * WORD_TERMS >> 32] += 1
        counts[
            WORD_TERMS
            + (
                (mix64(np.array([int.from_bytes(shape)], np.uint64)).item() >> 32)
                * SHAPE_TERMS
                >> 32
            )
        ] += 1
    trigrams = list(zip(words, words[1:], words[2:]))
    counts[WORD_TERMS + SHAPE_TERMS + len(words).bit_length()] = 0.02 * len(words)
    counts[-2:] = 8 * (len(trigrams) - len(set(trigrams))), 8 * sum(
        left == right for left, right in pairwise(words)
    )
    return np.sqrt(counts / len(words))


def test_scores_match_lsa_reference(spark):
    rows = corpus() + [(200, "so so so so, so so 4 U")]
    labels = np.array([n % 2 or n % 10 == 0 for n in range(80)], int)
    frequencies = np.array([term_features_reference(text) for _, text in rows])
    tfidf = frequencies * (
        1 + np.log((1 + len(rows)) / (1 + np.count_nonzero(frequencies, axis=0)))
    )
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    latent = tfidf @ np.linalg.svd(tfidf[:80], full_matrices=False).Vh[:12].T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)

    docs = documents(spark, rows)
    model = fit_quality_model(
        docs, make_df(spark, enumerate(labels.tolist()), LABEL_SCHEMA), n_dimensions=12
    )
    scores = [row.score for row in sorted(score_quality(docs, model).collect())]
    for score, cosines in zip(scores, latent @ latent[:80].T, strict=True):
        nearest = np.argsort(-cosines)[:7]
        weights = (cosines[nearest] / (1.05 - cosines[nearest])) ** 2
        assert score == pytest.approx(
            np.average(labels[nearest], weights=weights), abs=1e-4
        )


def test_vote_includes_all_ties_for_kth_neighbour(spark):
    docs = documents(
        spark, [(n, "the same words") for n in range(5)] + [(5, "OTHER 123")]
    )
    model = fit_quality_model(
        docs,
        make_df(spark, enumerate([1, 0, 0, 1, 0, 1]), LABEL_SCHEMA),
        n_neighbours=2,
    )
    assert score_quality(docs, model).where(
        "doc_id = 0"
    ).first().score == pytest.approx(0.4)


def test_held_out_labels_do_not_leak_into_model(spark):
    labels = make_df(
        spark, [(n, n % 2) for n in range(120)], "doc_id bigint, quality int"
    )
    flipped = labels.withColumn(
        "quality", (labels.quality + is_held_out().cast("int")) % 2
    )
    model, flipped_model = (
        train_quality_model(documents(spark, corpus()), labels_df)
        for labels_df in (labels, flipped)
    )
    assert 0 < len(model.labels) < 120
    assert np.array_equal(model.labels, flipped_model.labels) and np.array_equal(
        model.examples, flipped_model.examples
    )


def test_no_labels_or_no_documents(spark):
    model = fit_quality_model(
        documents(spark, []), make_df(spark, [(1, 1)], LABEL_SCHEMA)
    )
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, [(1, "text")]), model).first().score == 0
