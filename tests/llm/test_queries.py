"""Check corpus queries on the sample tables against SQL or Python references, some under simulated executor loss."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from footfall.llm import queries, queries_sql
from footfall.llm.chat import format_conversations
from footfall.llm.chat_audit import audit_conversations
from footfall.llm.prefix_trie import build_trie, digest_turns
from footfall.llm.tokens import default_tokenizer_path
from footfall.session import ARROW_BATCH_SETTINGS
from tests.llm.corpus import (
    generate_vectors_at_cosine,
    cosine_clusters_reference,
    remove_repeats_reference,
    split_words,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    losing_outputs,
    run_sql,
    session_settings,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        doc_id: text or ""
        for doc_id, text, *_ in sorted(read_stored_rows(folder, "documents"))
    }


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def audited_conversations(spark, folder):
    return audit_conversations(
        format_conversations(queries.read_corpus_table(spark, folder, "conversations"))
    )


def trie_report(spark, folder):
    return queries.trie_report(
        build_trie(
            digest_turns(queries.read_corpus_table(spark, folder, "conversations"))
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.repeated_lines,
        queries.near_duplicate_groups,
        queries.phrase_collocations,
        audited_conversations,
        trie_report,
    ],
)
def test_query_matches_sql_reference_under_executor_loss(spark, folder, query):
    with losing_outputs(spark):
        actual = query(spark, folder).toArrow()
    expected = run_sql(getattr(queries_sql, query.__name__.upper()), folder)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_embedding_duplicates_match_all_pairs_reference(spark, folder, tmp_path):
    stored = pq.read_table(f"{folder}/embeddings.parquet").to_pydict()
    rng = np.random.default_rng(0)
    vectors = np.array(stored["embedding"])
    labels = np.array(stored["label"])
    vectors = np.vstack(
        [
            vectors,
            generate_vectors_at_cosine(rng, vectors[:60], 0.997),
            generate_vectors_at_cosine(rng, vectors[:60], 0.97),
        ]
    )
    vectors = vectors.astype(np.float32)
    labels = np.concatenate([labels, labels[:40], labels[40:60] + 1, labels[:60]])
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    pq.write_table(
        make_arrow_table(rows, "vec_id long, embedding array<float>, label int"),
        tmp_path / "embeddings.parquet",
    )
    expected = cosine_clusters_reference(vectors.astype(float), labels)
    assert sum(not is_retained for *_, is_retained in expected) == 40
    assert_same_rows(queries.embedding_duplicates(spark, str(tmp_path)), expected)


def test_packed_pieces_are_contiguous_in_documents_and_sequences(
    spark, folder, token_ids
):
    with losing_outputs(spark):
        pieces = queries.packed_pieces(spark, folder).collect()
    ids = {
        doc_id: np.array([*tokens, 1], "<u4") for doc_id, tokens in token_ids.items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        doc_offsets[doc_id] += length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_stored_token_ids_match_tokenizer(spark, folder, token_ids):
    with losing_outputs(spark):
        stored = queries.stored_token_ids(spark, folder).collect()
    ids = [np.array([*tokens, 0], "<u4") for tokens in token_ids.values()]
    assert_same_rows(
        stored,
        zip(
            token_ids,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(zlib.crc32, ids),
        ),
    )


def test_repeated_substrings_match_brute_force_window_counts(spark, folder, texts):
    encoded = [text.encode() for text in texts.values()]
    window_hashes = [
        np.array(
            [hash(text[start : start + 400]) for start in range(len(text) - 399)],
            np.int64,
        )
        for text in encoded
    ]
    values, counts = np.unique(np.concatenate(window_hashes), return_counts=True)
    expected = []
    reference_results = remove_repeats_reference(texts.values(), 51, 400)
    for doc_id, text, doc_hashes, (unique, n_words) in zip(
        texts, encoded, window_hashes, reference_results
    ):
        removed_mask = np.zeros(len(text), bool)
        for start in np.flatnonzero(counts[np.searchsorted(values, doc_hashes)] > 1):
            removed_mask[start : start + 400] = True
        retained_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        n_spans = len(re.findall(b"\1+", removed_mask.tobytes()))
        dedup_fields = (
            hashlib.sha256(retained_bytes).hexdigest(),
            n_words,
            unique.decode(errors="replace"),
        )
        expected.append(
            (doc_id, len(text), int(removed_mask.sum()), n_spans, *dedup_fields)
        )
    with losing_outputs(spark):
        assert_same_rows(queries.repeated_substrings(spark, folder), expected)


def test_document_is_more_similar_to_edited_copy_than_to_next_document(
    spark, folder, texts
):
    docs = queries.read_corpus_table(spark, folder, "documents")
    edit = expr("left(text, length(text) * 3 div 4)")
    rows = sorted(queries.fingerprint_report(docs, edit).collect())
    assert [row.doc_id for row in rows] == list(texts)
    for row, next_row, text in zip(rows, rows[1:] + rows[:1], texts.values()):
        edited_hash = hashlib.sha256(text[: len(text) * 3 // 4].encode()).hexdigest()
        assert (row.n_chars, row.edited_sha256) == (len(text), edited_hash)
        hashes, next_hashes = (
            set(re.findall(".{12}", record.fingerprint)) for record in (row, next_row)
        )
        assert row.near_next == (
            len(hashes & next_hashes) / len(hashes | next_hashes)
            if hashes | next_hashes
            else 1
        )
    assert len(
        {(texts[row.doc_id], row.fingerprint, row.component_id) for row in rows}
    ) == len(set(texts.values()))
    margins = np.array([row.near_edited - row.near_next for row in rows])
    assert np.mean(margins > 0) > 0.98 and margins.mean() > 0.5


def test_sampled_size_per_source_is_close_to_target(spark, folder, texts):
    by_source = defaultdict(list)
    for row in queries.mixed_sources(spark, folder).collect():
        assert (
            row.size == len(split_words(texts[row.doc_id]))
            and row.taken <= 2 * row.size
        )
        by_source[row.source].append(row)
    names = sorted(by_source, key=lambda name: (name is None, name))
    sizes = np.array([sum(row.size for row in by_source[name]) for name in names])
    weights = np.resize([5, 2, 1], len(names))
    targets = 1.5 * sizes.sum() * weights / weights.sum()
    while (excess := np.maximum(targets - 2 * sizes, 0).sum()) > 0:
        uncapped_weights = weights * (targets < 2 * sizes)
        targets = (
            np.minimum(targets, 2 * sizes)
            + excess * uncapped_weights / uncapped_weights.sum()
        )
    for name, size, target in zip(names, sizes, targets):
        rows = by_source[name]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )


def test_unset_arrow_batch_limit_remains_unset(spark, data_root):
    with session_settings(spark, ARROW_BATCH_SETTINGS):
        spark.conf.unset(*ARROW_BATCH_SETTINGS)
        queries.quality_scores(spark, str(data_root / "sf0.001")).collect()
        assert spark.conf.get(*ARROW_BATCH_SETTINGS, None) is None
