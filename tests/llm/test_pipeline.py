import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from footfall.scratch import materialize
from tests.llm.corpus import (
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus_tables(folder, texts, labels):
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], text and len(text) or 0)
        for n, text in texts.items()
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality int"),
        folder / "labels.parquet",
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean = {n: "\n".join(generate_text(rng, 30) for _ in range(4)) for n in range(60)}
    # Synthetic spam: a single repeated word.
    spam = {n: f"spam{n} " * 80 for n in range(100, 130)}
    unique_text = generate_text(rng, 50)
    single_line = generate_text(rng, 200)
    injected = {
        200: clean[1],
        201: f"{clean[2]}\n{unique_text}",
        202: single_line,
        203: apply_random_edits(rng, single_line, 2),
        204: None,
        205: "",
    }
    folder = write_corpus_tables(
        tmp_path,
        clean | spam | injected,
        [(n, int(n in clean)) for n in [*clean, *spam][::2]],
    )

    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    results = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder), name)
        results.append(docs.collect())
    quality_filtered, line_deduped, doc_deduped, mixed, pieces = results

    assert {row.doc_id for row in quality_filtered} == {*clean, 200, 201, 202, 203}
    assert {row.doc_id: row.text for row in line_deduped} == clean | {
        201: unique_text,
        202: single_line,
        203: injected[203],
    }
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in doc_deduped) == [*clean, 201, 202]
    copies = Counter(row.doc_id for row in mixed)
    assert {copies[row.doc_id] for row in doc_deduped if row.source == "a"} == {2}
    assert {copies[row.doc_id] for row in doc_deduped if row.source is None} == {0, 1}
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copies


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_tables(tmp_path, {}, [])).collect()
        == []
    )


def test_rejects_corpus_without_training_labels(spark, tmp_path):
    with pytest.raises(ValueError, match="nothing to learn"):
        corpus_pipeline.run(
            spark, write_corpus_tables(tmp_path, {1: "some words"}, [(2, 1)])
        )


_rng = random.Random(1)
PASSAGE = "\n".join(generate_text(_rng, 30) for _ in range(3))
OWN = generate_text(_rng, 8)
LONG_TEXT = "\n".join(generate_text(_rng, 100) for _ in range(1000))

# A duplicate row, a tie between two ids, two rows with null ids, a very long text, and null or blank texts.
EDGE_CASE_ROWS = (
    [(1, PASSAGE)] * 2
    + [(2, PASSAGE), (3, f"{PASSAGE}\n{OWN}")]
    + [(None, PASSAGE)] * 2
    + [(4, LONG_TEXT)]
)
BLANK_ROWS = [(5, None), (6, ""), (7, " \n")]


def run_stage_on_edge_cases(spark, stage, folder=""):
    """Run a stage, assert that it preserves the schema and passthrough columns, and count its (doc_id, text) pairs."""
    docs = with_conflicting_columns(
        make_df(
            spark,
            [(*row, None, None, None) for row in EDGE_CASE_ROWS + BLANK_ROWS],
            DOCUMENT_SCHEMA,
        )
    )
    result = materialize(stage(spark, docs, folder), "stage")
    assert result.dtypes == docs.dtypes and preserves_conflicting_columns(result)
    return Counter((row.doc_id, row.text) for row in result.collect())


def test_quality_stage_drops_only_blank_texts(spark, tmp_path):
    folder = write_corpus_tables(
        tmp_path, {}, [(n, 1) for n in range(1, 5)] + [(None, 0), (3, None)]
    )
    assert run_stage_on_edge_cases(
        spark, corpus_pipeline.keep_good_documents, folder
    ) == Counter(EDGE_CASE_ROWS)


def test_line_dedup_stage_keeps_passage_in_first_document(spark):
    output_counts = run_stage_on_edge_cases(spark, corpus_pipeline.cut_repeated_lines)
    assert output_counts == Counter(
        [*EDGE_CASE_ROWS[:2], (3, OWN), (4, LONG_TEXT), *BLANK_ROWS]
    )


def test_document_dedup_stage_keeps_one_non_null_id_row_per_group(spark):
    output_counts = run_stage_on_edge_cases(
        spark, corpus_pipeline.keep_one_of_each_group
    )
    assert output_counts == Counter(
        [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[4:], *BLANK_ROWS]
    )


def test_mixing_stage_samples_every_row_of_single_source_once_or_twice(spark):
    output_counts = run_stage_on_edge_cases(spark, corpus_pipeline.mix_sources)
    input_counts = Counter(EDGE_CASE_ROWS + BLANK_ROWS)
    assert output_counts.keys() == input_counts.keys() and all(
        output_counts[row] in (n, 2 * n) for row, n in input_counts.items()
    )


def test_packing_stage_packs_every_token_of_every_row(spark):
    docs = make_df(
        spark,
        [(*row, None, None, None) for row in EDGE_CASE_ROWS + BLANK_ROWS],
        DOCUMENT_SCHEMA,
    )
    pieces = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs), ""
    ).collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS + BLANK_ROWS
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )
    assert {piece.doc_id for piece in first_pieces if piece.doc_tokens == 1} == {5, 6}
