"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the
last preserve the input columns. Nulls in any column are passed through, and empty input produces empty output.
Every stage processes very long texts in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from footfall.llm import queries
from footfall.llm.jaccard import drop_near_duplicates
from footfall.llm.lines import remove_repeated_lines
from footfall.llm.packing import pack_documents
from footfall.llm.quality import score_quality
from footfall.scratch import materialize_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null text or no words.

    Scores depend only on the text, so duplicate rows are kept or dropped together and a null id has no effect.

    Raises:
        ValueError: If the input is not empty but no document has a training label.
    """
    model = queries.train_quality_model(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    if not len(model.labels) and not docs.isEmpty():
        raise ValueError(
            "No document has a quality label that is not held out, so there is nothing to learn from"
        )
    scored_df = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored_df.where(col("score") >= queries.MIN_QUALITY).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute ``n_chars``, and drop documents that become blank as a result.

    Each passage is retained in the document with the lowest id (nulls last). Duplicate rows are treated as one
    document and get the same edits. Rows whose text was already null or blank are kept.
    """
    deduped_df = remove_repeated_lines(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    filtered_df = deduped_df.where(
        (col("n_lines_removed") == 0) | col("text").rlike(r"\S")
    )
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Rows that share an id are deduplicated to one row. Rows with a null id are always kept, and texts with no words
    are not considered duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled documents keep their ids.

    A null source is treated as a separate source, and null or empty texts have zero weight. Duplicate rows are
    sampled the same number of times, as are identical texts with a null id.
    """
    return queries.plan_source_mix(docs).documents(queries.MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their ids and positions in the packed sequences.

    Duplicate rows and rows with a null id are treated as ordinary documents. A null or empty text produces only the
    end-of-document token.
    """
    return pack_documents(docs, end_id=queries.END_OF_DOCUMENT, window=queries.WINDOW)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, lambda: stage(spark, docs, sf_dir))
    return docs
