"""Corpus queries that run the operators with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
)

from footfall.llm.collocations import mine_collocations
from footfall.llm.digests import digest_id_lists
from footfall.llm.embeddings import link_near_duplicates
from footfall.llm.jaccard import group_near_duplicates
from footfall.llm.lines import remove_repeated_lines
from footfall.llm.mixing import MixPlan, cycling_weights, plan_mix
from footfall.llm.packing import pack_documents
from footfall.llm.passages import remove_repeated_passages
from footfall.llm.prefix_trie import PrefixTrie
from footfall.llm.quality import NeighbourModel, fit_quality_model, score_quality
from footfall.llm.spot_signatures import compare_texts, group_by_signatures
from footfall.llm.successors import with_next_text
from footfall.llm.token_shards import write_token_corpus
from footfall.llm.urls import ALLOW, BLOCK, classify_urls
from footfall.operators.frames import summary_table
from footfall.scratch import scratch_path

URL_RULES = (
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
)
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
END_OF_DOCUMENT, WINDOW = 1, 2048
END_OF_DOCUMENT_ID = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    return fit_quality_model(
        docs,
        labels.where(~is_held_out()).select("doc_id", col("quality").alias("label")),
    )


def plan_source_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, cycling_weights(*SOURCE_WEIGHTS), [MIX_BUDGET], MAX_REPEATS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    rules = summary_table(spark, URL_RULES, "verdict string, host string, path string")
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label (cosine similarity threshold 0.98) and flag the ones to keep."""
    return link_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into training sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        end_id=END_OF_DOCUMENT,
        window=WINDOW,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, which may be shorter than 400 bytes.
    ``text`` has both kinds of duplicates removed, and partial UTF-8 characters are replaced with U+FFFD.
    """
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_passage_words",
        make_valid_utf8(col("unique").cast("string")).alias("text"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of three or more lines, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_lines_removed")


def fingerprint_report(docs: DataFrame, edit_expr: Column) -> DataFrame:
    """Report each document's fingerprint, group, and similarity to an edited copy and to the next document.

    ``edit_expr`` derives the edited text from ``text`` and ``next_text``.
    """
    paired = with_next_text(docs, group_by_signatures(docs)).withColumn(
        "edited_text", edit_expr
    )
    return compare_texts(paired, edited="edited_text", next="next_text").select(
        "doc_id",
        length("text").cast("bigint").alias("n_chars"),
        sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
        "component_id",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    return plan_source_mix(read_corpus_table(spark, data_dir, "documents")).ledger(
        MIX_BUDGET
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction from a classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts at the lowest-scoring
    split, and ``n`` is the total word count for the language.
    """
    collocations = mine_collocations(read_corpus_table(spark, data_dir, "documents"))
    return collocations.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards, then read back each document's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "tokens")
    stored = write_token_corpus(docs, output_dir, end_id=END_OF_DOCUMENT_ID).documents()
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Report each node's counts (treating bytes as tokens) and a digest of the ids of conversations ending there."""
    nodes = trie.nodes.join(
        digest_id_lists(trie.ends, "node", "conv_id"), "node", "left"
    )
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        col("saved_bytes").alias("saved_tokens"),
        coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )
