"""Generic exact Jaccard self-join. A ``JoinMethod`` supplies the sets, join keys and candidate filter.

Identical sets are deduplicated first. The rest are assigned to hubs (candidate buckets), where tasks of bounded
size filter and verify them. Sets that are already connected are never compared, so a group of near duplicates
has a cost linear in its size and yields one edge per member.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, min_by, octet_length

from footfall.llm.documents import DOC_KEY_COLUMNS, document_key
from footfall.llm.graph import smallest_reachable
from footfall.llm.hub_links import link_members
from footfall.llm.join_method import DIGEST, JoinMethod, KeyGenerator, summarise_sets
from footfall.llm.neighbourhoods import assign_sets_to_hubs
from footfall.operators.frames import repartition_if_small
from footfall.operators.joins import join_dimension
from footfall.scratch import materialize, materialize_result

# Approximate size of the texts in one tile, in bytes.
TILE_BYTES = 2**22


def group_similar(
    docs: DataFrame, method: JoinMethod, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, set ``size`` and ``component_id``, the smallest id in its connected component.

    Empty sets never match. Rows with a null id never match either, and get a null component. Rows with the
    same id share their edges.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    repartitioned = repartition_if_small(texts, "doc_id")
    key_generator = KeyGenerator(method)

    def build_groups() -> DataFrame:
        keyed = repartitioned.select(
            "doc_id", document_key()[1], octet_length("text").alias("n_bytes"), "text"
        )
        summaries = summarise_sets(keyed, key_generator)
        eligible = summaries.where(col("doc_id").isNotNull() & (col("size") > 0))
        first_doc_aggs = F.min("doc_id").alias("id"), *(
            min_by(name, "doc_id").alias(name) for name in ("variant", "n_bytes")
        )
        distinct_sets = materialize(
            eligible.groupBy(*DIGEST).agg(*first_doc_aggs, count("*").alias("n")),
            "originals",
        )
        duplicates = join_dimension(
            eligible.select("doc_id", *DIGEST),
            distinct_sets.where("n > 1"),
            DIGEST,
            counted_in="n",
        )
        duplicate_edges = duplicates.select(
            col("id").alias("a"), col("doc_id").alias("b")
        ).where("a != b")

        entries = eligible.select(inline("entries"))
        source_texts = repartitioned.dropna().select("text")
        members = assign_sets_to_hubs(
            entries, source_texts, key_generator.list_keys
        ).join(distinct_sets, "number")
        similarity_edges = link_members(_merge_hubs(members), texts, method, tile_bytes)
        components = smallest_reachable(
            materialize(duplicate_edges, "copies").union(similarity_edges)
        ).withColumnRenamed("node", "doc_id")
        labelled = join_dimension(
            summaries.select("doc_id", "size"), components, ["doc_id"], "left"
        )
        return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))

    return materialize_result(docs.sparkSession, "groups", build_groups)


def _merge_hubs(members: DataFrame) -> DataFrame:
    """Merge each hub into the lowest-numbered hub of any of its members, so a group's sets are shuffled only once.

    This runs a single pass, because iterating would chain unrelated sets into one huge hub.
    """
    min_hub = F.min("hub").over(Window.partitionBy("number")).alias("lowest")
    members = materialize(
        members.select("hub", min_hub, *DOC_KEY_COLUMNS, "n_bytes"), "members"
    )
    hub_mapping = (
        members.groupBy("hub")
        .agg(F.min("lowest").alias("merged"), count("*").alias("n"))
        .where("n > 1")
    )
    reassigned = join_dimension(
        members, materialize(hub_mapping, "hubs"), ["hub"], counted_in="n"
    )
    return materialize(
        reassigned.select(
            col("merged").alias("hub"), *DOC_KEY_COLUMNS, "n_bytes"
        ).distinct(),
        "members",
    )
