"""Pair each document with the next one, which serves as an unrelated baseline for similarity metrics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    pmod,
    sequence,
    when,
)

from footfall.llm.documents import bounded_sample
from footfall.operators.frames import shuffle_partitions

_IDS_SAMPLED_PER_RANGE = 64


def with_next_text(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text``, ``next_text`` in id order, and ``component_id`` from ``groups``.

    The last document wraps around to the first. Null text is treated as empty, null ids sort last, and texts with
    the same id sort by code point. Texts are shuffled once, range-partitioned by id. The first document of each range
    is also replicated to the end of the previous range, and each ``groups`` row sorts directly before its document.
    """
    docs = docs.select("doc_id", "text").fillna({"text": ""})
    groups = groups.select("doc_id", "component_id")
    n_ranges = shuffle_partitions(docs)
    ids = groups.select("doc_id").dropna()
    min_id = ids.agg(F.min("doc_id")).dropna()
    sample = bounded_sample(ids, n_ranges * _IDS_SAMPLED_PER_RANGE, "doc_id").union(
        min_id
    )
    sampled_ids = np.unique(sample.toArrow()["doc_id"].to_numpy())
    range_starts = sampled_ids[:: max(1, -(-len(sampled_ids) // n_ranges))]

    @arrow_udf("range int, opens boolean")
    def assign_range(doc_ids: pa.Array) -> pa.Array:
        filled_ids = doc_ids.fill_null(2**63 - 1).to_numpy()
        columns = (np.searchsorted(range_starts, filled_ids, side="right") - 1).astype(
            np.int32
        ), np.isin(filled_ids, range_starts)
        return pa.StructArray.from_arrays(columns, ["range", "opens"])

    assigned = docs.unionByName(groups, allowMissingColumns=True).withColumn(
        "place", assign_range("doc_id")
    )
    replicated = assigned.withColumn(
        "guest", explode(sequence(lit(0), col("place.opens").cast("int")))
    )
    with_range = replicated.withColumn(
        "range", pmod(col("place.range") - col("guest"), lit(max(len(range_starts), 1)))
    )
    window = Window.partitionBy("range").orderBy(
        "guest", asc_nulls_last("doc_id"), "text"
    )
    filled_component = last("component_id", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    next_text = expr("lead(text) IGNORE NULLS").over(window)
    labelled = with_range.repartitionById(n_ranges, "range").withColumns(
        {"component_id": filled_component, "next_text": next_text}
    )
    doc_rows = labelled.where("guest = 0 AND text IS NOT NULL").fillna(
        {"next_text": ""}
    )
    component = when(isnotnull("doc_id"), col("component_id"))
    return doc_rows.select(
        "doc_id", "text", "next_text", component.alias("component_id")
    )
