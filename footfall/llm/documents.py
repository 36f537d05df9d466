"""Shared document utilities: document keys, and helpers that avoid shuffling document text."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from footfall.llm.arrays import iter_slices
from footfall.llm.bloom import MAX_BITS, BloomFilter, optimal_num_bits
from footfall.operators.frames import fits_broadcast, unique_column_name, other_columns

DOC_KEY_COLUMNS = ("id", "variant")

_MAX_ID = 2**63 - 1
_FILTER_ERROR_RATE = 0.03


def document_key() -> list[Column]:
    """Return the composite key (``id``, ``variant``), which identifies documents despite null or duplicate ``doc_id``.

    Rows with the same ``doc_id`` and ``text`` get the same key. It is never null, and a null ``doc_id`` sorts last.
    """
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("id"),
        xxhash64(doc_id.isNull(), "text").alias("variant"),
    ]


def join_document_attributes(
    docs: DataFrame, attributes: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join ``attributes``, a materialized table keyed by ``document_key()``, to ``docs`` as the struct ``output_col``.

    ``how`` is left or inner. If the attributes are too large to broadcast but their ids fit in a Bloom filter, only
    the documents that pass the filter are shuffled. Above that size, all documents are shuffled. Adaptive query
    execution (AQE) splits partitions skewed by heavily duplicated rows.
    """
    join_keys = [unique_column_name(docs, key) for key in DOC_KEY_COLUMNS]
    lookup = attributes.select(
        *DOC_KEY_COLUMNS, struct(*other_columns(attributes, *DOC_KEY_COLUMNS))
    ).toDF(*join_keys, output_col)
    join_condition = [
        doc_key == col(key) for doc_key, key in zip(document_key(), join_keys)
    ]
    if (
        fits_broadcast(attributes)
        or optimal_num_bits(n_rows := attributes.count(), _FILTER_ERROR_RATE) > MAX_BITS
    ):
        return docs.join(lookup, join_condition, how).drop(*join_keys)
    bloom_filter = BloomFilter.of(attributes.select("id"), n_rows, _FILTER_ERROR_RATE)
    doc_id = document_key()[0]
    joined = (
        bloom_filter.filter(docs, doc_id)
        .join(lookup, join_condition, how)
        .drop(*join_keys)
    )
    if how == "inner":
        return joined
    null_struct = lit(None).cast(joined.schema[output_col].dataType)
    return joined.union(
        bloom_filter.filter(docs, doc_id, passing=False).withColumn(
            output_col, null_struct
        )
    )


def bounded_sample(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Sample the ``size`` rows with the lowest hash of the unique key ``key_cols``, or all rows if there are fewer.

    Prefilters to about twice ``size`` rows. Otherwise every task would send its own top ``size`` rows to a single task.
    """
    sample_hash = xxhash64(lit("sample"), *key_cols)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.where(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(size)
    )


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object along with its class definition. Each worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in slices bounded by the byte size of its first argument."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_slices(columns[0])
            ]
        )

    return arrow_udf(apply_in_slices, return_type)
