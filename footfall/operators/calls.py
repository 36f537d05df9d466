"""Batch calls to an unreliable web service, with retries.

A service maps a DataFrame of keys to their responses. Retries run as whole passes: each pass materializes
its responses, and only the failed keys go into the next. No task blocks on a per-key retry delay,
and a key with a materialized response is not requested again after executor loss. A task that fails
mid-pass repeats its own calls, so calls must be idempotent.
"""

import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.config import CallPolicy
from footfall.operators.frames import other_columns, union_all
from footfall.operators.joins import join_dimension
from footfall.operators.ordering import top_per_group
from footfall.scratch import materialize

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes distinct keys and a 1-based pass number, and returns each key with its response. ``over_quota`` flags a quota
# rejection, ``n_calls`` is the number of calls the row represents, and ``error`` explains a missing response.
Service = Callable[[DataFrame, int], DataFrame]

# Responses a task buffers before yielding them to Spark. Kept small because each may be a whole web page.
_REPLIES_PER_BATCH = 64

# Cumulative attempt and call counts per key, passed through the service unchanged.
_COUNTER_COLUMNS = ("_attempts", "_calls")


class QuotaExceeded(Exception):
    """Raised when the service rejects a call because the account's quota is exhausted."""


def call_with_retries(
    keys_df: DataFrame, service: Service, is_final: Column, policy: CallPolicy
) -> DataFrame:
    """Return each key's first ``is_final`` response, or else its last, with ``attempts`` and total ``n_calls``.

    Quota rejections do not count as attempts and are always retried.
    """
    over_quota = col("over_quota")
    is_finished = ~over_quota & (
        is_final.eqNullSafe(True) | (col("attempts") == policy.attempts)
    )
    counts = {
        "attempts": col("_attempts") + (~over_quota).cast("int"),
        "n_calls": col("_calls") + col("n_calls"),
    }
    finished_dfs = []
    pending_df = keys_df.withColumns(dict.fromkeys(_COUNTER_COLUMNS, lit(0)))
    for pass_number in count(1):
        responses_df = materialize(
            service(pending_df, pass_number)
            .withColumns(counts)
            .drop(*_COUNTER_COLUMNS),
            "replies",
        )
        finished_dfs.append(responses_df.where(is_finished).drop("over_quota"))
        pending_df = (
            responses_df.where(~is_finished)
            .select(*keys_df.columns, *counts)
            .toDF(*keys_df.columns, *_COUNTER_COLUMNS)
        )
        if pending_df.isEmpty():
            return union_all(finished_dfs)
        time.sleep(policy.wait_seconds)


def live_service(
    request_fn: Callable[..., Mapping], response_schema: str, policy: CallPolicy
) -> Service:
    """Build a service that runs ``request_fn(*key)`` on the executors, in ``policy.concurrency`` tasks.

    ``request_fn`` returns the fields of ``response_schema``. If it raises or returns an invalid value, they are null
    and ``error`` holds the cause; other keys are unaffected. A task backs off after ``QuotaExceeded``.
    """
    call_interval = (
        3600 * policy.concurrency / policy.calls_per_hour
        if policy.calls_per_hour
        else 0
    )
    quota_wait = policy.quota_wait_seconds

    def service(keys_df: DataFrame, pass_number: int) -> DataFrame:
        result_schema = StructType.fromDDL(
            f"{response_schema}, error string, over_quota boolean"
        )
        schema = StructType(keys_df.schema.fields + result_schema.fields)
        key_columns = other_columns(keys_df, *_COUNTER_COLUMNS)
        arrow_schema = to_arrow_schema(schema)

        def fetch_response(key: dict) -> pa.RecordBatch:
            start_time = time.monotonic()
            try:
                response = pa.RecordBatch.from_pylist(
                    [{**request_fn(*map(key.get, key_columns)), **key}], arrow_schema
                )
            except QuotaExceeded:
                response = pa.RecordBatch.from_pylist(
                    [{**key, "over_quota": True}], arrow_schema
                )
                time.sleep(quota_wait)
            except Exception as error:
                response = pa.RecordBatch.from_pylist(
                    [{**key, "error": repr(error)}], arrow_schema
                )
            time.sleep(max(0, start_time + call_interval - time.monotonic()))
            return response

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), _REPLIES_PER_BATCH):
                    yield pa.concat_batches(
                        map(
                            fetch_response,
                            batch.slice(offset, _REPLIES_PER_BATCH).to_pylist(),
                        )
                    )

        responses_df = keys_df.repartition(policy.concurrency, *key_columns).mapInArrow(
            fetch_partition, schema
        )
        return responses_df.fillna({"over_quota": False}).withColumn(
            "n_calls", lit(1).cast("bigint")
        )

    return service


def recorded_service(
    log_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    policy: CallPolicy,
    over_quota: Column | None = None,
) -> Service:
    """Build a service that replays each key's logged responses in order, then returns an error once they run out.

    Use it to replay a past run or test another policy offline. Consecutive ``over_quota`` responses are collapsed
    into one, so the number of passes is at most twice the number of attempts, regardless of log size.
    """
    attempts_df = (
        log_df if over_quota is None else log_df.where(~over_quota.eqNullSafe(True))
    )
    attempts_df = top_per_group(attempts_df, keys, order_by, policy.attempts, "_pass")
    responses_df = materialize(
        attempts_df.withColumn("n_calls", lit(1).cast("bigint")), "recorded"
    )
    responses_df = responses_df.withColumn("over_quota", lit(False))
    if over_quota is not None:
        responses_df = materialize(
            _interleave_refusals(
                responses_df, log_df.where(over_quota), keys, order_by
            ),
            "recorded",
        )

    def service(pending_df: DataFrame, pass_number: int) -> DataFrame:
        joined_df = pending_df.join(
            responses_df.where(col("_pass") == pass_number), list(keys), "left"
        )
        error = when(col("_pass").isNull(), "No reply is recorded")
        return (
            joined_df.withColumn("error", error)
            .fillna({"over_quota": False, "n_calls": 1})
            .drop("_pass")
        )

    return service


def _interleave_refusals(
    attempts_df: DataFrame,
    rejections_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Insert one row per run of quota rejections among each key's few attempts, and renumber the passes."""
    sort_key = struct(*order_by)
    sort_keys_df = attempts_df.groupBy(*keys).agg(
        collect_list(sort_key).alias("_moments")
    )
    n_prior_attempts = zeroifnull(
        array_size(
            F.filter("_moments", lambda attempt_sort_key: attempt_sort_key < sort_key)
        )
    )
    rejection_runs = join_dimension(rejections_df, sort_keys_df, keys, "left").groupBy(
        *keys, n_prior_attempts.alias("_pass")
    )
    collapsed_df = rejection_runs.agg(
        F.count("*").alias("n_calls"), lit(True).alias("over_quota")
    )
    pass_window = Window.partitionBy(*keys).orderBy("_pass", "over_quota")
    return attempts_df.unionByName(collapsed_df, allowMissingColumns=True).withColumn(
        "_pass", row_number().over(pass_window)
    )
