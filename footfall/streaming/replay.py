"""Replay historical data through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from footfall.streaming.base import StreamJob


def replay(
    history_df: DataFrame, order_by: str, job: StreamJob, inbox: str, n_batches: int = 3
) -> None:
    """Write all of ``history_df`` to ``inbox`` in roughly equal batches, ordered by the ``order_by`` column.

    The job is restarted for each batch and resumes from its checkpoint, like a scheduled run.
    """
    order_col = col(order_by)
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = (
        history_df.agg(percentile_approx(order_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    # The bounds are approximate. Counting those a row exceeds assigns every row to a batch regardless of rounding.
    bounds = sorted(set(bounds or []))
    batch_index = sum(
        (when(order_col > bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    for i in range(len(bounds) + 1):
        history_df.where(batch_index == i).write.mode("append").parquet(inbox)
        job.catch_up(inbox)
