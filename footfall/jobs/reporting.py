"""Helpers for logging row previews and summary metrics from jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

log = logging.getLogger(__name__)


def top_n_rows(df: DataFrame, order_cols: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_cols``. Each task keeps only its top ``n``, avoiding a global sort."""
    return df.orderBy(*order_cols).limit(n)


def log_preview(
    title: str, df: DataFrame, order_cols: Sequence[str], n: int
) -> list[Row]:
    """Log and return the first ``n`` rows."""
    rows = top_n_rows(df, order_cols, n).collect()
    log.info(
        "%s, first %d:%s",
        title,
        len(rows),
        "".join(f"\n  {row.asDict()}" for row in rows),
    )
    return rows


def log_summary(title: str, summary: DataFrame) -> dict:
    """Log a single-row summary and return it as a dict."""
    metrics = summary.first().asDict()
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return metrics
