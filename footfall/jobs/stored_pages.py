"""Resolve redirects and recover listings from malformed stored pages, reporting any failures."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from footfall.config import ListingRules
from footfall.jobs.reporting import log_summary
from footfall.operators.extraction import recover_listings
from footfall.operators.headers import OK
from footfall.operators.redirects import LOOP, NO_PAGE, resolve_titles
from footfall.scratch import materialize
from footfall.sources.tables import write_table


class ResolvedPages(NamedTuple):
    """Resolution results for the ``titles``, and the matching ``responses``, deduplicated and ready for extraction."""

    titles: DataFrame
    responses: DataFrame


def resolve_pages(
    titles: DataFrame, redirect_log: DataFrame, responses: DataFrame, report_dir: str
) -> ResolvedPages:
    """Resolve each ``page_title`` to a stored response. Report loops and missing pages in ``unresolved_titles``."""
    resolved = resolve_titles(titles, redirect_log, responses)
    status = col("status")
    write_table(
        resolved.where(status != OK).drop("response_id"),
        f"{report_dir}/unresolved_titles",
    )
    log_summary(
        "Titles",
        resolved.agg(
            *(
                count_if(status == name).alias(name.lower())
                for name in (OK, NO_PAGE, LOOP)
            )
        ),
    )
    response_ids = resolved.select("response_id").dropna().distinct()
    return ResolvedPages(
        resolved, responses.join(response_ids, "response_id", "left_semi")
    )


def recover_pages(
    responses: DataFrame, report_dir: str, rules: ListingRules = ListingRules()
) -> DataFrame:
    """The rows of ``recover_listings``. ``unrecovered_responses`` lists the responses without any, with the reason."""
    recovered = materialize(recover_listings(responses, rules), "recovered")
    is_failed = col("row_idx").isNull()
    unrecovered = recovered.where(is_failed).select("response_id", "reason", "damage")
    write_table(unrecovered, f"{report_dir}/unrecovered_responses")
    log_summary(
        "Recovery",
        recovered.agg(
            count("row_idx").alias("rows"), count_if(is_failed).alias("lost_responses")
        ),
    )
    return recovered.where(~is_failed).drop("reason")
