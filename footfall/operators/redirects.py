"""Resolve wiki redirects from each title to its final page and that page's stored response."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when, zeroifnull

from footfall.operators.extraction import extract_page_html
from footfall.operators.frames import union_all
from footfall.operators.headers import OK
from footfall.operators.joins import join_dimension, prefilter_by_keys
from footfall.operators.ordering import last_per_key
from footfall.scratch import leaves_only_its_result, materialize

LOOP, NO_PAGE = "LOOP", "NO_PAGE"


def current_redirects(log: DataFrame) -> DataFrame:
    """Return ``page_title`` and ``target_title`` for each redirect that is active as of its latest log entry."""
    latest = last_per_key(log, ["page_title"], ["changed_at", "redirect_id"])
    return latest.select("page_title", "target_title").dropna()


@leaves_only_its_result
def follow_redirects(redirects: DataFrame) -> DataFrame:
    """Return each redirect's ``final_title`` and number of ``hops``. Both are null if it leads into a cycle.

    Uses pointer jumping: each iteration advances a title to its target's target, so a chain of n hops takes about
    log2(n) iterations. An iteration always resolves the pending title closest to the end of its chain. Once one
    resolves nothing, all remaining titles lead into cycles, which are not traversed further.
    """
    first_hop = col("target_title").alias("reached"), lit(1).cast("bigint").alias(
        "hops"
    )
    pending = materialize(
        redirects.select("page_title", *first_hop, lit(False).alias("is_final")),
        "redirects",
    )
    resolved = []
    while True:
        pointers = union_all([pending, *resolved]).toDF(
            "reached", "beyond", "more_hops", "ends"
        )
        joined = join_dimension(
            pending,
            prefilter_by_keys(pointers, pending.select("reached")),
            ["reached"],
            "left",
        )
        updates = {
            "reached": coalesce("beyond", "reached"),
            "hops": col("hops") + zeroifnull("more_hops"),
            "is_final": coalesce("ends", lit(True)),
        }
        updated = materialize(
            joined.withColumns(updates).select(*pending.columns), "jumps"
        )
        resolved.append(updated.where("is_final"))
        pending = updated.where("NOT is_final")
        if not all(
            updated.agg(count_if("is_final"), count_if(~col("is_final"))).first()
        ):
            final_titles = union_all(resolved).select(
                "page_title", col("reached").alias("final_title"), "hops"
            )
            return final_titles.unionByName(
                pending.select("page_title"), allowMissingColumns=True
            )


@leaves_only_its_result
def resolve_titles(
    titles: DataFrame, log: DataFrame, responses: DataFrame
) -> DataFrame:
    """Resolve each distinct ``page_title`` to ``final_title``, ``hops``, ``status`` and the ``response_id`` to extract.

    Titles are matched exactly, and nulls are dropped. A redirect applies even if its source title has responses.
    The latest response that contains a page is selected for the final title; if there is none, the status is
    NO_PAGE. A title that leads into a cycle gets the status LOOP and nulls in the other result columns.
    """
    targets = follow_redirects(current_redirects(log)).withColumn(
        "redirects", lit(True)
    )
    joined = (
        titles.select("page_title")
        .dropna()
        .distinct()
        .join(targets, "page_title", "left")
    )
    is_direct = col("redirects").isNull()
    defaults = {"final_title": col("page_title"), "hops": lit(0)}
    resolved = joined.withColumns(
        {c: when(is_direct, value).otherwise(col(c)) for c, value in defaults.items()}
    )
    resolved = materialize(resolved, "titles")

    candidates = prefilter_by_keys(
        responses, resolved.select(col("final_title").alias("page_title"))
    )
    valid_responses = (
        extract_page_html(candidates)
        .where(col("fetch_status") == OK)
        .drop("fetch_status", "html")
    )
    latest = last_per_key(
        valid_responses, ["page_title"], ["fetched_at", "response_id"]
    )
    pages = materialize(
        latest.select(col("page_title").alias("final_title"), "response_id"), "pages"
    )
    status = (
        when(isnull("final_title"), LOOP)
        .when(isnull("response_id"), NO_PAGE)
        .otherwise(OK)
    )
    with_responses = join_dimension(resolved, pages, ["final_title"], "left")
    return with_responses.select(
        "page_title", "final_title", "hops", status.alias("status"), "response_id"
    )
