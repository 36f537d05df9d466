"""Fetch wiki pages in bulk into the responses table used by extraction."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from footfall.config import CallPolicy
from footfall.operators.calls import Service, call_with_retries, live_service
from footfall.operators.history import PAGE_KEY
from footfall.operators.ordering import number_rows

TOO_MANY_REQUESTS = 429
FIRST_SERVER_ERROR = 500

# Takes a page title and returns ``http_status`` and ``payload``. Raises if no response is received.
PageClient = Callable[[str], Mapping]


def client_service(client: PageClient, policy: CallPolicy = CallPolicy()) -> Service:
    """Build a page service that calls ``client`` on the executors and sets ``fetched_at`` to the pass start time."""
    service = live_service(client, "http_status int, payload string", policy)
    return lambda titles_df, pass_number: service(titles_df, pass_number).withColumn(
        "fetched_at", current_timestamp()
    )


def fetch_pages(
    titles_df: DataFrame,
    service: Service,
    policy: CallPolicy = CallPolicy(),
    last_id: int = 0,
) -> DataFrame:
    """Return one response per distinct ``page_title``, including failures, with sequential ids after ``last_id``.

    Connection failures, throttling and server errors are retried. Any other response is returned as is. If no
    response was received, ``error`` holds the cause.
    """
    status = col("http_status")
    is_final = (status < FIRST_SERVER_ERROR) & (status != TOO_MANY_REQUESTS)
    responses_df = call_with_retries(
        titles_df.select(*PAGE_KEY).dropna().distinct(), service, is_final, policy
    )
    ids_df = number_rows(responses_df.select(*PAGE_KEY), PAGE_KEY, "position").rows
    response_id = (col("position") + last_id).alias("response_id")
    return responses_df.join(ids_df, list(PAGE_KEY)).select(
        response_id, *PAGE_KEY, "fetched_at", status, "payload", "attempts", "error"
    )
