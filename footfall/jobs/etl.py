"""ETL job that transforms stored page responses into the enriched museum CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, when

from footfall.config import ListingRules
from footfall.functions.columns import total
from footfall.functions.text import null_if_empty
from footfall.jobs.listings import report_enrichment
from footfall.jobs.parallel import run_in_parallel
from footfall.jobs.reporting import log_summary, log_preview
from footfall.operators.cleaning import (
    CLEANED_COLUMNS,
    FUNNEL_COLUMNS,
    select_valid_rows,
)
from footfall.operators.enrichment import PlaceLookup, enrich
from footfall.operators.extraction import (
    page_problems,
    parse_and_validate_pages,
    summarize_pages,
)
from footfall.operators.headers import OK, TEXT_COLUMNS
from footfall.scratch import materialize
from footfall.sources.csv import write_csv
from footfall.sources.tables import write_table

log = logging.getLogger(__name__)

CSV_FOLDER = "enriched_museums"

# Sort columns that keep records in page order, with their types.
RECORD_ORDER = {"response_id": "bigint", "row_idx": "int"}


@dataclass(frozen=True)
class Extraction:
    """The enriched ``records``, and ``counts`` of the responses and rows that passed each stage."""

    records: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class EtlResult(Extraction):
    """ETL output, with ``records`` read back from ``csv_path``. The path is None if there are no valid rows."""

    csv_path: str | None
    first_records: list[Row]


def replace_blanks_with_null(records: DataFrame) -> DataFrame:
    """Replace empty strings with null, so that jobs give the same results with or without a CSV round trip."""
    return records.withColumns(
        {name: null_if_empty(col(name)) for name in TEXT_COLUMNS}
    )


def extract_records(
    responses: DataFrame,
    lookup: PlaceLookup,
    report_dir: str,
    rules: ListingRules = ListingRules(),
) -> Extraction:
    """Extract, clean and enrich every response's listing. A failed response does not stop the others.

    ``page_problems`` in ``report_dir`` lists failed responses with the failing stage, as well as responses
    with missing columns. ``missing_population`` lists the cities that could not be resolved.
    """
    # Downstream steps only need the reason for a rejected row.
    masked_columns = {
        name: when(col("reason").isNull(), col(name)) for name in CLEANED_COLUMNS
    }
    validated = materialize(
        parse_and_validate_pages(responses, rules)
        .withColumns(masked_columns)
        .drop("visitors"),
        "pages",
    )
    page_counts, enriched = run_in_parallel(
        responses.sparkSession,
        lambda: _report_pages(summarize_pages(validated), report_dir),
        lambda: enrich(select_valid_rows(validated, list(RECORD_ORDER)), lookup),
    )
    return Extraction(
        replace_blanks_with_null(enriched.rows),
        page_counts | report_enrichment(enriched, report_dir),
    )


def run_etl(
    responses: DataFrame,
    lookup: PlaceLookup,
    output_dir: str,
    rules: ListingRules = ListingRules(),
) -> EtlResult:
    """Run ``extract_records`` and overwrite the ``enriched_museums`` CSV in ``output_dir`` with the result.

    If there are no valid rows, no CSV is written and any existing one is preserved.
    """
    extraction = extract_records(responses, lookup, output_dir, rules)
    if not extraction.counts["total_rows"]:
        log.warning("No museum is left after cleaning, so no CSV is written")
        return EtlResult(extraction.records, extraction.counts, None, [])
    path = f"{output_dir}/{CSV_FOLDER}"
    saved_records = write_csv(extraction.records, path)
    return EtlResult(
        saved_records,
        extraction.counts,
        path,
        log_preview("Enriched museums", saved_records, list(RECORD_ORDER), 5),
    )


def _report_pages(pages: DataFrame, report_dir: str) -> dict[str, int]:
    pages = materialize(pages, "outcomes")
    write_table(page_problems(pages), f"{report_dir}/page_problems")
    funnel = pages.agg(
        count("*").alias("responses"),
        count_if(col("outcome") != OK).alias("failed_responses"),
        *(total(name).alias(name) for name in FUNNEL_COLUMNS),
    )
    return log_summary("Extraction", funnel)
