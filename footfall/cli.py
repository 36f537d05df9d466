"""The ``footfall`` command, with one subcommand per job. Cluster settings come from ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from footfall.config import CallPolicy, Holdout, ListingRules
from footfall.jobs.bootstrap import Bootstrap, StageFailed
from footfall.jobs.etl import run_etl
from footfall.jobs.evaluate import evaluate_model, publish_place_scores
from footfall.jobs.export import export_warehouse, load_database
from footfall.jobs.load import (
    backfill_populations,
    load_csv_batch,
    load_etl_output,
    load_records,
    deduplicate_cities,
    upsert_records,
)
from footfall.jobs.refresh import refresh_warehouse
from footfall.jobs.services import ResponseArchive, search_cities
from footfall.jobs.stored_pages import recover_pages, resolve_pages
from footfall.jobs.train import TrainingResult, train_linear_model_from_warehouse
from footfall.models.features import model_features
from footfall.models.scoring import get_latest_model
from footfall.operators.enrichment import PlaceLookup, gazetteer_lookup
from footfall.operators.fetching import client_service
from footfall.operators.geocoding import resolver_service, service_lookup
from footfall.operators.nearest import impute_populations_from_nearest
from footfall.operators.requests import answer_requests
from footfall.plans.catalog import named_queries
from footfall.scratch import scratch_scope
from footfall.session import build_session
from footfall.sources.csv import parse_csv_files, read_csv_folder
from footfall.sources.database import Database
from footfall.sources.model_store import ModelStore
from footfall.sources.tables import open_table, write_table
from footfall.sources.warehouse import MAIN_TABLES, Warehouse
from footfall.sources.web import WIKI_API, Http, GeoNamesClient, WikiClient
from footfall.streaming.base import StreamJob
from footfall.streaming.listings import LatestListings, PageMuseumsJob
from footfall.streaming.monitors import LookupHealth, ModelMonitor, RunningFit
from footfall.streaming.warehouse import WarehouseLoader

log = logging.getLogger(__name__)

Parser = argparse.ArgumentParser
ParsedArgs = argparse.Namespace

PATHS = {
    "archive": "location of the archive of page responses",
    "data": "folder with the input tables as NAME.parquet, or a warehouse",
    "gazetteer": "Parquet table of places",
    "inbox": "folder in which Parquet files arrive",
    "location": "folder for everything the job keeps",
    "model": "location of the saved model",
    "output": "folder for results and reports",
    "records": "Parquet table of enriched rows",
    "redirects": "Parquet table with the log of the wiki's redirects",
    "requests": "Parquet table with city and country, and for a lookup visitors_year",
    "responses": "Parquet table or archive of page responses",
    "titles": "text file with one page title per line",
    "warehouse": "location of the warehouse",
}


class JobFailed(Exception):
    """A job ended without doing what was asked."""


def fetch(spark: SparkSession, options: ParsedArgs) -> None:
    """Fetch wiki pages into an archive of responses."""
    titles = _read_titles(spark, options)
    policy = _build_call_policy(options)
    service = client_service(
        WikiClient(options.api_url, Http(options.user_agent)), policy
    )
    ResponseArchive(spark, options.archive).fetch(titles, service, policy)


def resolve(spark: SparkSession, options: ParsedArgs) -> None:
    """Follow the redirects from page titles, and write the stored responses of their final pages."""
    redirects = open_table(spark, options.redirects, "page_redirects")
    resolved = resolve_pages(
        _read_titles(spark, options),
        redirects,
        _read_responses(spark, options),
        options.output,
    )
    for name, rows in resolved._asdict().items():
        write_table(rows, f"{options.output}/{name}")


def recover(spark: SparkSession, options: ParsedArgs) -> None:
    """Save the raw listing rows of responses that may be cut or damaged."""
    write_table(
        recover_pages(
            _read_responses(spark, options),
            options.output,
            _build_listing_rules(options),
        ),
        f"{options.output}/rows",
    )


def search(spark: SparkSession, options: ParsedArgs) -> None:
    """Find the population of cities through the GeoNames place search."""
    policy = _build_call_policy(options)
    service = resolver_service(GeoNamesClient(options.search_account), policy)
    resolved = search_cities(
        open_table(spark, options.requests, "city_requests"),
        service,
        options.output,
        policy,
    )
    write_table(resolved, f"{options.output}/cities")


def etl(spark: SparkSession, options: ParsedArgs) -> None:
    """Turn page responses into the enriched museum CSV."""
    result = run_etl(
        _read_responses(spark, options),
        _build_place_lookup(spark, options),
        options.output,
        _build_listing_rules(options),
    )
    if not result.counts["rows_read"]:
        raise JobFailed("No response holds a readable listing")


def init(spark: SparkSession, options: ParsedArgs) -> None:
    """Create a warehouse, empty or from existing tables."""
    given = {
        name: path for name in ("cities", "museums") if (path := getattr(options, name))
    }
    Warehouse(spark, options.warehouse).create(
        **{name: open_table(spark, path, name) for name, path in given.items()}
    )


def load(spark: SparkSession, options: ParsedArgs) -> None:
    """Add the new cities and museums of a delivery to the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.records:
        load_records(warehouse, open_table(spark, options.records, "enriched_rows"))
    elif options.csv_table:
        load_csv_batch(
            warehouse,
            parse_csv_files(open_table(spark, options.csv_table, "csv_files")),
        )
    elif options.etl_output:
        load_etl_output(warehouse, options.etl_output)
    else:
        load_csv_batch(warehouse, read_csv_folder(spark, options.csv))


def merge(spark: SparkSession, options: ParsedArgs) -> None:
    """Load enriched rows so that corrected counts replace stored ones."""
    upsert_records(
        Warehouse(spark, options.warehouse),
        open_table(spark, options.records, "enriched_rows"),
    )


def backfill(spark: SparkSession, options: ParsedArgs) -> None:
    """Look up the stored cities that have no population."""
    backfill_populations(
        _open_existing_warehouse(spark, options), _build_place_lookup(spark, options)
    )


def unify(spark: SparkSession, options: ParsedArgs) -> None:
    """Merge the stored cities that are one place under different names."""
    deduplicate_cities(
        _open_existing_warehouse(spark, options),
        open_table(spark, options.gazetteer, "gazetteer"),
    )


def lookup(spark: SparkSession, options: ParsedArgs) -> None:
    """List the stored museums of each requested city, for one year or all."""
    tables = _open_existing_warehouse(spark, options).begin()
    requests = open_table(spark, options.requests, "enriched_rows")
    write_table(
        answer_requests(requests, *map(tables.read, MAIN_TABLES)), options.output
    )


def compact(spark: SparkSession, options: ParsedArgs) -> None:
    """Gather the warehouse's tables after many small loads, and list the folders no longer in use."""
    warehouse = _open_existing_warehouse(spark, options)
    warehouse.compact()
    print(*warehouse.unused_folders(), sep="\n")


def export(spark: SparkSession, options: ParsedArgs) -> None:
    """Copy the warehouse to a relational database."""
    tables = _open_existing_warehouse(spark, options).begin()
    export_warehouse(
        tables.read("cities"),
        tables.read("museums"),
        Database(spark, options.jdbc_url),
        options.output,
    )


def load_jdbc(spark: SparkSession, options: ParsedArgs) -> None:
    """Add the new cities and museums of a delivery straight to a relational database."""
    records = open_table(spark, options.records, "enriched_rows")
    load_database(records, Database(spark, options.jdbc_url), options.output)


def train(spark: SparkSession, options: ParsedArgs) -> None:
    """Train the population line on the warehouse and save it."""
    warehouse = _open_existing_warehouse(spark, options)
    models = ModelStore(spark, options.model)
    _require_saved_model(
        train_linear_model_from_warehouse(warehouse, models, _build_holdout(options))
    )


def evaluate(spark: SparkSession, options: ParsedArgs) -> None:
    """Write the saved model's metrics, the feature profile and the data for its plots."""
    tables = _open_existing_warehouse(spark, options).begin()
    features = model_features(
        tables.read("museums"), tables.read("cities"), ["museum_id"]
    )
    result = evaluate_model(
        features, open_table(spark, options.model, "saved_models"), options.output
    )
    if result.skipped:
        raise JobFailed(f"Nothing was evaluated: {result.skipped}")


def score(spark: SparkSession, options: ParsedArgs) -> None:
    """Predict attendance for every gazetteer place with the saved model."""
    gazetteer = open_table(spark, options.gazetteer, "gazetteer")
    publish_place_scores(
        gazetteer, open_table(spark, options.model, "saved_models"), options.output
    )


def bootstrap(spark: SparkSession, options: ParsedArgs) -> None:
    """Extract, load and train, skipping the stages whose output is still there."""
    responses = _read_responses(spark, options)
    places = _build_place_lookup(spark, options)
    Bootstrap(
        responses,
        places,
        options.location,
        _build_listing_rules(options),
        _build_holdout(options),
    ).start()


def refresh(spark: SparkSession, options: ParsedArgs) -> None:
    """Update the warehouse straight from page responses and retrain the model."""
    result = refresh_warehouse(
        _read_responses(spark, options),
        _build_place_lookup(spark, options),
        Warehouse(spark, options.warehouse),
        ModelStore(spark, options.model),
        options.output,
        _build_listing_rules(options),
        _build_holdout(options),
    )
    _require_saved_model(result.training)


def stream_pages(spark: SparkSession, options: ParsedArgs) -> None:
    """Keep each page's current museums as responses arrive."""
    _run_streaming_job(
        PageMuseumsJob(
            spark,
            options.location,
            _build_place_lookup(spark, options),
            _build_listing_rules(options),
        ),
        options,
    )


def stream_listings(spark: SparkSession, options: ParsedArgs) -> None:
    """Keep each museum's latest count as scraped rows arrive."""
    _run_streaming_job(
        LatestListings(spark, options.location, _build_listing_rules(options)), options
    )


def stream_load(spark: SparkSession, options: ParsedArgs) -> None:
    """Load enriched rows into the warehouse as they arrive."""
    _run_streaming_job(WarehouseLoader(Warehouse(spark, options.warehouse)), options)


def stream_health(spark: SparkSession, options: ParsedArgs) -> None:
    """Count the population service's replies per hour and flag outages."""
    _run_streaming_job(LookupHealth(spark, options.location), options)


def stream_fit(spark: SparkSession, options: ParsedArgs) -> None:
    """Keep each year's population line up to date as enriched rows arrive."""
    _run_streaming_job(RunningFit(spark, options.location), options)


def stream_monitor(spark: SparkSession, options: ParsedArgs) -> None:
    """Score arriving enriched rows and track the saved model's daily error."""
    model = get_latest_model(open_table(spark, options.model, "saved_models"))
    if model is None:
        raise JobFailed("There is no usable saved model")
    _run_streaming_job(ModelMonitor(spark, options.location, model), options)


def query(spark: SparkSession, options: ParsedArgs) -> None:
    """Run a named query, and show its first rows or write all of them."""
    result = named_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def build_parser() -> Parser:
    parser = Parser(
        prog="footfall",
        description="Museum attendance and city population on Apache Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, paths: str, *option_sets: Callable[[Parser], None]
    ) -> Parser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in paths.split():
            sub.add_argument(
                f"--{name}", required=True, metavar="PATH", help=PATHS[name]
            )
        for add_options in option_sets:
            add_options(sub)
        return sub

    command(fetch, "titles archive", _wiki_options, _policy_options)
    command(resolve, "titles redirects responses output")
    command(recover, "responses output", _rules_options)
    command(search, "requests output", _policy_options).add_argument(
        "--search-account", required=True
    )
    command(etl, "responses output", _lookup_options, _rules_options)
    command(init, "warehouse", _seed_options)
    command(load, "warehouse", _delivery_options)
    command(merge, "warehouse records")
    command(backfill, "warehouse", _lookup_options)
    command(unify, "warehouse gazetteer")
    command(lookup, "warehouse requests output")
    command(compact, "warehouse")
    command(export, "warehouse output").add_argument("--jdbc-url", required=True)
    command(load_jdbc, "records output").add_argument("--jdbc-url", required=True)
    command(train, "warehouse model", _holdout_options)
    command(evaluate, "warehouse model output")
    command(score, "gazetteer model output")
    command(
        bootstrap,
        "responses location",
        _lookup_options,
        _rules_options,
        _holdout_options,
    )
    command(
        refresh,
        "responses warehouse model output",
        _lookup_options,
        _rules_options,
        _holdout_options,
    )
    command(
        stream_pages, "inbox location", _stream_options, _lookup_options, _rules_options
    )
    command(stream_listings, "inbox location", _stream_options, _rules_options)
    command(stream_load, "inbox warehouse", _stream_options)
    command(stream_health, "inbox location", _stream_options)
    command(stream_fit, "inbox location", _stream_options)
    command(stream_monitor, "inbox location model", _stream_options)
    command(query, "", _query_options)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        spark = build_session()
        with scratch_scope(spark):
            options.run(spark, options)
    except (
        JobFailed,
        StageFailed,
        AnalysisException,
        FileExistsError,
        ValueError,
    ) as failure:
        log.error("%s", failure)
        return 1
    return 0


def _rules_options(parser: Parser) -> None:
    parser.add_argument(
        "--year",
        type=int,
        default=ListingRules.year,
        help="the year to keep (%(default)s)",
    )
    parser.add_argument(
        "--min-visitors",
        type=int,
        default=ListingRules.min_visitors,
        help="keep counts above this (%(default)s)",
    )
    parser.add_argument(
        "--table-pattern",
        help="regular expression that marks the listing (the year's heading)",
    )


def _build_listing_rules(options: ParsedArgs) -> ListingRules:
    return ListingRules(options.year, options.min_visitors, options.table_pattern)


def _holdout_options(parser: Parser) -> None:
    parser.add_argument(
        "--test-share",
        type=float,
        default=Holdout.test_share,
        help="share held out (%(default)s)",
    )
    parser.add_argument(
        "--seed", type=int, default=Holdout.seed, help="seed of the split (%(default)s)"
    )


def _build_holdout(options: ParsedArgs) -> Holdout:
    return Holdout(options.test_share, options.seed)


def _policy_options(parser: Parser) -> None:
    calls = parser.add_argument_group("calls to a web service")
    calls.add_argument(
        "--attempts",
        type=int,
        default=CallPolicy.attempts,
        help="per key (%(default)s)",
    )
    calls.add_argument(
        "--wait",
        type=float,
        default=CallPolicy.wait_seconds,
        help="seconds to a retry (%(default)s)",
    )
    calls.add_argument(
        "--concurrency",
        type=int,
        default=CallPolicy.concurrency,
        help="at once (%(default)s)",
    )
    calls.add_argument("--calls-per-hour", type=float, help="the service's quota")
    calls.add_argument(
        "--quota-wait",
        type=float,
        default=CallPolicy.quota_wait_seconds,
        help="seconds after a refusal (%(default)s)",
    )


def _build_call_policy(options: ParsedArgs) -> CallPolicy:
    return CallPolicy(
        options.attempts,
        options.wait,
        options.concurrency,
        options.calls_per_hour,
        options.quota_wait,
    )


def _lookup_options(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--gazetteer", metavar="PATH", help=PATHS["gazetteer"])
    source.add_argument(
        "--search-account",
        help="ask the GeoNames place search under this account instead",
    )
    parser.add_argument(
        "--nearest-km",
        type=float,
        help="let a gazetteer place without a population take that of one this near",
    )
    _policy_options(parser)


def _build_place_lookup(spark: SparkSession, options: ParsedArgs) -> PlaceLookup:
    if options.gazetteer:
        places = open_table(spark, options.gazetteer, "gazetteer")
        return gazetteer_lookup(
            impute_populations_from_nearest(places, options.nearest_km)
            if options.nearest_km
            else places
        )
    policy = _build_call_policy(options)
    return service_lookup(
        resolver_service(GeoNamesClient(options.search_account), policy), policy
    )


def _wiki_options(parser: Parser) -> None:
    parser.add_argument(
        "--api-url", default=WIKI_API, help="the MediaWiki API (%(default)s)"
    )
    parser.add_argument(
        "--user-agent", required=True, help="who is asking, with a way to reach you"
    )


def _seed_options(parser: Parser) -> None:
    for table in ("cities", "museums"):
        parser.add_argument(
            f"--{table}", metavar="PATH", help=f"Parquet table of {table} to start with"
        )


def _delivery_options(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--etl-output",
        metavar="PATH",
        help="output folder of the etl command, loaded in page order",
    )
    source.add_argument(
        "--csv",
        metavar="PATH",
        help="CSV file or folder, loaded in the order of the file names",
    )
    source.add_argument(
        "--csv-table", metavar="PATH", help="Parquet table of CSV files"
    )
    source.add_argument("--records", metavar="PATH", help=PATHS["records"])


def _stream_options(parser: Parser) -> None:
    parser.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )


def _run_streaming_job(job: StreamJob, options: ParsedArgs) -> None:
    job.start(options.inbox, options.interval).awaitTermination()


def _query_options(parser: Parser) -> None:
    names = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in named_queries().items():
        summary = function.__doc__.partition("\n")[0]
        sub = names.add_parser(
            name, help=summary.replace("%", "%%"), description=function.__doc__
        )
        sub.add_argument("--data", required=True, metavar="PATH", help=PATHS["data"])
        sub.add_argument(
            "--output",
            metavar="PATH",
            help="write the result as Parquet to this new folder",
        )


def _open_existing_warehouse(spark: SparkSession, options: ParsedArgs) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.holds(*MAIN_TABLES):
        raise JobFailed(f"There is no warehouse at {options.warehouse}")
    return warehouse


def _read_titles(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    return spark.read.text(options.titles).where("value != ''").toDF("page_title")


def _read_responses(spark: SparkSession, options: ParsedArgs) -> DataFrame:
    return open_table(spark, options.responses, "api_responses")


def _require_saved_model(result: TrainingResult | None) -> None:
    if result is None or result.save_error:
        raise JobFailed("No model was saved")
