"""Subcommand handlers. Each handler's name and docstring are used as the subcommand's name and help text."""

import inspect
from argparse import Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightcast.jobs import corrections, marts, shelter, training, weather
from nightcast.jobs.daily import run_daily_jobs
from nightcast.jobs.forecast import (
    ForecastInputs,
    load_all_predictions,
    get_predictions_table,
    run_forecast,
)
from nightcast.jobs.log import get_run_date
from nightcast.jobs.receipts import get_load_audit_table
from nightcast.jobs.report import (
    build_accuracy,
    build_geocodes,
    build_report_base,
    export_selections,
)
from nightcast.ml.search import FULL_SEARCH, LINEAR_SEARCH, SearchConfig
from nightcast.ml.validation import compute_backtest_errors
from nightcast.plans import accuracy as accuracy_plans
from nightcast.plans.loads import upload_panel
from nightcast.plans.report import headline_figures
from nightcast.plans.requests import Selection
from nightcast.queries import build_catalog
from nightcast.session import build_session
from nightcast.settings import HORIZON_NIGHTS, ModelingWindow
from nightcast.sources.feed import Feed
from nightcast.sources.tables import read_table, stream_table
from nightcast.storage import maintenance
from nightcast.storage.files import Folder
from nightcast.storage.warehouse import Warehouse
from nightcast.streaming.occupancy import track_last_week, track_nightly_totals
from nightcast.streaming.predictions import evaluate_forecasts, track_newest
from nightcast.streaming.shelter import ingest_line_stream, ingest_csv_files
from nightcast.streaming.weather import pass_on_once, upsert_freshest

# Streaming jobs whose only input is a single table.
_SINGLE_TABLE_STREAMS = {
    "freshest-weather": (upsert_freshest, "weather_responses"),
    "unique-weather": (pass_on_once, "weather_forecasts"),
    "newest-predictions": (track_newest, "model_predictions"),
    "last-week": (track_last_week, "shelter_nights"),
    "nightly-totals": (track_nightly_totals, "shelter_nights"),
}
STREAMS = ("deliveries", "forecast-grades", *_SINGLE_TABLE_STREAMS)


def daily(options: Namespace) -> None:
    """Run shelter ingestion, weather ingestion and the forecast, resuming an interrupted run."""
    warehouse = _get_warehouse(options)
    models_dir = _models(options)
    feed = _load_feed(options)
    log_df = run_daily_jobs(
        options.data,
        warehouse,
        options.run_ts,
        models_dir,
        options.derive_features,
        feed,
        plan=_get_search_plan(options),
    )
    log_df.show(truncate=False)


def backfill(options: Namespace) -> None:
    """Backfill each year's empty raw table from the archives and the current feed."""
    cutoffs = {**dict.fromkeys(options.years), max(options.years): options.until}
    shelter.backfill(
        _load_feed(options), _get_warehouse(options), cutoffs, options.run_ts
    )


def ingest_shelter(options: Namespace) -> None:
    """Append the feed's new nights to the raw table."""
    history_df = _table(options, "shelter_nights")
    year = options.year or _get_run_date(options).year
    shelter.ingest_shelter(
        _load_feed(options), history_df, _get_warehouse(options), year, options.run_ts
    )


def ingest_weather(options: Namespace) -> None:
    """Append the daily records from the weather responses that are not loaded yet."""
    weather.ingest_weather(
        _table(options, "weather_responses"), _get_warehouse(options), options.run_ts
    )


def quarantine(options: Namespace) -> None:
    """Quarantine feed lines that fail validation."""
    quarantine_table, _ = shelter.quarantine_invalid_lines(
        _load_feed(options), _get_warehouse(options)
    )
    quarantine_table.read().groupBy("reason").count().show()


def correct(options: Namespace) -> None:
    """Apply the current feed's revised and late-arriving records to the history and its flat copy; restate metrics."""
    warehouse = _get_warehouse(options)
    feed = _load_feed(options)
    year = _get_run_date(options).year
    history_df = marts.read_loaded_history(
        _table(options, "shelter_nights"), warehouse, year
    )
    if options.whole_nights:
        corrections.overwrite_nights(feed.current_csv(year), history_df, warehouse)
    else:
        corrections.merge_corrections(
            feed.current_csv(year), history_df, warehouse, options.run_ts
        )
    restated_df = corrections.restate(
        feed,
        history_df,
        _load_predictions(options),
        warehouse,
        options.run_ts,
        options.since,
    )
    restated_df.groupBy("cause").count().show()


def uploads(options: Namespace) -> None:
    """Rebuild the metadata panel of each city's latest shelter and weather upload, including this pipeline's loads."""
    warehouse = _get_warehouse(options)
    panel_table = warehouse.table("upload_panel")
    panel_table.replace(
        upload_panel(
            _table(options, "upload_jobs"), get_load_audit_table(warehouse).read()
        )
    )
    panel_table.read().groupBy("upload_job", "job_status", "is_new").count().show()


def maintain(options: Namespace) -> None:
    """Deduplicate the predictions table, compact its small files and print the superseded directories."""
    table = get_predictions_table(_get_warehouse(options))
    maintenance.maintain(table, ["prediction_id"])
    print(*table.superseded_paths(), sep="\n")


def build_tables(options: Namespace) -> None:
    """Rebuild the cleaned actuals, their join with weather, the modeling sets and the reach sketches."""
    warehouse = _get_warehouse(options)
    history_df = _load_history(options)
    observations_df = _table(options, "weather_history")
    marts.build_current_actuals(history_df, warehouse)
    marts.build_history_weather(history_df, observations_df, warehouse)
    marts.build_modeling_sets(
        history_df,
        observations_df,
        warehouse,
        options.cohort,
        ModelingWindow(*options.window),
    )
    marts.build_reach_sketches(history_df, warehouse)


def train(options: Namespace) -> None:
    """Run model selection for each target, write its leaderboard and save the selected model for forecasting."""
    warehouse = _get_warehouse(options)
    window = ModelingWindow(*options.window)
    datasets = training.ModelingSets.build(
        _load_history(options),
        _table(options, "weather_history"),
        options.cohort,
        window,
    )
    candidates = FULL_SEARCH.candidates[: options.max_models]
    search_config = replace(
        FULL_SEARCH, candidates=candidates, seconds_per_model=options.seconds_per_model
    )
    training.train(
        datasets,
        dict.fromkeys(options.targets, options.keep),
        warehouse,
        search_config,
        _models(options),
    )
    for target in options.targets:
        leaderboard_df = (
            training.get_leaderboard_table(warehouse, target)
            .read()
            .orderBy("status", "model_rank")
        )
        leaderboard_df.select(
            "target",
            "model_rank",
            "model",
            "status",
            "metric",
            "cv_score",
            "test_score",
        ).show()


def forecast(options: Namespace) -> None:
    """Forecast upcoming nights with the saved models and append the results to the predictions table."""
    warehouse = _get_warehouse(options)
    window = ModelingWindow(*options.window)
    if options.derive_features:
        inputs = ForecastInputs.from_loads(
            options.data, warehouse, _get_run_date(options).year
        )
    else:
        inputs = ForecastInputs.from_tables(warehouse.spark, options.data)
    as_of = options.as_of or _get_run_date(options)
    models_dir = _models(options)
    run_forecast(
        inputs,
        warehouse,
        as_of,
        options.run_ts,
        models_dir,
        options.cohort,
        window,
        options.fill,
        _get_search_plan(options),
    )


def report(options: Namespace) -> None:
    """Rebuild the dashboard tables, print summary metrics for the selected rows and optionally export them."""
    warehouse = _get_warehouse(options)
    as_of = options.as_of or _get_run_date(options)
    predictions_df = _load_predictions(options)
    responses_df = _table(options, "geocoder_replies")
    build_geocodes(predictions_df, responses_df, warehouse, as_of)
    base_df = build_report_base(predictions_df, responses_df, warehouse, as_of).read()
    label_filters = (options.organizations, options.locations, options.programs)
    selection = Selection(options.date_from, options.date_to, *label_filters)
    headline_figures(selection.apply(base_df)).show()
    if options.export:
        single_request_df = selection.as_request(warehouse.spark, options.request_id)
        requests_df = (
            _table(options, "report_requests")
            if options.all_requests
            else single_request_df
        )
        export_selections(requests_df, base_df, options.export, as_of)


def accuracy(options: Namespace) -> None:
    """Rebuild the tables that compare forecasts with actuals, and print the error by lead time."""
    tables = build_accuracy(
        _load_predictions(options),
        _load_history(options),
        _get_warehouse(options),
        options.since,
    )
    tables["accuracy_by_lead"].read().orderBy("lead_days").show()


def drilldown(options: Namespace) -> None:
    """Print the nightly actuals and latest forecasts for one program key."""
    nightly_df = accuracy_plans.drilldown(
        _load_predictions(options), _load_history(options), options.pkey, options.since
    )
    nightly_df.show(nightly_df.count(), truncate=False)


def backtest(options: Namespace) -> None:
    """Backtest the count forecast from past origins, and print its error alongside the weekly-mean baseline's."""
    history_df = _load_history(options)
    observations_df = _table(options, "weather_history")
    table = training.save_backtest(
        history_df,
        observations_df,
        _get_warehouse(options),
        options.origins,
        options.start,
    )
    compute_backtest_errors(table.read()).orderBy("origin", "horizon").show(
        len(options.origins) * HORIZON_NIGHTS
    )


def stream(options: Namespace) -> None:
    """Run a streaming job over the files that have landed since its last run."""
    warehouse = _get_warehouse(options)

    def read_stream(table_name: str) -> DataFrame:
        return stream_table(
            warehouse.spark, options.data, table_name, options.files_per_batch
        )

    if options.name == "deliveries" and options.downloads:
        ingest_csv_files(options.downloads, warehouse)
    elif options.name == "deliveries":
        ingest_line_stream(
            read_stream("feed_lines"), _table(options, "feed_resources"), warehouse
        )
    elif options.name == "forecast-grades":
        evaluate_forecasts(
            read_stream("model_predictions"),
            read_stream("shelter_nights"),
            warehouse,
            options.since,
        )
    else:
        job, table_name = _SINGLE_TABLE_STREAMS[options.name]
        job(read_stream(table_name), warehouse)


def query(options: Namespace) -> None:
    """Run a predefined query, and print its first rows or write the full result to Parquet."""
    result_df = build_catalog()[options.name](_spark(options), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def list_queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in build_catalog().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _spark(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_spark(options), options.warehouse)


def _models(options: Namespace) -> Folder | None:
    return Folder(_spark(options), options.models) if options.models else None


def _get_search_plan(options: Namespace) -> SearchConfig:
    return LINEAR_SEARCH if options.linear_only else FULL_SEARCH


def _get_run_date(options: Namespace) -> date:
    return get_run_date(options.run_ts)


def _table(options: Namespace, name: str) -> DataFrame:
    return read_table(_spark(options), options.data, name)


def _load_feed(options: Namespace) -> Feed:
    spark = _spark(options)
    return (
        Feed.from_files(spark, options.downloads)
        if options.downloads
        else Feed.from_tables(spark, options.data)
    )


def _load_history(options: Namespace) -> DataFrame:
    return marts.read_extended_history(
        _table(options, "shelter_nights"),
        _get_warehouse(options),
        _get_run_date(options).year,
    )


def _load_predictions(options: Namespace) -> DataFrame:
    return load_all_predictions(
        _table(options, "model_predictions"), _get_warehouse(options)
    )
