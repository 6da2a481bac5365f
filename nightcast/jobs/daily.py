"""Single entry point for the three scheduled daily jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.jobs.forecast import FORECAST_JOB, ForecastInputs, run_forecast
from nightcast.jobs.log import JobLog, get_run_date
from nightcast.jobs.shelter import SHELTER_JOB, ingest_shelter
from nightcast.jobs.weather import WEATHER_JOB, ingest_weather
from nightcast.ml.search import FULL_SEARCH, SearchConfig
from nightcast.sources.feed import Feed
from nightcast.sources.tables import read_table
from nightcast.storage.files import Folder
from nightcast.storage.warehouse import Warehouse

DAILY_JOBS = (SHELTER_JOB, WEATHER_JOB, FORECAST_JOB)


def run_daily_jobs(
    data_dir: str,
    warehouse: Warehouse,
    run_ts: datetime,
    models_dir: Folder | None = None,
    derive_features: bool = False,
    feed: Feed | None = None,
    stop_after: str = FORECAST_JOB,
    plan: SearchConfig = FULL_SEARCH,
) -> DataFrame:
    """Run shelter ingestion, weather ingestion and the forecast in order, and return the run's log entries.

    All inputs are read from ``data_dir``, including the feed unless ``feed`` is given. The forecast uses the
    precomputed features, or builds them from the ingested data if ``derive_features`` is set. ``plan`` configures
    the search for any model that has not been saved yet.

    To resume, call again with the same ``run_ts``. Jobs with a log entry are skipped. A job interrupted after
    writing its data but before logging detects the existing rows and only adds the log entry.
    """
    spark = warehouse.spark
    job_log = JobLog(warehouse)
    run_date = get_run_date(run_ts)

    def run_shelter_job() -> None:
        history_df = read_table(spark, data_dir, "shelter_nights")
        ingest_shelter(
            feed or Feed.from_tables(spark, data_dir),
            history_df,
            warehouse,
            run_date.year,
            run_ts,
        )

    def run_weather_job() -> None:
        ingest_weather(
            read_table(spark, data_dir, "weather_responses"), warehouse, run_ts
        )

    def run_forecast_job() -> None:
        if derive_features:
            inputs = ForecastInputs.from_loads(data_dir, warehouse, run_date.year)
        else:
            inputs = ForecastInputs.from_tables(spark, data_dir)
        run_forecast(inputs, warehouse, run_date, run_ts, models_dir, plan=plan)

    jobs = {
        SHELTER_JOB: run_shelter_job,
        WEATHER_JOB: run_weather_job,
        FORECAST_JOB: run_forecast_job,
    }
    for job_name in DAILY_JOBS[: DAILY_JOBS.index(stop_after) + 1]:
        if not job_log.has_finished(job_name, run_ts):
            jobs[job_name]()
    return job_log.read().filter(
        (F.col("run_ts") == run_ts) & F.col("job").isin(*DAILY_JOBS)
    )
