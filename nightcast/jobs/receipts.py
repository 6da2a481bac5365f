"""Audit records of the daily loads, shown in the dashboard's metadata panel."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.jobs.log import make_load_id
from nightcast.schemas import BIGINT, DATE, INPUT_SCHEMAS, build_schema
from nightcast.storage.table import Table
from nightcast.storage.upload import upload
from nightcast.storage.warehouse import Warehouse

LOAD_AUDIT_SCHEMA = build_schema(
    {
        **{field.name: field.dataType for field in INPUT_SCHEMAS["upload_jobs"]},
        "n_rows": BIGINT,
        "min_date": DATE,
        "max_date": DATE,
    }
)


def get_load_audit_table(warehouse: Warehouse) -> Table:
    """Return the audit table: one row per load and city, with the ``upload_jobs`` columns, row count and date range."""
    return warehouse.table("load_receipts", LOAD_AUDIT_SCHEMA)


def append_with_audit(
    df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    job: str,
    run_ts: datetime,
    date_col: str,
) -> DataFrame:
    """Append ``df`` to ``table``, write one audit record per city, and return the stored rows.

    Both writes are keyed by the run's load ID, and the audit metrics are computed from the stored rows. If a run
    fails between the two writes, a retry only adds the audit records.
    """
    upload_result = upload(df, warehouse, table.name, job_id=make_load_id(job, run_ts))
    stored_df = table.read(load=upload_result.job_id)
    timestamps = {
        "creation_ms": run_ts,
        "start_ms": run_ts + (upload_result.started_at - upload_result.created_at),
    }
    audit_df = (
        stored_df.dropna(subset="city_key")
        .groupBy("city_key")
        .agg(
            F.concat_ws("-", F.lit(upload_result.job_id), "city_key").alias("job_id"),
            F.lit(job).alias("upload_job"),
            F.lit("DONE").alias("job_status"),
            *(
                F.unix_millis(F.lit(ts)).cast("string").alias(name)
                for name, ts in timestamps.items()
            ),
            F.count("*").alias("n_rows"),
            F.min(date_col).alias("min_date"),
            F.max(date_col).alias("max_date"),
        )
    )
    get_load_audit_table(warehouse).append(audit_df, upload_result.job_id)
    return stored_df
