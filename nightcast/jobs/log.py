"""Job log with one entry per job run. The entry is written last, so it also serves as a completion marker."""

import logging
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.operators.columns import create_literal_df
from nightcast.schemas import BIGINT, DATE, INT, STRING, TIMESTAMP, build_schema
from nightcast.settings import LOCAL_TIMEZONE
from nightcast.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

DONE = "done"
NO_NEW_DATA = "no_new_data"

LOG_SCHEMA = build_schema(
    {
        "job": STRING,
        "run_ts": TIMESTAMP,
        "status": STRING,
        "n_rows": BIGINT,
        "n_cols": INT,
        "min_date": DATE,
        "max_date": DATE,
        "detail": STRING,
    }
)


@dataclass(frozen=True)
class LogEntry:
    """Summary of a job run's output. ``detail`` explains why nothing was written, or what was skipped."""

    job: str
    run_ts: datetime
    status: str
    n_rows: int
    n_cols: int
    min_date: date | None
    max_date: date | None
    detail: str | None = None

    @classmethod
    def describing(
        cls, job: str, run_ts: datetime, written_df: DataFrame, date_col: str
    ) -> "LogEntry":
        """Build a log entry from the row count, column count and date range of ``written_df``."""
        n_rows, min_date, max_date = written_df.agg(
            F.count("*"), F.min(date_col), F.max(date_col)
        ).first()
        return cls(
            job,
            run_ts,
            DONE if n_rows else NO_NEW_DATA,
            n_rows,
            len(written_df.columns),
            min_date,
            max_date,
        )

    def __str__(self) -> str:
        date_range = (
            f" from {self.min_date} to {self.max_date}" if self.min_date else ""
        )
        detail = f" ({self.detail})" if self.detail else ""
        return f"{self.job}: {self.status}, {self.n_rows} rows of {self.n_cols} columns{date_range}{detail}"


def get_run_date(run_ts: datetime) -> date:
    """Return the run date in the local time zone, which is also the first night of the forecast horizon."""
    return run_ts.astimezone(ZoneInfo(LOCAL_TIMEZONE)).date()


def make_load_id(job: str, run_ts: datetime) -> str:
    """Build the idempotency key for a job's writes, so a rerun with the same ``run_ts`` writes no duplicates."""
    if run_ts.tzinfo is None:
        raise ValueError(f"the run time needs a time zone: {run_ts}")
    return f"{job}-{run_ts.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"


class JobLog:
    """Reads and writes a warehouse's job log table."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._table = warehouse.table("job_log", LOG_SCHEMA)

    def record(self, entry: LogEntry) -> LogEntry:
        """Append ``entry`` unless one already exists for the same job and run."""
        logger.log(logging.WARNING if entry.detail else logging.INFO, "%s", entry)
        entry_df = create_literal_df(self._spark, [astuple(entry)], LOG_SCHEMA)
        self._table.append(entry_df, make_load_id(entry.job, entry.run_ts))
        return entry

    def has_finished(self, job: str, run_ts: datetime) -> bool:
        """Return whether ``job`` has a log entry for ``run_ts``."""
        return self._table.has_load(make_load_id(job, run_ts))

    def read(self) -> DataFrame:
        """Return all log entries."""
        return self._table.read()
