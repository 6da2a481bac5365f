"""Generic table writer with create and write dispositions."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrame

from nightcast.operators.columns import normalize_column_names
from nightcast.storage.table import Table
from nightcast.storage.warehouse import Warehouse


class CreateDisposition(StrEnum):
    """Whether an upload may create the target table."""

    IF_NEEDED = "create_if_needed"
    NEVER = "create_never"


class Write(StrEnum):
    """Write disposition: how an upload handles existing rows in the target table."""

    APPEND = "write_append"
    TRUNCATE = "write_truncate"
    EMPTY = "write_empty"


@dataclass(frozen=True)
class UploadResult:
    """The outcome of an upload: ``written``, or ``refused`` with a reason and the table left unchanged."""

    job_id: str
    table: str
    status: str
    reason: str | None
    created_at: datetime
    started_at: datetime


def upload(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    create: CreateDisposition | str = CreateDisposition.IF_NEEDED,
    write: Write | str = Write.APPEND,
    job_id: str | None = None,
) -> UploadResult:
    """Write ``rows`` to the table ``name`` with snake_case column names, if the dispositions allow it.

    The table's existing partitioning is used. An invalid name, an invalid disposition or a schema mismatch raises
    before anything is written. Uploads are idempotent: a ``job_id`` that is already committed is reported as
    written and adds no rows.
    """
    created_at = datetime.now(UTC)
    if not isinstance(rows, DataFrame):
        raise TypeError(f"rows must be a DataFrame, not {type(rows).__name__}")
    create = CreateDisposition(create)
    write = Write(write)
    job_id = job_id or uuid.uuid4().hex
    table = warehouse.table(name, warehouse.table(name).schema)
    reason = _get_rejection_reason(table, create, write)
    started_at = datetime.now(UTC)
    if reason and not table.has_load(job_id):
        return UploadResult(job_id, name, "refused", reason, created_at, started_at)
    (table.append if write is Write.APPEND else table.replace)(
        normalize_column_names(rows), job_id
    )
    return UploadResult(job_id, name, "written", None, created_at, started_at)


def _get_rejection_reason(
    table: Table, create: CreateDisposition, write: Write
) -> str | None:
    if not table.exists():
        return "the table does not exist" if create is CreateDisposition.NEVER else None
    if write is Write.EMPTY and not table.read().isEmpty():
        return "the table has rows"
    return None
