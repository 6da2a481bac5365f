"""Distribute this library to the executors' Python workers."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from nightcast.storage.scratch import create_scratch_folder

_shipped_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files("nightcast"), "nightcast"):
            archive.writestr(name, source)
    folder = create_scratch_folder(spark)
    name = f"nightcast-{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, zip_buffer.getvalue())
    sc.addPyFile(folder.child(name).path)
    _shipped_contexts.add(sc)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
