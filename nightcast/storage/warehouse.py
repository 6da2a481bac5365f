"""The root folder for a deployment's tables and models."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from nightcast.storage.files import Folder
from nightcast.storage.scratch import create_scratch_folder
from nightcast.storage.table import BY_MONTH, BY_NIGHT, PartitionSpec, Table

# Default partition specs for the daily jobs' tables, by name pattern. They apply whichever job writes first.
_PARTITION_SPECS = {
    r"raw_\d{4}": BY_MONTH,
    "weather_forecasts": PartitionSpec("month", "forecast_date"),
    "predictions": BY_NIGHT,
}


class Warehouse:
    """A catalog that resolves table names under one root folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.home = Folder(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse for trial runs in the cluster's shared checkpoint folder."""
        return cls(spark, create_scratch_folder(spark).path)

    @property
    def models(self) -> Folder:
        """The default folder for trained models."""
        return self.home.child("_models")

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        stored_by: PartitionSpec | None = None,
    ) -> Table:
        """Return the table ``name``, which need not exist yet."""
        if not isinstance(name, str) or not re.fullmatch(
            r"[A-Za-z]\w*", name, re.ASCII
        ):
            raise ValueError(
                f"a table name is a letter followed by letters, digits or underscores: {name!r}"
            )
        default_spec = next(
            (
                spec
                for pattern, spec in _PARTITION_SPECS.items()
                if re.fullmatch(pattern, name)
            ),
            None,
        )
        return Table(self.home.child(name), schema, stored_by or default_spec)
