"""Tables that a stream keeps current by appending changes.

Every micro-batch appends the new rows of the keys that it touched, and the
latest version of a key counts. A key without rows any more is appended too, as
an empty version. Nothing is overwritten, so readers and a restarted stream never
meet half of a change, and a batch that runs twice only repeats itself.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChangeTable:
    """The change table in the folder ``path``; all rows that agree in ``keys`` change together."""

    path: str
    keys: tuple[str, ...]

    def append(self, touched: DataFrame, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the current ones of all keys in ``touched``."""
        versions = touched.select(*self.keys).distinct().join(rows.withColumn("present", F.lit(True)), list(self.keys), "left")
        marked = versions.withColumns({"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(uuid.uuid4().hex)})
        # A key's rows go into one file, so they appear together.
        marked.repartition(*self.keys).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        versions = spark.read.parquet(self.path)
        latest = versions.groupBy(*self.keys).agg(F.max(F.struct("batch", "attempt")).alias("latest")).select(*self.keys, "latest.*")
        return versions.join(latest, [*self.keys, "batch", "attempt"], "left_semi").where("present").drop("present", "batch", "attempt")
