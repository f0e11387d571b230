"""Day-partitioned Parquet tables, for jobs that access only a few days at a time."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lurescope.sources.sinks import replace_partitions, write_table
from lurescope.toolkit.files import exists, list_names
from lurescope.toolkit.frames import empty_table


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by ``day_column``, a string column of ``schema`` with values such as ``2025-03-04``."""

    spark: SparkSession
    path: str
    schema: str
    day_column: str = "day"

    def days(self) -> list[str]:
        """Return the stored days in ascending order."""
        prefix = f"{self.day_column}="
        return [
            name.removeprefix(prefix)
            for name in list_names(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the sorted distinct days in ``df``. Dates have low cardinality, so collecting them is safe."""
        return sorted(day for (day,) in df.select(self.day_column).distinct().collect())

    def stored_partitions(self, df: DataFrame, *sub_partitions: str) -> list[str]:
        """Return the existing partitions that ``df`` maps to, e.g. ``day=2025-03-04/hour=7``, without listing others."""
        columns = (self.day_column, *sub_partitions)
        partition_values = df.select(*columns).distinct().collect()
        return self._existing(
            "/".join(f"{column}={row[column]}" for column in columns)
            for row in partition_values
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given days (all by default) without listing the files of any other day."""
        selected_days = self.days() if days is None else set(days)
        return self.read_partitions(
            self._existing(f"{self.day_column}={day}" for day in selected_days)
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, as returned by ``stored_partitions``."""
        if not partitions:
            return empty_table(self.spark, self.schema)
        paths = (f"{self.path}/{partition}" for partition in partitions)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def replace_days(self, df: DataFrame, *sub_partitions: str) -> None:
        """Overwrite the day partitions present in ``df``, or only the affected sub-partitions if any are named."""
        replace_partitions(df, self.path, self.day_column, *sub_partitions)

    def empty_day(self, day: str) -> None:
        """Truncate a day partition."""
        self.empty_partition(f"{self.day_column}={day}")

    def empty_partition(self, partition: str) -> None:
        """Truncate a partition returned by ``stored_partitions``."""
        partition_columns = (
            segment.partition("=")[0] for segment in partition.split("/")
        )
        write_table(
            empty_table(self.spark, self.schema).drop(*partition_columns),
            self.path,
            partition,
        )

    def _existing(self, partitions: Iterable[str]) -> list[str]:
        return sorted(
            partition
            for partition in partitions
            if exists(self.spark, f"{self.path}/{partition}")
        )
