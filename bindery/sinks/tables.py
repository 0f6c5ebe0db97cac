"""The target table interface and its Spark catalog implementation."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bindery.scratch import allocate_scratch_database, allocate_scratch_dir

# ``insertInto`` reads this setting only from the session config, which is shared across threads.
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_overwrite_mode_lock = threading.Lock()


@dataclass(frozen=True)
class Table(ABC):
    """A reference to a named table that may not exist yet."""

    spark: SparkSession
    name: str

    def companion(self, suffix: str) -> Self:
        """Return a reference to the table ``<name>_<suffix>`` in the same database."""
        return replace(self, name=f"{self.name}_{suffix}")

    def count(self) -> int:
        """Return the current row count."""
        return self.read().count()

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, split_by: str | None = None) -> DataFrame:
        """Read the current rows. ``split_by`` is the partition column for parallel database reads."""

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def create_like(self, source: Self) -> None:
        """Create an empty table with the same definition as ``source``."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows, preserving the table definition. A failure can leave the table empty."""

    @abstractmethod
    def rename(self, target: Self) -> None:
        """Rename the table to ``target.name``."""

    @abstractmethod
    def drop(self) -> None:
        """Drop the table if it exists."""


class CatalogTable(Table):
    """A Parquet table in Spark's catalog."""

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, split_by: str | None = None) -> DataFrame:
        # Streaming queries write through a separate session, leaving our cached file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet {partition_clause}"
        )

    def create_like(self, source: Self) -> None:
        self.spark.sql(f"CREATE TABLE {self.name} LIKE {source.name}")

    def append(self, df: DataFrame) -> None:
        self._in_table_order(df).write.insertInto(self.name)

    def overwrite(self, df: DataFrame) -> None:
        self._in_table_order(df).write.insertInto(self.name, overwrite=True)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``, using dynamic partition overwrite."""
        conf = df.sparkSession.conf
        with _overwrite_mode_lock:
            previous_mode = conf.get(_OVERWRITE_MODE, None)
            conf.set(_OVERWRITE_MODE, "dynamic")
            try:
                self.overwrite(df)
            finally:
                if previous_mode is None:
                    conf.unset(_OVERWRITE_MODE)
                else:
                    conf.set(_OVERWRITE_MODE, previous_mode)

    def partition_dates(self) -> list[date]:
        """List the dates of a date-partitioned table from catalog metadata, without a scan."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [date.fromisoformat(spec.partition("=")[2]) for (spec,) in partitions]

    def drop_partition(self, column: str, value: object) -> None:
        """Drop one partition if it exists."""
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({column} = '{value}')"
        )

    def rename(self, target: Self) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {target.name}")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def _in_table_order(self, df: DataFrame) -> DataFrame:
        return df.select(*self.spark.table(self.name).columns)


@dataclass(frozen=True)
class Warehouse:
    """A run's output location: a catalog database for tables and a directory for CSV exports."""

    spark: SparkSession
    database: str
    root: str

    @classmethod
    def create(cls, spark: SparkSession, database: str, root: str) -> Self:
        """Open a warehouse, creating its database under ``root`` if it does not exist."""
        location = f"{root}/tables".replace("'", r"\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        return cls(spark, database, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty, isolated warehouse in scratch storage for a dry run."""
        return cls.create(
            spark,
            allocate_scratch_database(spark),
            allocate_scratch_dir(spark, "trial"),
        )

    def table(self, name: str) -> CatalogTable:
        """Return a reference to the table ``name`` in the warehouse database."""
        return CatalogTable(self.spark, f"{self.database}.{name}")

    def folder(self, name: str) -> str:
        """Return the warehouse directory that stores files for ``name``."""
        return f"{self.root}/files/{name}"
