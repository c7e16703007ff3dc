"""Read and write tables in external systems, such as a Cassandra keyspace, through any installed Spark connector."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import from_naive_utc, to_naive_utc
from paysieve.sources.compaction import compact
from paysieve.sources.tables import Table
from paysieve.sources.warehouse import Warehouse

TABLE_PLACEHOLDER = "{table}"


def read_external(
    spark: SparkSession, table: Table, source_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a table from a Spark data source in its declared schema. `{table}` in an option expands to its name."""
    df = (
        spark.read.format(source_format)
        .options(**_resolve_table_options(options, table))
        .load()
    )
    ntz_columns = {
        name: to_naive_utc(name)
        for name, data_type in df.dtypes
        if data_type == "timestamp"
    }
    return table.conform(df.withColumns(ntz_columns)).select(*table.columns)


def to_destination_table(table: Table) -> Table:
    """Return the table keyed by its first column, with a `last_run` column for the run that wrote each row."""
    return Table(table.name, f"{table.schema}, last_run int", key=(table.columns[0],))


class Destination(ABC):
    """An external store that supports upserts by key. Runs are numbered per `name`."""

    name: str

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table from the destination, in its `to_destination_table` schema."""

    @abstractmethod
    def upsert(self, table: Table, df: DataFrame, run: int) -> None:
        """Insert rows, replacing existing rows with the same key."""


def open_destination(
    spark: SparkSession, destination_type: str, settings: Mapping[str, str]
) -> Destination:
    """Open a `folder` destination at the `path` setting, or treat any other type as a Spark connector name."""
    if destination_type != "folder":
        return ConnectorDestination(spark, destination_type, settings)
    if "path" not in settings:
        raise ValueError("a folder destination needs the setting path")
    return FolderDestination(spark, settings["path"])


class FolderDestination(Destination):
    """A destination backed by a separate warehouse. Each upsert is atomic and writes only the given rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Warehouse(spark, folder)
        self.name = self._store.root

    def read(self, table: Table) -> DataFrame:
        return self._store.read(to_destination_table(table))

    def upsert(self, table: Table, df: DataFrame, run: int) -> None:
        with self._store.transaction() as txn:
            txn.upsert(
                to_destination_table(table), df.withColumn("last_run", F.lit(run))
            )
        compact(self._store, to_destination_table(table))


class ConnectorDestination(Destination):
    """Existing tables accessed through a connector whose appends upsert by primary key, as Cassandra's do."""

    def __init__(
        self, spark: SparkSession, source_format: str, options: Mapping[str, str]
    ):
        self._spark = spark
        self._format = source_format
        self._options = options
        self.name = source_format

    def read(self, table: Table) -> DataFrame:
        return read_external(
            self._spark, to_destination_table(table), self._format, self._options
        )

    def upsert(self, table: Table, df: DataFrame, run: int) -> None:
        tz_columns = {
            name: from_naive_utc(name)
            for name, data_type in df.dtypes
            if data_type == "timestamp_ntz"
        }
        writer = df.withColumns(tz_columns | {"last_run": F.lit(run)}).write.format(
            self._format
        )
        writer.options(**_resolve_table_options(self._options, table)).save(
            mode="append"
        )


def _resolve_table_options(options: Mapping[str, str], table: Table) -> dict[str, str]:
    return {
        key: value.replace(TABLE_PLACEHOLDER, table.name)
        for key, value in options.items()
    }
