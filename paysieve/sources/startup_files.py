"""Read and parse the comma-separated startup files that seed the batch log and counters on reset."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.sources.tables import INIT_LINES, OPS_BATCH, OPS_TX_CNT, Table

STARTUP_TABLES = (OPS_BATCH, OPS_TX_CNT)

# Timestamps are formatted like 2023-02-26 02:00:00.000+0200, with a UTC offset of at most 18 hours.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"


def read_startup_files(spark: SparkSession, paths: Mapping[Table, str]) -> DataFrame:
    """Read one file per table into `INIT_LINES` rows. The files are small, so each is read whole."""
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    file_dfs = (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(lines).alias("position", "line"))
        .withColumns(
            {
                "line_id": (F.col("position") + 1).cast("bigint"),
                "target_table": F.lit(table.name),
            }
        )
        for table, path in paths.items()
    )
    return reduce(DataFrame.unionByName, file_dfs).select(*INIT_LINES.columns)


def parse_startup_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Parse a table's valid lines into rows and deduplicate by id, keeping all values from the last line."""
    is_valid, values = _parse(table)
    latest = (
        lines.filter(is_valid)
        .groupBy(values[0])
        .agg(F.max_by(F.struct(*values), "line_id").alias("row"))
    )
    return latest.select("row.*")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that aren't valid for any startup table."""
    return reduce(
        DataFrame.where, (~_parse(table)[0] for table in STARTUP_TABLES), lines
    )


def _parse_timestamp(text: Column) -> tuple[Column, Column]:
    offset = F.substring(text, 24, 5).try_cast("int")
    offset_interval = F.make_dt_interval(
        hours=(offset / 100).cast("int"), mins=offset % 100
    )
    timestamp = F.when(
        text.rlike(TIME_PATTERN),
        F.substring(text, 1, 23).try_cast("timestamp_ntz") - offset_interval,
    )
    return timestamp, (text == "") | timestamp.isNotNull()


def _parse_integer(text: Column) -> tuple[Column, Column]:
    number = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    return number, number.isNotNull()


# Parsers by column type. Each returns the parsed value and whether the field is valid.
_FIELD_PARSERS: dict[str, Callable[[Column], tuple[Column, Column]]] = {
    "string": lambda text: (text, text != ""),
    "timestamp_ntz": _parse_timestamp,
    "bigint": _parse_integer,
}


def _parse(table: Table) -> tuple[Column, list[Column]]:
    """Return a predicate that matches the table's valid lines, and the expressions that parse their columns."""
    fields = F.split("line", ",")
    is_valid = (F.col("target_table") == table.name) & (
        F.size(fields) == len(table.columns)
    )
    values = []
    for position, (name, data_type) in enumerate(table.types.items()):
        value, is_field_valid = _FIELD_PARSERS[data_type](F.get(fields, position))
        is_valid &= is_field_valid
        values.append(value.alias(name))
    return is_valid, values
