"""Helpers for running NumPy code on executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.llm.columns import named, columns_except, text_or_empty
from paysieve.llm.ragged import Ragged
from paysieve.plans.scratch import session_scratch_folder
from paysieve.sources.filesystem import FileSystem

# Intermediate arrays use tens of bytes per byte of text, so the chunk size bounds task memory.
CHUNK_BYTES = 512 << 10
# Summaries use larger chunks because pre-aggregating within a chunk reduces shuffle volume.
SUMMARY_CHUNK_BYTES = 2 << 20
# The JVM and Python hold several copies of each batch, and there is no benefit to exceeding the largest chunk size.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Add the `schema` columns by applying `compute` to batches of `source`. It must yield one value per row, in order.

    Only `source` is sent to Python. Other columns stay in the JVM and keep column pruning and predicate pushdown.
    """
    configure_executors(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            yield record_batch(columns, arrow_schema).to_struct_array()

    # Wrap the UDF in a generator expression so it runs once, however many filters and projections use its output.
    return df.select(
        *map(named, columns_except(df, fields.names)),
        F.inline(F.array(compute_udf(source))),
    )


def with_text_results(
    docs: DataFrame, text: str, compute: Callable[[Ragged], Columns], schema: str
) -> DataFrame:
    """Add the `schema` columns by applying `compute` to each chunk of texts. It must return one value per text."""
    return with_computed_columns(
        docs,
        text_or_empty(text),
        lambda batches: map(compute, text_chunks(batches)),
        schema,
    )


def summarize_texts(
    docs: DataFrame,
    text: str,
    summarize: Callable[[Iterator[Ragged]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `summarize` to the text chunks of each partition and return the resulting rows."""

    def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return summarize(
            text_chunks((batch["text"] for batch in batches), SUMMARY_CHUNK_BYTES)
        )

    return map_batches(
        docs.select(text_or_empty(text).alias("text")), summarize_batches, schema
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `transform` to the Arrow batches of each partition and return the resulting rows."""
    configure_executors(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield record_batch(columns, arrow_schema)

    return df.mapInArrow(transform_partition, schema)


def text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[Ragged]:
    """Split batches of texts into chunks of up to `max_bytes`. A longer text gets its own chunk."""
    for texts in batches:
        yield from Ragged.of_strings(texts).chunks(max_bytes)


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from array-like columns, casting them to the types in `schema`."""
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def configure_executors(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already set, and ship this package in case executors don't have it."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SUMMARY_CHUNK_BYTES))
    _ship_package(spark.sparkContext)


@cache
def _ship_package(context: SparkContext) -> None:
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = session_scratch_folder(spark, "code")
    fs = FileSystem(spark, folder)
    fs.write_bytes(f"{folder}/{package.name}.zip", buffer.getvalue())
    context.addPyFile(fs.absolute(f"{folder}/{package.name}.zip"))
