"""Binary file format for a tokenized corpus, letting training jobs read any token range without Spark.

Each file holds the token ids of consecutive documents, followed by two indexes. All numbers are little-endian.

    blocks            patched frame-of-reference blocks; see `pfor`
    block starts      byte offset of each block, plus the final end offset               64 bits each
    document starts   token offset of each document, plus the final end offset           64 bits each
    document ids                                                                         64 bits each
    footer            block count, document count, leading null id count, and magic bytes

The folder's `manifest`, a Parquet table, lists the files. Each task attempt writes to a unique file name, and Spark
commits manifest rows only for successful attempts, so orphaned files from a lost executor are never read.
"""

import math
import re
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import pfor
from paysieve.llm.columns import named, text_or_empty
from paysieve.llm.ragged import Ragged, lengths_to_offsets, iter_chunk_bounds
from paysieve.llm.tasks import Columns, map_batches, text_chunks
from paysieve.llm.vocabulary import Vocabulary, worker_encoder
from paysieve.plans.ordered import running_sum
from paysieve.plans.sizing import input_bytes
from paysieve.sources.filesystem import FileSystem

MAGIC = b"PFORTOK1"
FOOTER = struct.Struct("<QQQ8s")
MANIFEST_SCHEMA = "shard int, file string, n_documents bigint, n_tokens bigint"
TOKENS_PER_READ = 1 << 19


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    id_column: str = "doc_id",
    text: str = "text",
    percentile: float = 90,
    input_bytes_per_file: int = 32 << 20,
) -> None:
    """Tokenize documents in ascending id order, append `end_id` to each, and write them to a new folder.

    Null or empty texts produce only `end_id`. Null ids sort first. Rows with duplicate ids are all written, in an order
    determined only by their texts. Other columns are ignored, and empty input produces an empty manifest. The folder
    must be on storage that Arrow can also access, such as a shared disk, HDFS or S3. Arrow reads credentials from the
    executors' environment, not from the Hadoop configuration.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"the percentile must be above 0 and at most 100, not {percentile}"
        )
    spark = docs.sparkSession
    folder = FileSystem(spark, folder).absolute(folder)
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.pfor"
        fs, path = _resolve_filesystem(folder)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{name}") as stream:
            writer = TokenWriter(stream, percentile)
            for batch in chain([first_batch], batches):
                writer.name_documents(batch["id"])
                for texts in text_chunks([batch["text"]]):
                    writer.append(
                        worker_encoder(vocabulary_bc.value)
                        .encode(texts)
                        .ended_with(end_id)
                    )
            n_documents, n_tokens = writer.finish()
        yield [task.partitionId()], [name], [n_documents], [n_tokens]

    parallelism = spark.sparkContext.defaultParallelism
    n_shards = parallelism * max(
        1, math.ceil(_file_bytes(docs) / input_bytes_per_file / parallelism)
    )
    texts_df = docs.select(
        named(id_column).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    sort_keys = (F.col("id"), F.xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    map_batches(sorted_df, write_shard, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_tokens(spark: SparkSession, folder: str, *, packed: bool = False) -> DataFrame:
    """Read one row per document with `doc_id`, `start` (its token offset in the whole corpus), `n_tokens` and `ids`.

    `ids` is an array, or a binary value of little-endian unsigned 32-bit integers if `packed` is true.
    """
    folder = FileSystem(spark, folder).absolute(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = _resolve_filesystem(folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as stream:
                file = TokenFile(stream)
                for start, stop in iter_chunk_bounds(
                    file.document_starts, TOKENS_PER_READ
                ):
                    ids = file.documents(start, stop)
                    global_offsets = (
                        shard["end"]
                        - shard["n_tokens"]
                        + file.document_starts[start:stop]
                    )
                    values = ids.to_binary() if packed else ids.to_lists()
                    yield file.document_ids[
                        start:stop
                    ], global_offsets, ids.lengths, values

    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    offsets_df = running_sum(manifest_df, [], ["shard"], F.col("n_tokens"), "end")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<bigint>'}"
    return map_batches(
        offsets_df.repartitionById(max(1, manifest_df.count()), "shard"),
        read_shards,
        schema,
    )


class TokenWriter:
    """Streams documents into one file, buffering only the indexes and one partial block in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._unwritten = np.zeros(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._document_lengths: list[np.ndarray] = []
        self._document_ids: list[pa.Array] = []

    def name_documents(self, ids: pa.Array) -> None:
        """Record the ids of the next documents. Null ids must precede all non-null ids."""
        self._document_ids.append(pa.concat_arrays([ids]))

    def append(self, documents: Ragged) -> None:
        """Append the tokens of the next documents, writing full blocks and buffering the remainder."""
        self._document_lengths.append(documents.lengths)
        tokens = np.concatenate([self._unwritten, documents.values])
        aligned_length = len(tokens) - len(tokens) % pfor.BLOCK_SIZE
        self._write_blocks(tokens[:aligned_length])
        self._unwritten = tokens[aligned_length:]

    def finish(self) -> tuple[int, int]:
        """Write the last block, the indexes and the footer. Return the document count and token count."""
        self._write_blocks(self._unwritten)
        block_starts = lengths_to_offsets(np.concatenate(self._block_sizes))
        document_starts = lengths_to_offsets(np.concatenate(self._document_lengths))
        ids = pa.concat_arrays(self._document_ids)
        for index in (block_starts, document_starts, ids.fill_null(0).to_numpy()):
            self._stream.write(index.astype("<i8"))
        self._stream.write(
            FOOTER.pack(len(block_starts) - 1, len(ids), ids.null_count, MAGIC)
        )
        return len(ids), int(document_starts[-1])

    def _write_blocks(self, tokens: np.ndarray) -> None:
        blocks = pfor.pack(tokens, self._percentile)
        self._stream.write(blocks.values)
        self._block_sizes.append(blocks.lengths)


class TokenFile:
    """Random-access reader for one token file. Each read fetches and decodes only the blocks it needs."""

    def __init__(self, stream: pa.NativeFile):
        footer_start = stream.size() - FOOTER.size
        if footer_start < 0 or not (
            footer := stream.read_at(FOOTER.size, footer_start)
        ).endswith(MAGIC):
            raise ValueError("this is no complete token file")
        n_blocks, n_documents, n_null_ids, _ = FOOTER.unpack(footer)
        index_bytes = 8 * (n_blocks + 1 + n_documents + 1 + n_documents)
        index = np.frombuffer(
            stream.read_at(index_bytes, footer_start - index_bytes), "<i8"
        )
        self._block_starts, self.document_starts, ids = np.split(
            index, [n_blocks + 1, len(index) - n_documents]
        )
        self.document_ids = pa.array(ids, mask=np.arange(n_documents) < n_null_ids)
        self._stream = stream

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at token offsets [start, stop) within this file."""
        if not 0 <= start <= stop <= self.document_starts[-1]:
            raise IndexError(f"the file has no tokens {start} to {stop}")
        first_block, offset_in_block = divmod(start, pfor.BLOCK_SIZE)
        bounds = self._block_starts[first_block : math.ceil(stop / pfor.BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._stream.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return pfor.unpack(Ragged(data, bounds - bounds[0]))[
            offset_in_block : offset_in_block + stop - start
        ]

    def documents(self, start: int, stop: int) -> Ragged:
        """Read the token ids of the documents at indices [start, stop) within this file."""
        offsets = self.document_starts[start : stop + 1]
        return Ragged(self.tokens(offsets[0], offsets[-1]), offsets - offsets[0])


def to_arrow_uri(folder: str) -> str:
    """Convert a Hadoop path to an Arrow URI, mapping the Hadoop-specific `s3a` and `s3n` schemes to `s3`."""
    return quote(re.sub(r"\As3[an]:", "s3:", folder), safe=":/@")


def _file_bytes(docs: DataFrame) -> int:
    """Return the size of the input files, or 0 if there are none, since Spark then has no size estimate."""
    return input_bytes(docs) if docs.inputFiles() else 0


def _resolve_filesystem(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(to_arrow_uri(folder))
