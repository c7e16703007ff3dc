"""Payment files: one payment per line, as plain text or packed into a Parquet archive of `TX_LINES` rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.plans.parallel import run_in_parallel, ensure_parallelism
from paysieve.sources.tables import TX_LINES

ARCHIVE_SUFFIX = ".parquet"

# To round-trip through a text file, the file name must be a safe folder name, and the line must not contain a line
# break or start with a byte order mark.
SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z"
SAFE_LINE_PATTERN = r"\A(?!\uFEFF)[^\r\n]*\z"


def read_payment_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read `file_name` and `line` rows from `paths`, which may be text files, folders of text files, or archives.

    A file may be stored as part files in a `file_name=<its name>` partition folder. `origin` distinguishes files with
    the same name, and also differs when several paths point to the same file.
    """
    if not paths:
        raise ValueError("no payment files given")
    return reduce(
        DataFrame.unionByName,
        (_read_path(spark, path, path_index) for path_index, path in enumerate(paths)),
    )


def unpack_archive(lines: DataFrame, folder: str) -> list[str]:
    """Extract an archive's text files into a new folder and return the paths that together contain all of its lines.

    Each file is written as part files, so a large one isn't limited to a single task. Lines that can't round-trip
    through plain text stay in Parquet.
    """
    is_text_safe = F.col("file_name").rlike(SAFE_NAME_PATTERN) & F.col("line").rlike(
        SAFE_LINE_PATTERN
    )
    text_path = f"{folder}/text"
    archive_path = f"{folder}/packed{ARCHIVE_SUFFIX}"
    run_in_parallel(
        lines.sparkSession,
        lambda: ensure_parallelism(lines)
        .filter(is_text_safe)
        .write.partitionBy("file_name")
        .text(text_path),
        lambda: lines.filter(~is_text_safe).write.parquet(archive_path),
    )
    return [text_path, archive_path]


def _read_path(spark: SparkSession, path: str, path_index: int) -> DataFrame:
    folder = F.left(
        "_metadata.file_path",
        F.length("_metadata.file_path") - F.length("_metadata.file_name"),
    )
    origin = F.xxhash64(F.lit(path_index), folder).alias("origin")
    if path.rstrip("/").endswith(ARCHIVE_SUFFIX):
        return (
            spark.read.schema(TX_LINES.schema)
            .parquet(path)
            .select(*TX_LINES.columns, origin)
        )
    lines = spark.read.text(path)
    if "file_name" in lines.columns:
        # Use an explicit schema so partition type inference doesn't read a name like 007 as a number.
        return (
            spark.read.schema("line string, file_name string")
            .text(path)
            .select(*TX_LINES.columns, origin)
        )
    # Spark returns the name URI-encoded. Escape literal plus signs so they aren't decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines.select(
        file_name.alias("file_name"), F.col("value").alias("line"), origin
    )
