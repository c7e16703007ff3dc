"""Read corpus tables and assign documents to train/test folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.plans.parallel import ensure_parallelism

NUM_FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def read(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def read_texts(spark: SparkSession, corpus_dir: str, *extra_columns: str) -> DataFrame:
    """Read each document's `doc_id`, `text` and any extra columns, with enough partitions to use all cores."""
    return ensure_parallelism(
        read(spark, corpus_dir, "documents").select("doc_id", "text", *extra_columns)
    )


def in_fold(fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding the toxicity test fold."""
    return read(spark, corpus_dir, "labels").filter(~in_fold(TOXICITY_TEST_FOLD))
