"""Pipeline that turns raw documents into tokenized training data.

Each stage takes the session, the previous stage's output, and the corpus directory. All stages but the last preserve
the input columns. Extra columns pass through regardless of their names, texts are never truncated, and empty input
produces empty output.

Usage: spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from paysieve import build_session, scratch_scope
from paysieve.llm import bpe, corpus, mixing, secret_scan, simhash, toxicity
from paysieve.llm.queries import MULTILINGUAL_VOCABULARY
from paysieve.llm.vocabulary import Vocabulary
from paysieve.plans.parallel import ensure_parallelism
from paysieve.plans.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity probability, estimated from their nearest labelled neighbours, exceeds 0.5.

    Only the text is scored, so duplicate rows get the same result. Null or empty text is scored like any benign text.
    """
    docs = ensure_parallelism(docs)
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, corpus.training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Null ids sort last, a row hash breaks ties, and identical rows collapse to one. Texts with no words form one group.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=3, radius=2)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, preserving the surrounding text, and update `n_chars` for the affected documents.

    No rows are dropped. Rows with no credentials or with null text are unchanged.
    """
    return secret_scan.redact(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones, and sort the documents into training order.

    Null is treated as its own source, duplicate rows count separately, and null or empty text counts as one token.
    """
    return mixing.mix_and_sort(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its token `ids` and token count `n_tokens`, overwriting any columns with those names.

    No rows are dropped. Null or empty text yields no ids.
    """
    return bpe.encode(docs, Vocabulary.load(MULTILINGUAL_VOCABULARY)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result as Parquet."""
    docs = corpus.read(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = scratch.advance(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into tokenized training data."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
