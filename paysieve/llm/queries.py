"""Queries that run each operator with its production settings over the full tables of a corpus directory.

Large outputs, such as token ids, are reported as digests. Vocabularies are loaded from `$TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import (
    bpe,
    corpus,
    mixing,
    ppm,
    secret_scan,
    simhash,
    token_counts,
    token_files,
    topk,
    toxicity,
    unigram,
)
from paysieve.llm.columns import row_digest
from paysieve.llm.vocabulary import Vocabulary
from paysieve.plans.scratch import materialize, scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
CONTEXT_TOKENS = 512


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for every 100th id, with components quantized to 1/1024."""
    embeddings = corpus.read(spark, folder, "embeddings").filter(
        topk.is_finite(F.col("embedding"))
    )
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = embeddings.select(*topk.from_dense(F.col("vec_id"), quantized))
    return topk.top_k(
        vectors.filter(F.col("id") % 100 == 0), vectors, 10
    ).withColumnRenamed("id", "vec_id")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    docs = corpus.read(spark, folder, "documents")
    token_files.write_tokens(
        docs, output_dir, Vocabulary.load(WORD_VOCABULARY), end_id=END_ID
    )
    stored = token_files.read_tokens(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's log10 probability under a PPM model and a unigram baseline, both trained on four folds."""
    docs = corpus.read_texts(spark, folder).withColumn(
        "held_out", corpus.in_fold(corpus.LANGUAGE_MODEL_TEST_FOLD)
    )
    train_docs = docs.filter(~F.col("held_out"))
    baseline = unigram.train(train_docs)
    # Run each model in a separate pass. Chaining them would need two Python workers per task and twice the memory.
    docs = docs.withColumn("row", row_digest(docs))
    ppm_scores = (
        ppm.score(docs, ppm.train(train_docs))
        .select("row", *ppm.OUTPUT_COLUMNS)
        .distinct()
    )
    scored = unigram.score(docs, baseline).join(ppm_scores, "row")
    train_tokens = F.lit(baseline.total).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "code_bits",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each text, returning digests of its token ids and decoded bytes."""
    round_tripped = bpe.round_trip(
        corpus.read_texts(spark, folder), Vocabulary.load(MULTILINGUAL_VOCABULARY)
    )
    return round_tripped.select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on four folds of labels and return each text's toxicity probability with supporting terms and examples."""
    docs = corpus.read_texts(spark, folder)
    model = toxicity.fit(docs, corpus.training_labels(spark, folder))
    return toxicity.score(docs, model).select(
        "doc_id",
        corpus.in_fold(corpus.TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("terms", " ").alias("terms"),
        F.array_join(F.col("evidence.doc_id").cast("array<string>"), ",").alias(
            "nearest_examples"
        ),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each text's bytes and tokens, and flag texts that exceed the 512-token context window."""
    docs = corpus.read_texts(spark, folder)
    counts = token_counts.count_tokens(
        docs,
        token_counts.build_token_count_cache(docs, Vocabulary.load(BYTE_VOCABULARY)),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus-sized sampling schedule that downsamples large sources and upsamples small ones."""
    docs = corpus.read_texts(spark, folder, "source")
    sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("n_tokens"))
    )
    return mixing.mix(sizes, tokens=F.col("n_tokens"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the credential spans in each text, with counts and a digest of the generic rules' matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    return secret_scan.find_secrets(corpus.read_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 2.
    """
    components = simhash.near_duplicates(
        corpus.read_texts(spark, folder), simhash.SimHash(shingle_words=3, radius=2)
    )
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
