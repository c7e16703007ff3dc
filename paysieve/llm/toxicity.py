"""Toxicity scoring with k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Cosine similarity over full texts mostly measures language and topic, so a few abusive words would barely affect it.
The vocabulary is therefore limited to words and stems associated with toxic labels, plus a length term that counts all
words in a text. Texts without discriminative terms then cluster together, and a single toxic term doesn't dominate a
long, otherwise harmless text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.blockmax import BlockMaxIndex
from paysieve.llm.characters import tokenize_words
from paysieve.llm.columns import PassthroughColumns, named, text_or_empty
from paysieve.llm.ragged import Ragged, dictionary_encode, lengths_to_offsets
from paysieve.llm.tasks import Columns, summarize_texts, with_text_results
from paysieve.plans.ordered import running_sum
from paysieve.plans.scratch import Scratch
from paysieve.plans.sizing import shuffle_partitions

STEM_LENGTHS = (4, 6, 8)
# Caps a term's count per example, so that one repetitive text can't make its words look discriminative.
MAX_TERM_FREQUENCY = 3
# Keeps the inverse-distance weight finite for an exact match.
MIN_DISTANCE = 0.05
# Weight of the base-rate prior in the vote. The prior dominates when there are no close neighbours.
PRIOR_WEIGHT = 0.5

RESULT_SCHEMA = "score double, terms array<string>, evidence array<struct<doc_id:bigint, cosine:double, toxic:double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for fitting a model.

    Training examples are labelled documents, sampled by id hash until there are `max_examples` or their vectors
    contain `max_postings` weights. This bounds the size of the broadcast model, at about 50 bytes per posting.

    A term is selected if it is at least `least_lift` times as frequent in toxic examples as in the others, with a
    log-likelihood ratio of at least `least_evidence` (20 is about p = 0.00001). Only the top `max_terms` are kept.
    """

    neighbours: int = 15
    max_examples: int = 50_000
    max_postings: int = 2_000_000
    max_terms: int = 8192
    least_lift: float = 10.0
    least_evidence: float = 20.0


class TermCounts(NamedTuple):
    """Sparse term frequencies: each text's term ids in ascending order, with the corresponding counts."""

    terms: Ragged
    counts: np.ndarray


class ToxicityModel:
    """k-NN model backed by a block-max index. Identical vectors share one entry, which votes their mean label."""

    def __init__(
        self, vocabulary: pa.Array, idf: np.ndarray, examples: pa.Table, neighbours: int
    ):
        self.vocabulary = vocabulary
        self.idf = idf
        self.neighbours = neighbours
        terms = Ragged.of_lists(examples["terms"])
        labels = examples["label"].to_numpy()
        weights = self.unit_weights(
            TermCounts(terms, Ragged.of_lists(examples["counts"]).values)
        )
        # Sorting groups vectors with the same terms into the same blocks, which tightens the block-max bounds.
        keys = [
            terms.at(row).astype(">u4").tobytes() + weights.at(row).tobytes()
            for row in range(terms.size)
        ]
        _, unique_idx, entries = np.unique(
            np.array(keys, object), return_index=True, return_inverse=True
        )
        self._ids = examples["id"].to_numpy()[unique_idx]
        self._sizes = np.bincount(entries)
        self._toxic = np.bincount(entries, labels)
        self._index = BlockMaxIndex(
            terms.take(unique_idx), weights.take(unique_idx).values, len(idf)
        )
        self._base_rate = (labels.sum() + 0.5) / (len(labels) + 2)

        nearest = [
            self._index.nearest(terms.at(row), weights.at(row), neighbours + 1)
            for row in unique_idx
        ]
        leave_one_out_log_odds = [
            self._vote(*nearest[entry], own_entry=entry, own_label=label)[0]
            for entry, label in zip(entries, labels, strict=True)
        ]
        self._slope, self._intercept = _platt_scaling(
            np.array(leave_one_out_log_odds), labels
        )

    def unit_weights(self, texts: TermCounts) -> Ragged:
        """Compute L2-normalized TF-IDF weights with logarithmic term frequency."""
        weights = (1 + np.log(texts.counts)) * self.idf[texts.terms.values]
        row_idx = texts.terms.owners
        return Ragged(
            weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx],
            texts.terms.offsets,
        )

    def judge(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[float, list[str], list[tuple]]:
        """Return a text's calibrated score, its discriminative terms, and the neighbours that voted."""
        entries, cosines = self._index.nearest(terms, weights, self.neighbours)
        log_odds, has_voted = self._vote(entries, cosines)
        entries = entries[has_voted]
        cosines = cosines[has_voted]
        evidence = (
            self._ids[entries],
            cosines,
            self._toxic[entries] / self._sizes[entries],
        )
        return (
            float(_sigmoid(self._slope * log_odds + self._intercept)),
            self.vocabulary.take(terms[terms < len(self.vocabulary)]).to_pylist(),
            list(zip(*(column.tolist() for column in evidence), strict=True)),
        )

    def _vote(
        self,
        entries: np.ndarray,
        cosines: np.ndarray,
        own_entry: int = -1,
        own_label: int = 0,
    ) -> tuple[float, np.ndarray]:
        """Return the log odds of the inverse-distance-weighted neighbour vote, and a mask of the entries that voted."""
        is_self = entries == own_entry
        sizes = self._sizes[entries] - is_self
        toxic_counts = self._toxic[entries] - is_self * own_label
        vote_counts = np.minimum(
            sizes, np.maximum(self.neighbours - (sizes.cumsum() - sizes), 0)
        )
        weights = (
            vote_counts
            * cosines
            / (np.sqrt(np.maximum(2 - 2 * cosines, 0)) + MIN_DISTANCE)
        )
        toxic_weight = (
            weights @ (toxic_counts / np.maximum(sizes, 1))
            + PRIOR_WEIGHT * self._base_rate
        )
        return (
            np.log(toxic_weight / (weights.sum() + PRIOR_WEIGHT - toxic_weight)),
            vote_counts > 0,
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels`. Document frequencies are computed over all documents.

    Labels with a null id or value, or without a matching document, are ignored. Examples are deduplicated by text.
    Conflicting labels for an id or a text are resolved by majority vote, with ties counting as toxic. Scores are
    calibrated on leave-one-out predictions. If there are no examples, every score is 0.25.
    """
    majority_label = (F.avg("label") >= 0.5).cast("int").alias("label")
    ids = named(id_column).cast("bigint").alias("id")
    id_hash = F.xxhash64("id")
    id_labels = (
        labels.select(ids, named(label).cast("int").alias("label"))
        .dropna()
        .groupBy("id")
        .agg(majority_label)
    )
    # Pre-filter so that fewer labels reach the sampling task. The lowest hashes fall well within this fraction.
    fraction = (2 * config.max_examples + 100) / max(1, id_labels.count())
    sampled_labels = (
        id_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(config.max_examples)
    )
    labelled_df = docs.select(ids, text_or_empty(text).alias("text")).join(
        F.broadcast(sampled_labels), "id"
    )
    deduplicated_df = labelled_df.groupBy("text").agg(
        F.min("id").alias("id"), majority_label
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.keep(
            deduplicated_df.repartition(shuffle_partitions(docs.sparkSession), "text")
        )
        vocabulary = _select_discriminative_terms(examples, config, scratch)

        def vectorize(texts: Ragged) -> Columns:
            terms, counts = count_terms(texts, vocabulary)
            return terms.to_lists(), Ragged(counts, terms.offsets).to_lists()

        vectors = with_text_results(
            examples, "text", vectorize, "terms array<int>, counts array<int>"
        )
        vectors = scratch.keep(
            vectors.withColumn("turn", F.struct(id_hash, F.xxhash64("text"))).drop(
                "text"
            )
        )
        cumsum_df = running_sum(vectors, [], ["turn"], F.size("terms"), "postings")
        # One id can match multiple texts, so reapply the example limit.
        capped_df = (
            cumsum_df.filter(F.col("postings") <= config.max_postings)
            .orderBy("turn")
            .limit(config.max_examples)
        )
        table = capped_df.toArrow().sort_by("id")
    idf = _inverse_document_frequencies(docs, text, vocabulary)
    return ToxicityModel(vocabulary, idf, table, config.neighbours)


def score(docs: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """Add `score` (the probability that a text is toxic), `terms` (its discriminative terms) and `evidence`.

    `evidence` lists the nearest examples, most similar first, with their `cosine` similarity and the fraction of
    `toxic` labels among examples with the same vector. A null or empty text scores the same as any other text without
    discriminative terms. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(texts: Ragged) -> Columns:
        term_counts = count_terms(texts, broadcast_model.value.vocabulary)
        weights = broadcast_model.value.unit_weights(term_counts)
        prediction_cache = {}
        rows = []
        for row in range(texts.size):
            vector = term_counts.terms.at(row), weights.at(row)
            if (
                key := b"".join(map(np.ndarray.tobytes, vector))
            ) not in prediction_cache:
                prediction_cache[key] = broadcast_model.value.judge(*vector)
            rows.append(prediction_cache[key])
        return list(map(list, zip(*rows, strict=True)))

    return with_text_results(docs, text, score_chunk, RESULT_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    passthrough = PassthroughColumns(docs)
    scored_df = score(
        docs.select(*passthrough.packed, named(text).alias("text")), model
    )
    return scored_df.filter(F.col("score") < threshold).select(*passthrough.unpacked)


def count_terms(texts: Ragged, vocabulary: pa.Array) -> TermCounts:
    """Count the vocabulary terms in each text, and append a length term whose count is the word count plus one."""
    distinct_terms, word_terms, words = _extract_terms(texts)
    ids = (
        pc.index_in(distinct_terms, vocabulary)
        .fill_null(-1)
        .to_numpy()[word_terms.values]
    )
    terms, counts = _build_term_counts(
        words.expand(Ragged(ids, word_terms.offsets).filter(ids >= 0)), len(vocabulary)
    )
    return TermCounts(
        terms.ended_with(len(vocabulary)),
        np.insert(counts, terms.offsets[1:], words.lengths + 1),
    )


def _extract_terms(texts: Ragged) -> tuple[pa.Array, Ragged, Ragged]:
    """Return the distinct terms, each distinct word's term ids (the word and its stems), and each text's word ids."""
    distinct, word_ids = tokenize_words(
        Ragged.of_strings(pc.utf8_lower(texts.to_strings())), str.isalnum
    )
    forms = [
        distinct,
        *(
            pc.utf8_replace_slice(distinct, stem_length, 1 << 31, "*")
            for stem_length in STEM_LENGTHS
        ),
    ]
    has_form = pc.utf8_length(distinct).to_numpy()[:, None] > np.array(
        [0, *STEM_LENGTHS]
    )
    word_idx, form_idx = np.nonzero(has_form)
    terms = pa.concat_arrays(forms).take(form_idx * len(distinct) + word_idx)
    return *dictionary_encode(terms, lengths_to_offsets(has_form.sum(axis=1))), word_ids


def _build_term_counts(term_ids: Ragged, vocab_size: int) -> TermCounts:
    pairs, counts = np.unique(
        term_ids.owners * vocab_size + term_ids.values, return_counts=True
    )
    row_idx, terms = np.divmod(pairs, vocab_size)
    return TermCounts(
        Ragged(
            terms, lengths_to_offsets(np.bincount(row_idx, minlength=term_ids.size))
        ),
        counts,
    )


def _select_discriminative_terms(
    examples: DataFrame, config: TrainingConfig, scratch: Scratch
) -> pa.Array:
    """Select the terms that are strongly overrepresented in toxic examples, by descending log-likelihood ratio."""

    def count_occurrences(chunks: Iterator[Ragged]) -> Iterator[Columns]:
        for distinct_terms, word_terms, words in map(_extract_terms, chunks):
            terms, counts = _build_term_counts(
                words.expand(word_terms), len(distinct_terms)
            )
            yield distinct_terms, np.bincount(
                terms.values, np.minimum(counts, MAX_TERM_FREQUENCY)
            )

    def count_for_label(label: int, name: str) -> DataFrame:
        class_examples = examples.filter(F.col("label") == label)
        return summarize_texts(
            class_examples, "text", count_occurrences, f"term string, {name} double"
        )

    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    counts_df = (
        count_for_label(1, "toxic")
        .unionByName(count_for_label(0, "clean"), allowMissingColumns=True)
        .fillna(0)
    )
    totals = scratch.keep(counts_df.groupBy("term").agg(*sums))
    n_toxic, n_clean = totals.agg(*sums).first()
    if not n_toxic or not n_clean:
        return pa.array([], pa.large_string())
    toxic, clean = F.col("toxic"), F.col("clean")
    llr = 2 * (
        _log_likelihood(toxic, n_toxic)
        + _log_likelihood(clean, n_clean)
        - _log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    is_discriminative = (toxic / n_toxic >= config.least_lift * clean / n_clean) & (
        llr >= config.least_evidence
    )
    top_terms = (
        totals.filter(is_discriminative)
        .orderBy(llr.desc(), "term")
        .limit(config.max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.large_string())


def _log_likelihood(successes: Column, trials: float) -> Column:
    """Compute the binomial log-likelihood at the observed success rate."""
    return sum(
        F.when(count > 0, count * F.log(count / trials)).otherwise(0)
        for count in (successes, trials - successes)
    )


def _inverse_document_frequencies(
    docs: DataFrame, text: str, vocabulary: pa.Array
) -> np.ndarray:
    size = len(vocabulary) + 1

    def count_doc_frequencies(chunks: Iterator[Ragged]) -> Iterator[Columns]:
        # The extra last element holds the total document count.
        doc_freq = np.zeros(size + 1, np.int64)
        for texts in chunks:
            doc_freq += np.append(
                np.bincount(
                    count_terms(texts, vocabulary).terms.values, minlength=size
                ),
                texts.size,
            )
        yield np.arange(size + 1), doc_freq

    partial_counts = summarize_texts(
        docs, text, count_doc_frequencies, "term int, holders bigint"
    )
    totals = dict(partial_counts.groupBy("term").sum("holders").collect())
    doc_freq = np.array([totals.get(term, 0) for term in range(size)])
    return 1 + np.log((1 + totals.get(size, 0)) / (1 + doc_freq))


def _platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate log odds to probabilities, using smoothed labels (Platt, 1999)."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    if not n_toxic or not n_clean:
        return 1.0, 0.0
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([log_odds, np.ones(len(labels))])

    def loss(coef: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, features @ coef) - targets * (features @ coef))

    coef, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        predicted = _sigmoid(features @ coef)
        hessian = features.T @ (features * (predicted * (1 - predicted))[:, None])
        step = np.linalg.lstsq(hessian, features.T @ (targets - predicted))[0]
        while np.abs(step).max() > 1e-8 and loss(coef + step) >= loss(coef):
            step /= 2
        coef += step
    # Uninformative votes can yield a negative slope, because leave-one-out biases an example's vote against its label.
    return tuple(coef) if coef[0] > 0 else (0.0, np.log(n_toxic / n_clean))


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
