"""A word-level unigram model, used as a baseline for the scores of other language models.

Texts are ASCII-lowercased, split on ASCII whitespace, and terminated with an end token. Given N training tokens and a
vocabulary of size V, a token with count c has probability (c + 0.5) / (N + 0.5 (V + 1)).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.characters import tokenize_words
from paysieve.llm.columns import PassthroughColumns, named
from paysieve.llm.ragged import Ragged, lengths_to_offsets
from paysieve.llm.tasks import Columns, summarize_texts, with_text_results
from paysieve.plans.joins import skew_join
from paysieve.plans.scratch import materialize

SMOOTHING = 0.5
END_TOKEN = ""
MAX_BROADCAST_WORD_LENGTH = 48
RESULT_COLUMNS = ("n_tokens", "n_known", "base_score")


@dataclass(frozen=True)
class UnigramModel:
    """The `count` of each `word` (the end token is the empty string), and the number of distinct words per count."""

    counts: DataFrame
    words_by_count: dict[int, int]

    @property
    def total(self) -> int:
        """The number of training tokens."""
        return sum(count * n_words for count, n_words in self.words_by_count.items())

    @property
    def smoothed_total(self) -> float:
        """The denominator of every probability, including smoothing mass for one out-of-vocabulary word."""
        return self.total + SMOOTHING * (sum(self.words_by_count.values()) + 1)

    def count_above(self, max_words: int) -> int:
        """Return the lowest count threshold that at most `max_words` words exceed."""
        for count in sorted(self.words_by_count, reverse=True):
            max_words -= self.words_by_count[count]
            if max_words < 0:
                return count
        return 0


def train(docs: DataFrame, *, text: str = "text") -> UnigramModel:
    """Train a model by counting the tokens in all texts. A null or empty text contributes only an end token."""

    def count_tokens(chunks: Iterator[Ragged]) -> Iterator[Columns]:
        for distinct, tokens in map(_tokens, chunks):
            yield distinct, np.bincount(tokens.values)

    partial_counts = summarize_texts(
        docs, text, count_tokens, "word string, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens produce fewer than sqrt(2 N) distinct counts.
    return UnigramModel(
        counts, dict(counts.groupBy("count").agg(F.count("*")).collect())
    )


def score(
    docs: DataFrame,
    model: UnigramModel,
    *,
    text: str = "text",
    most_broadcast_words: int = 1 << 18
) -> DataFrame:
    """Replace the text column with `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score` (log10 probability).

    A null or empty text has only the end token. A model trained on no documents gives every token probability 1.

    The most frequent words are broadcast and scored map-side. Only the remaining words go through a shuffle join.
    """
    passthrough = PassthroughColumns(docs, without=(text, *RESULT_COLUMNS))
    smoothed_total = model.smoothed_total
    is_common = F.col("count") > model.count_above(most_broadcast_words)
    is_broadcast = is_common & (F.octet_length("word") <= MAX_BROADCAST_WORD_LENGTH)
    common = model.counts.filter(is_broadcast).toArrow().to_pydict()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        dict(zip(common["word"], common["count"], strict=True))
    )

    def score_common_words(texts: Ragged) -> Columns:
        distinct, tokens = _tokens(texts)
        get_count = broadcast_counts.value.get
        counts = np.array(
            [get_count(word, 0) for word in distinct.to_numpy(zero_copy_only=False)]
        )
        scores = np.where(
            counts > 0, np.log10((counts + SMOOTHING) / smoothed_total), 0
        )
        is_rare = (counts == 0)[tokens.values]
        rare_words = Ragged(
            distinct.take(tokens.values[is_rare]),
            lengths_to_offsets(tokens.sums(is_rare)),
        )
        return (
            tokens.lengths,
            np.bincount(tokens.owners, scores[tokens.values]),
            rare_words.to_lists(),
        )

    texts = docs.select(*passthrough.packed, named(text).alias("text"))
    partial_df = with_text_results(
        texts,
        "text",
        score_common_words,
        "n_tokens bigint, common_score double, rare array<string>",
    )
    rows = materialize(
        partial_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare_df = skew_join(
        rows.select("row", F.explode("rare").alias("word")),
        model.counts.filter(~is_broadcast),
        ["word"],
    )
    rare_totals = rare_df.groupBy("row").agg(
        F.count_if(F.col("count").isNull()).alias("n_unknown"),
        F.sum(F.log10((F.zeroifnull("count") + SMOOTHING) / smoothed_total)).alias(
            "rare_score"
        ),
    )
    return rows.join(rare_totals, "row", "left").select(
        *passthrough.unpacked,
        "n_tokens",
        (F.col("n_tokens") - F.zeroifnull("n_unknown")).alias("n_known"),
        (F.col("common_score") + F.zeroifnull("rare_score")).alias("base_score"),
    )


def _tokens(texts: Ragged) -> tuple[pa.Array, Ragged]:
    """Tokenize the texts, returning the distinct tokens and each text as indices into them."""
    distinct, word_ids = tokenize_words(
        Ragged.of_strings(pc.ascii_lower(texts.to_strings())), _is_word_char
    )
    return pa.concat_arrays(
        [distinct, pa.array([END_TOKEN], distinct.type)]
    ), word_ids.ended_with(len(distinct))


def _is_word_char(character: str) -> bool:
    return character not in " \t\n\v\f\r"
