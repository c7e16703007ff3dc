"""Small sample corpora and test helpers. All texts here are synthetic."""

import base64
import os
import random
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from paysieve.llm.ragged import Ragged

SYLLABLES = (
    "an",
    "ber",
    "ché",
    "do",
    "ein",
    "für",
    "go",
    "ing",
    "ka",
    "lo",
    "ña",
    "or",
    "st",
    "the",
    "ur",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 2, 3, 3))))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "It's 12,5 km;  they'll   go\n\nThen\tstop.  \n",
    "İstanbul ΟΔΟΣ. é Straße   日本語のテキスト 🙂👍🏽 \x00\x1c\u0085 end",
    "before  <|endoftext|>\nafter<|startoftext|> <|ENDOFTEXT|>",
    "x" * 3000,
    generate_text(0, 30_000),
]
# The edge-case texts, plus an exact duplicate row, one ID with two texts, and null and negative IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "Two WORDS"),
    (3, "another"),
    (None, "no id"),
    (None, None),
    (-5, generate_text(1, 40)),
]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns or need escaping. Each column's value is its name."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*names, "_carried_0", "a.b`c"))
    )


def as_ragged_bytes(texts: Iterable[str | None]) -> Ragged:
    return Ragged.of_buffers([(text or "").encode() for text in texts])


def as_lists(sequences: Ragged) -> list[list[int]]:
    return sequences.to_lists().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text with the reference tokenizer library for the given vocabulary file."""
    if name.endswith(".tiktoken"):
        return _library(name).encode_ordinary(text or "")
    return _library(name).encode(text or "", add_special_tokens=False).ids


@cache
def _library(name: str) -> tiktoken.Encoding | Tokenizer:
    if name.endswith(".json"):
        return Tokenizer.from_file(str(tokenizer_path(name)))
    lines = map(bytes.split, tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
