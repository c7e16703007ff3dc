"""A Bloom filter for testing whether a party may have stats, and may be blacklisted, without reading the stats.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of an entry are in one block, and each block
is a row. It is built with an aggregation and probed with a join, so it never has to fit on one machine.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.bits import WORD_BITS, bit_mask
from paysieve.operators.activity import PARTY_KEY
from paysieve.sources.tables import Table
from paysieve.sources.warehouse import Warehouse

PARTY_FILTER = Table("party_filter", "blocks bigint, block bigint, words array<bigint>")

# An entry sets one bit in each word of its block, giving a false positive rate of about 0.3%. Each stats row adds one
# entry, plus a second if it is blacklisted.
WORDS_PER_BLOCK = 8
BITS_PER_ENTRY = 13
BLOCKS_PER_FILE = 1_000_000


def build_filter(stats: DataFrame) -> DataFrame:
    """Build the Bloom filter, with one row per non-empty block."""
    num_entries = stats.agg(F.count("*") + F.count_if("blacklisted")).first()[0]
    num_blocks = max(
        1, math.ceil(num_entries * BITS_PER_ENTRY / (WORDS_PER_BLOCK * WORD_BITS))
    )
    words = (
        F.bit_or(
            known_mask.bitwiseOR(
                F.when(F.col("blacklisted"), blacklisted_mask).otherwise(0)
            )
        )
        for known_mask, blacklisted_mask in zip(
            _bits("known"), _bits("blacklisted"), strict=True
        )
    )
    blocks = stats.groupBy(_block_index(num_blocks).alias("block")).agg(
        F.array(*words).alias("words")
    )
    return blocks.withColumn("blocks", F.lit(num_blocks)).repartition(
        math.ceil(num_blocks / BLOCKS_PER_FILE), "block"
    )


def refresh_filter(warehouse: Warehouse) -> DataFrame:
    """Rebuild the stored Bloom filter from the current stats and return it."""
    with warehouse.transaction() as txn:
        return txn.replace(PARTY_FILTER, build_filter(txn.stats()))


def probe_filter(parties: DataFrame, party_filter: DataFrame) -> DataFrame:
    """Add `maybe_known` and `maybe_blacklisted` to distinct (role, party) rows. There are no false negatives."""
    first_block = party_filter.select("blocks").first()
    with_block = parties.withColumn(
        "block", _block_index(first_block.blocks if first_block else 1)
    )

    def might_contain(entry_type: str) -> Column:
        bit_checks = (
            F.col("words")[index].bitwiseAND(mask) != 0
            for index, mask in enumerate(_bits(entry_type))
        )
        return reduce(operator.and_, bit_checks).eqNullSafe(True)

    probed = with_block.join(party_filter, "block", "left").withColumn(
        "maybe_known", might_contain("known")
    )
    maybe_blacklisted = (F.col("maybe_known") & might_contain("blacklisted")).alias(
        "maybe_blacklisted"
    )
    return probed.select(*parties.columns, "maybe_known", maybe_blacklisted)


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*PARTY_KEY), F.lit(num_blocks))


def _bits(entry_type: str) -> list[Column]:
    """Return an entry's bit mask for each word, each derived from six bits of a single hash."""
    digest = F.xxhash64(F.lit(entry_type), *PARTY_KEY)
    positions = (F.shiftright(digest, 6 * index) for index in range(WORDS_PER_BLOCK))
    return [bit_mask(position) for position in positions]
