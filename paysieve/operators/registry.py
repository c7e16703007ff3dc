"""Maintain the party registry, which holds both senders and receivers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.text import strip_line_break
from paysieve.operators.activity import PARTY_NAME_COLUMNS, explode_by_role
from paysieve.operators.stats import upsert_action
from paysieve.operators.windows import Windows


def extract_party_names(tx: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per payment and role, stripping the message's trailing line break from `party_name`."""
    return explode_by_role(
        tx, "tx_dt", *extra_cols, party_name=PARTY_NAME_COLUMNS
    ).withColumn("party_name", strip_line_break("party_name"))


def register_parties(registry: DataFrame, tx: DataFrame, windows: Windows) -> DataFrame:
    """Upsert the parties with payments in `windows` into the registry, and add each row's upsert `action`.

    Each party gets the latest name from its last window, so processing several windows at once gives the same result
    as processing them sequentially.
    """
    recency = F.struct("window", F.col("party_name").isNotNull(), "tx_dt", "party_name")
    latest_names = (
        extract_party_names(windows.assign(tx), "window")
        .groupBy("party_id")
        .agg(F.max(recency).alias("seen"))
    )
    merged = registry.withColumn("stored", F.lit(True)).join(
        latest_names, "party_id", "full"
    )
    return merged.select(
        "party_id",
        F.when(F.col("seen").isNull(), F.col("party_name"))
        .otherwise(F.col("seen.party_name"))
        .alias("party_name"),
        upsert_action("stored", "seen").alias("action"),
    )
