"""Reason strings stored with screening decisions and blacklist verdicts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reasons stored with a transaction.
PASSTHRU = "passthru"
BOTH_BLACKLISTED = "both parties are blacklisted"
SENDER_BLACKLISTED = "from party is blacklisted"
RECEIVER_BLACKLISTED = "to party is blacklisted"
NEITHER_BLACKLISTED = "neither party is blacklisted"

# Formats of the audit text stored with a verdict, for an existing party and for a new or reset one:
#   [flag,volume,old max_cnt,count,max_limit,acceleration,count,old last_cnt,chg_limit]
#   [flag,volume,count,max_limit,new_from_party or new_to_party]
UPDATE_AUDIT_PATTERN = r"\A\[(?:true|false),volume,\d{1,9},\d{1,9},\d{1,9},acceleration,\d{1,9},\d{1,9},\d+(?:\.\d+)?\]\z"
NEW_PARTY_AUDIT_PATTERN = (
    r"\A\[(?:true|false),volume,\d{1,9},\d{1,9},new_(?:from|to)_party\]\z"
)


def decision_reason(sender_blacklisted: Column, receiver_blacklisted: Column) -> Column:
    """Return the decision reason for a screened payment."""
    return (
        F.when(sender_blacklisted & receiver_blacklisted, BOTH_BLACKLISTED)
        .when(sender_blacklisted, SENDER_BLACKLISTED)
        .when(receiver_blacklisted, RECEIVER_BLACKLISTED)
        .otherwise(NEITHER_BLACKLISTED)
    )


def is_blacklisted_in_reason(role: str) -> Column:
    """Check whether a transaction's reason marks the party in `role` as blacklisted."""
    return F.col("reason").isin(
        BOTH_BLACKLISTED, SENDER_BLACKLISTED if role == "from" else RECEIVER_BLACKLISTED
    )


def audit_event_type() -> Column:
    """Derive 'update', 'new_from_party' or 'new_to_party' from a row's role and evaluated state fields."""
    return F.when(F.col("continued"), "update").otherwise(
        F.concat(F.lit("new_"), "role", F.lit("_party"))
    )


def format_audit_text() -> Column:
    """Format the audit text from a row's role and evaluated state fields."""

    def to_strings(*col_names: str) -> list[Column]:
        return [
            F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in col_names
        ]

    update_details = F.concat_ws(
        ",",
        *to_strings("old_max_cnt", "last_cnt", "max_limit"),
        F.lit("acceleration"),
        *to_strings("last_cnt", "old_last_cnt", "chg_limit"),
    )
    new_party_details = F.concat_ws(
        ",", *to_strings("last_cnt", "max_limit"), audit_event_type()
    )
    details = F.when(F.col("continued"), update_details).otherwise(new_party_details)
    return F.concat(
        F.lit("["), *to_strings("blacklisted"), F.lit(",volume,"), details, F.lit("]")
    )


def parse_audit_values(text: Column) -> dict[str, Column]:
    """Parse an audit text into named numeric fields. A field is null if absent or if neither format matches."""
    fields = F.split(F.btrim(text, F.lit("[]")), ",")
    is_update = text.rlike(UPDATE_AUDIT_PATTERN)
    is_new_party = text.rlike(NEW_PARTY_AUDIT_PATTERN)

    def parse_field(index: int, data_type: str = "bigint") -> Column:
        return F.get(fields, index).try_cast(data_type)

    return {
        "cnt": F.when(is_update, parse_field(3)).when(is_new_party, parse_field(2)),
        "max_limit": F.when(is_update, parse_field(4)).when(
            is_new_party, parse_field(3)
        ),
        "old_max_cnt": F.when(is_update, parse_field(2)),
        "old_last_cnt": F.when(is_update, parse_field(7)),
        "chg_limit": F.when(is_update, parse_field(8, "double")),
    }
