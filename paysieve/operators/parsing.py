"""Parse text records into typed payments. Malformed records get an error code in `fault` instead of raising."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.text import (
    ENVELOPE_FIELDS,
    PAYMENT_FIELDS,
    SEPARATOR,
    parse_time,
    strip_line_break,
)

# Validation error codes, in order of precedence. Only the first match is reported.
BAD_FIELD_COUNT = "bad_field_count"
BAD_TIMESTAMP = "bad_timestamp"
MISSING_PARTY = "missing_party"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's `payload` into payment columns and a `fault` column."""
    return _parse(messages, "payload", len(ENVELOPE_FIELDS))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each file `line` into payment columns and a `fault` column."""
    return _parse(lines, "line", 0)


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records, without the `fault` and raw text columns."""
    return parsed.filter(F.col("fault").isNull()).drop("fault", "payload", "line")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid records, renaming `fault` to `reason` and `line` to `payload` to match the error table."""
    invalid = parsed.filter(F.col("fault").isNotNull()).drop(
        "topic_partition", "arrived_at"
    )
    return invalid.withColumnsRenamed({"fault": "reason", "line": "payload"})


def parse_valid_payments(messages: DataFrame) -> DataFrame:
    """Parse messages and return the valid payments with their message ID, partition and arrival time."""
    return filter_accepted(parse_messages(messages))


def _parse(records: DataFrame, text_col: str, field_offset: int) -> DataFrame:
    # The explode blocks predicate pushdown, since a filter can't be pushed below a generator. With a plain projection,
    # a pushed-down filter would split the text again for every field it references.
    tokenized = records.withColumn(
        "_fields", F.explode(F.array(F.split(text_col, SEPARATOR)))
    )
    field_count_ok = F.size("_fields").eqNullSafe(field_offset + len(PAYMENT_FIELDS))
    positions = enumerate(PAYMENT_FIELDS, field_offset)
    fields = {
        name: F.when(field_count_ok, F.get("_fields", position))
        for position, name in positions
    }
    fields |= {
        "tx_dt": parse_time(fields["tx_dt"]),
        "to_party_name": strip_line_break(fields["to_party_name"]),
    }
    error_code = (
        F.when(~field_count_ok, BAD_FIELD_COUNT)
        .when(F.col("tx_dt").isNull(), BAD_TIMESTAMP)
        .when(
            (F.col("from_party_id") == "") | (F.col("to_party_id") == ""), MISSING_PARTY
        )
    )
    return (
        tokenized.withColumns(fields)
        .withColumn("fault", F.explode(F.array(error_code)))
        .drop("_fields")
    )
