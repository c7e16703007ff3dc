"""The text formats of payment files and messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.times import executor_timestamp

# A file line contains the payment fields; a message contains the envelope fields followed by a file line.
SEPARATOR = ";"
ENVELOPE_FIELDS = ("source", "sent_dt")
PAYMENT_FIELDS = (
    "tx_dt",
    "from_party_id",
    "from_party_name",
    "to_party_id",
    "to_party_name",
)

# Timestamps are formatted like 2023-04-06T08:15:00Z. Year 0000 is rejected because it isn't a valid calendar year.
TIME_FORMAT = "%Y-%m-%dT%H:%M:%SZ"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty. The result is never null."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def strip_line_break(text: Column | str) -> Column:
    """Strip trailing CR and LF characters."""
    return F.rtrim(text, F.lit("\r\n"))


def parse_time(text: Column) -> Column:
    """Parse a timestamp string. Return null if it doesn't match `TIME_PATTERN` or isn't a valid date and time."""
    return F.when(
        text.rlike(TIME_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 string with second precision."""
    return F.concat(
        F.replace(F.substring(timestamp.cast("string"), 1, 19), F.lit(" "), F.lit("T")),
        F.lit("Z"),
    )


def build_message_payload(line: Column | str, source: str) -> Column:
    """Build a message payload by prefixing a file line with the source and a per-message send timestamp."""
    if SEPARATOR in source:
        raise ValueError(f"a source symbol can't contain {SEPARATOR!r}: {source!r}")
    return F.concat_ws(
        SEPARATOR, F.lit(source), format_time(executor_timestamp()), line
    )


def name_based_uuid(*parts: Column | str) -> Column:
    """Generate a deterministic version 3 UUID from `parts`, so that retries produce the same id."""
    digest = F.md5(F.concat_ws("/", *parts))
    first, second, third, fourth, last = (
        digest.substr(*span) for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    )
    return F.concat(
        first,
        F.lit("-"),
        second,
        F.lit("-3"),
        third,
        F.lit("-8"),
        fourth,
        F.lit("-"),
        last,
    )
