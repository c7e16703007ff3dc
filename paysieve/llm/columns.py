"""Column helpers that avoid name collisions between an operator's own columns and its input columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, TimestampType

# Distinct values of these types can cast to the same string: nested strings aren't quoted, and timestamps omit the UTC offset.
AMBIGUOUS_AS_TEXT = (ArrayType, MapType, StructType, TimestampType)


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def columns_except(rows: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in `excluded`, preserving order. Matching is case-insensitive, as in Spark."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in rows.columns if name.lower() not in excluded_lower]


def row_digest(rows: DataFrame) -> Column:
    """Return a 128-bit hex hash of the whole row, so that narrow tables can reference it without an id."""
    hash_inputs = [
        expr
        for name in rows.columns
        for expr in (named(name).isNull(), named(name).cast("string"))
    ]
    ambiguous_cols = (
        field.name
        for field in rows.schema
        if isinstance(field.dataType, AMBIGUOUS_AS_TEXT)
    )
    hash_inputs += [F.to_json(F.array(named(name))) for name in ambiguous_cols]
    return F.concat(
        *(
            F.lpad(F.hex(F.xxhash64(F.lit(salt), *hash_inputs)), 16, "0")
            for salt in range(2)
        )
    )


class PassthroughColumns:
    """Gives input columns temporary aliases during an operator's joins and restores their names afterwards."""

    def __init__(self, rows: DataFrame, without: Iterable[str] = ()):
        names = columns_except(rows, without)
        self.aliases = [f"_carried_{index}" for index in range(len(names))]
        self.packed = [
            named(name).alias(alias)
            for name, alias in zip(names, self.aliases, strict=True)
        ]
        self.unpacked = [
            F.col(alias).alias(name)
            for name, alias in zip(names, self.aliases, strict=True)
        ]
