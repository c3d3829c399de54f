"""Column expressions that split and type one line of a source CSV file.

Lines are split with regular expressions evaluated inside the JVM, so a
file's lines are parsed in parallel without Python. A field is either
double-quoted, where a doubled quote stands for one quote and commas are
allowed, or plain text without commas or quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats need no stack, so a field may have any length.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
# Both patterns expect a comma before every field, the first one included.
# They end in \z: Java's $ would also accept a trailing line terminator.
LINE_PATTERN = rf"^(?:,(?:{_FIELD}))++\z"
FIELDS_PATTERN = rf",({_FIELD})"

INTEGER_PATTERN = r"^-?[0-9]+\z"
# A number in decimal notation, with an optional exponent (9.2e-05); not NaN or Infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# ISO-8601 local date-time with a UTC offset, e.g. 2024-04-01T00:00:00+01:00.
DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def without_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Raw fields of a well-formed line, quotes kept; NULL for a malformed line.

    A line without quotes is always well formed and is split on commas
    directly; only quoted lines go through the full field pattern.
    """
    led = F.concat(F.lit(","), line)
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        led.rlike(LINE_PATTERN), F.regexp_extract_all(led, F.lit(FIELDS_PATTERN), 1)
    )


def unquote(field: Column) -> Column:
    """A field's text: outer quotes removed and doubled quotes undone."""
    return F.when(
        field.startswith('"'),
        F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"'),
    ).otherwise(field)


def unquote_all(fields: Column) -> Column:
    return F.transform(fields, unquote)


def is_integer(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast("long").isNotNull(), F.lit(False))


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def is_offset_datetime(text: Column) -> Column:
    return F.coalesce(
        text.rlike(DATETIME_PATTERN) & text.try_cast("timestamp").isNotNull(), F.lit(False)
    )
