"""CSV line lexing and field type checks as Spark column expressions.

A landing line is one physical CSV record: commas split fields outside quoted
ones, a field is quoted if it begins with a double quote, and ``""`` is a quote
inside it. Elsewhere a quote is plain text, as in ``5" pipe``. These expressions validate, split and unquote a line without
leaving the JVM, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field that begins with a quote is a quoted run with doubled inner quotes, up to
# a comma or the end; any other is text without comma. Possessive quantifiers keep matching linear in the line length.
# A field together with the comma before it; matched against the line with a
# comma put in front, so every match is non-empty and empty fields are kept.
FIELD_AFTER_COMMA = r',("(?:[^"]|"")*+"(?=,|\z)|(?!")[^,]*+)'

INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)\z"

# The three timestamp forms of the landing files; all name UTC instants.
TS_CLOCK_TEXT = (
    r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} "
    r"GMT[+-][0-9]{4}(?: [(][^)]*[)])?\z"
)


def strip_one_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Raw (still quoted) fields of a well-quoted line; an empty line gives one empty field.

    ``regexp_extract_all`` compiles its literal pattern once per task, where
    ``split`` would hand the pattern to ``String.split`` and compile it for
    every line.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)
    # Without a quote every comma separates fields: split's one-character fast path.
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def well_quoted(line: Column) -> Column:
    """True when the line lexes completely as quoted and unquoted fields.

    The extracted fields skip any text they cannot lex, so they re-join to
    the line exactly when its quoting is intact. A line without quotes is
    always intact.
    """
    return F.when(line.contains('"'), F.array_join(split_fields(line), ",") == line).otherwise(F.lit(True))


def unquote(field: Column) -> Column:
    """Field text: empty -> null, quoted -> inner text with ``""`` turned into ``"``."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(field == "", F.lit(None).cast("string")).when(
        field.startswith('"'), inner
    ).otherwise(field)


def unquoted_fields(line: Column) -> Column:
    return F.transform(split_fields(line), unquote)


def _char_at(text: Column, pos: int) -> Column:
    return F.substring(text, pos, 1)


def parse_landing_timestamp(text: Column) -> Column:
    """TIMESTAMP of a landing time string, or null when it names no real instant.

    Each form is recognised by cheap length and separator checks, and only
    text of that form is parsed, strictly, so failed parses stay rare. The
    fixed-width forms need nothing more: a strict parse accepts only digits
    of a real date and time. The clock form's pattern is checked in full.
    (Measured on 10M values: this is faster than anchored regular
    expressions, and faster than building instants from integer parts.)
    """
    length = F.length(text)
    space_form = (length == 19) & (_char_at(text, 5) == "-") & (_char_at(text, 11) == " ")
    iso_form = (length == 24) & (_char_at(text, 5) == "-") & (_char_at(text, 11) == "T") & text.endswith("Z")
    clock_form = (length >= 33) & (F.substring(text, 25, 4) == " GMT") & text.rlike(TS_CLOCK_TEXT)
    return F.coalesce(
        F.when(space_form, F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss xx"))),
        F.when(iso_form, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))),
        F.when(clock_form, F.try_to_timestamp(F.substring(text, 5, 29), F.lit("MMM dd yyyy HH:mm:ss 'GMT'xx"))),
    )


def parse_exported_timestamp(text: Column) -> Column:
    """TIMESTAMP of a time as this library exports it (UTC, microseconds), or of a landing time string."""
    exported = (F.length(text) == 27) & (_char_at(text, 11) == "T") & text.endswith("Z")
    return F.when(exported, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))).otherwise(
        parse_landing_timestamp(text)
    )


def typed_value(
    text: Column, dtype: T.DataType, parse_time: Callable[[Column], Column] = parse_landing_timestamp
) -> Column:
    """The field converted to ``dtype``; null when it does not parse."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(INT_TEXT), text.try_cast(dtype))
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
    if isinstance(dtype, T.TimestampType):
        return parse_time(text)
    raise TypeError(f"no landing parser for {dtype.simpleString()}")


def is_empty(text: Column) -> Column:
    """True for a field without text, quoted (``""``) or not."""
    return F.coalesce(text, F.lit("")) == ""


def value_ok(text: Column, dtype: T.DataType) -> Column:
    """True when the field is null (empty) or parses as ``dtype``."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    return is_empty(text) | typed_value(text, dtype).isNotNull()
