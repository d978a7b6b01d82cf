"""Strict text-to-type casts for landed CSV values.

A landed value is typed like this:

* the empty string becomes NULL (no other trimming of text columns);
* an integer column accepts, after stripping surrounding spaces, an optional
  sign and digits (leading zeros allowed) inside the type's range:
  ``' 12 '``, ``'+7'`` and ``'007'`` are fine, ``'1.0'``, ``'1e3'``, ``' '`` and
  overflow are violations;
* a length-limited text column keeps its value, except that trailing spaces
  beyond the limit are cut (``'SP  '`` becomes ``'SP'``); longer text is a
  violation;
* a required column may not end up NULL.

The checks are built from ``try_cast`` and a pattern, so they do not depend
on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadro.spec import TableSpec

# How the error of a rejected value reads.
REJECTED = "value rejected by the typed load"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def blank_to_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def integer_value(text: Column, dtype: T.DataType) -> Column:
    """The typed value, or NULL when the text is blank or not a valid integer."""
    stripped = F.trim(blank_to_null(text))
    return F.when(stripped.rlike(INTEGER_TEXT), stripped.try_cast(dtype))


def limited_text(text: Column, limit: int) -> Column:
    """The text with trailing spaces beyond ``limit`` cut; longer text is kept as is."""
    value = blank_to_null(text)
    excess_is_spaces = F.substring(value, limit + 1, 1 << 30).rlike("^ *$")
    return F.when((F.length(value) > limit) & excess_is_spaces, F.substring(value, 1, limit)).otherwise(value)


def typed_value(spec: TableSpec, column: str, text: Column) -> tuple[Column, Column]:
    """(typed value, violation flag) of one landed text column."""
    dtype = spec.type_of(column)
    raw = blank_to_null(text)
    if isinstance(dtype, T.StringType):
        limit = spec.max_length.get(column)
        value = limited_text(text, limit) if limit else raw
        bad = (F.length(value) > limit) if limit else F.lit(False)
    else:
        value = integer_value(text, dtype)
        bad = raw.isNotNull() & value.isNull()
    if column in spec.required:
        bad = bad | value.isNull()
    return value, F.coalesce(bad, F.lit(False))


def checked_value(spec: TableSpec, column: str, text: Column) -> Column:
    """The typed value; any violation raises an error when the row is computed."""
    value, bad = typed_value(spec, column, text)
    message = F.concat(
        F.lit(f"{spec.name}.{column}: {REJECTED}: "),
        F.coalesce(F.concat(F.lit("'"), text, F.lit("'")), F.lit("NULL")),
    )
    return F.when(bad, F.raise_error(message)).otherwise(value).cast(spec.type_of(column))
