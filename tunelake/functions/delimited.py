"""Strict parsing of CSV lines.

Spark's CSV reader pads short lines, repairs stray quotes and accepts ``1d`` or ``NaN`` as numbers, so it
can't identify the malformed lines in an input file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

BYTE_ORDER_MARK = "\ufeff"

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def strip_byte_order_mark(line: Column | str) -> Column:
    return regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")


def csv_fields(line: Column) -> Column:
    """Split a CSV record into fields, or return null if a quoted field isn't closed properly.

    Empty fields become null. Inside double quotes, commas are literal and a doubled quote is an escaped quote.
    Backslashes are not escape characters.
    """

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    terminated_line = concat(line, lit(","))
    fields = transform(
        regexp_extract_all(terminated_line, lit(_FIELD_PATTERN), 1), unquote
    )
    return when(terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})*+\z"), fields)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, or return null if it is invalid.

    Numbers must be finite and fit the type. Whitespace around them is ignored.
    """
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        number = when(text.rlike(_DECIMAL_PATTERN), text).try_cast(data_type)
        return when(F.abs(number) < float("inf"), number)
    return text.try_cast(data_type)
