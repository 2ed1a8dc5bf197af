"""Strict parsing of CSV lines and numbers.

Spark's CSV reader silently repairs malformed quoting and accepts numbers such as ' 1e3'. These
expressions reject such input, so that an invalid line can be quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, IntegralType, NumericType

from tabwarden.functions.sql import literal, literals

# Tokens that export tools commonly write for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "None", "null", "NULL")

# Matches one RFC 4180 field. Possessive quantifiers prevent a stack overflow on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"

_QUOTE = literal('"')


def strip_carriage_return(line: str) -> str:
    return f"if(endswith({line}, {literal(chr(13))}), left({line}, length({line}) - 1), {line})"


def strip_byte_order_mark(line: str) -> str:
    return (
        f"if(startswith({line}, {literal(chr(0xFEFF))}), substring({line}, 2), {line})"
    )


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if the quoting is malformed."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD_PATTERN}),')})"
    )
    unquoted = f"replace(substring(field, 2, length(field) - 2), repeat({_QUOTE}, 2), {_QUOTE})"
    return (
        f"CASE WHEN NOT contains({line}, {_QUOTE}) THEN split({line}, ',') "
        f"WHEN {line} RLIKE {literal(_LINE_PATTERN)} "
        f"THEN transform({raw_fields}, field -> if(startswith(field, {_QUOTE}), {unquoted}, field)) END"
    )


def null_if_missing(field: str) -> str:
    """Replace missing-value tokens with null."""
    return f"if({field} IN ({literals(MISSING_TOKENS)}), NULL, {field})"


def try_cast_value(text: str, data_type: DataType) -> str:
    """Cast text to ``data_type``, or return null if it is invalid. '3.0' is a valid integer."""
    type_name = data_type.simpleString()
    if isinstance(data_type, IntegralType):
        integer_part = f"try_cast(substring_index({text}, '.', 1) AS {type_name})"
        return f"if({text} RLIKE {literal(_INTEGER_PATTERN)}, {integer_part}, NULL)"
    if isinstance(data_type, NumericType):
        return f"if({text} RLIKE {literal(_NUMBER_PATTERN)}, try_cast({text} AS {type_name}), NULL)"
    return f"try_cast({text} AS {type_name})"
