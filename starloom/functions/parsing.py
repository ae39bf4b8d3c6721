"""Strict parsing of raw text fields.

Spark's casts trim whitespace and accept plus signs, exponents and partial dates. The input format
allows none of these, so a field must match its type's regex before it is cast.
"""

import re

NULL_FIELD = r"r'\N'"

# Regexes for each value type in the input format.
_INTEGER = r"-?[0-9]+"
_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_TIMESTAMP = rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY}"
_PATTERNS = {
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _DECIMAL,
    "timestamp_ntz": _TIMESTAMP,
}

# Digit counts that cannot overflow each integer type, and month-day pairs that are valid in every year.
_SAFE_DIGITS = {"smallint": 4, "int": 9, "bigint": 18}
_SAFE_MONTH_DAY = r"((0[1-9]|1[0-2])-(0[1-9]|1[0-9]|2[0-8])|(0[13-9]|1[0-2])-(29|30)|(0[13578]|1[02])-31)"


def _get_type_pattern(sql_type: str) -> str | None:
    return _PATTERNS.get(sql_type.partition("(")[0])


def is_text_type(sql_type: str) -> bool:
    """Return whether fields of this type, including arrays, are kept as strings without a format check."""
    return _get_type_pattern(sql_type) is None


def is_numeric_type(sql_type: str) -> bool:
    """Return whether the type is an integer or a decimal."""
    return _get_type_pattern(sql_type) in (_INTEGER, _DECIMAL)


def matches_type_format(text: str, sql_type: str) -> str:
    """Build a predicate that ``text`` fully matches the type's format. The value's range is not checked."""
    return rf"({text} RLIKE r'\A{_get_type_pattern(sql_type)}\z')"


def fast_path_pattern(sql_type: str, width: int | None) -> str:
    """Return a regex that matches only valid non-null fields. Fields that do not match may still be valid."""
    if is_text_type(sql_type):
        return rf"(?!\\N(\t|\z))[^\t]{{0,{width or ''}}}+"
    if sql_type in _SAFE_DIGITS:
        return rf"-?[0-9]{{1,{_SAFE_DIGITS[sql_type]}}}"
    if is_numeric_type(sql_type):
        precision, scale = map(int, re.findall(r"\d+", sql_type))
        return rf"-?[0-9]{{1,{precision - scale}}}(\.(?=[0-9])[0-9]{{0,{scale}}})?"
    return rf"[1-9][0-9]{{3}}-{_SAFE_MONTH_DAY} {_TIME_OF_DAY}"


def parse_value(text: str, sql_type: str) -> str:
    """Parse a well-formed field, yielding null if it is out of range. Decimals round half away from zero."""
    return (
        f"nullif({text}, {NULL_FIELD})"
        if is_text_type(sql_type)
        else f"try_cast({text} AS {sql_type})"
    )
