"""Strict string parsing and formatting expressions. Spark's built-in casts are too lenient for validating feed data."""

from __future__ import annotations

from closecast.functions.sql import literal

NOT_AVAILABLE = "N/A"

# Possessive quantifiers prevent backtracking, so matching takes linear time and cannot overflow the stack.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_STRING_PATTERN = (
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\[u][0-9a-fA-F]{4})*+"'
    + _JSON_WHITESPACE_PATTERN
)
_JSON_STRING_LIST_PATTERN = rf"\A{_JSON_WHITESPACE_PATTERN}\[{_JSON_WHITESPACE_PATTERN}(?:{_JSON_STRING_PATTERN}(?:,{_JSON_WHITESPACE_PATTERN}{_JSON_STRING_PATTERN})*+)?+\]{_JSON_WHITESPACE_PATTERN}\z"


def matches_regex(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal(pattern)})"


def parse_decimal(text: str) -> str:
    """Parse an ASCII number with optional sign, decimal point, exponent and surrounding spaces; null if invalid."""
    return (
        f"IF({matches_regex(text, _DECIMAL_PATTERN)}, try_cast({text} AS double), NULL)"
    )


def parse_date_prefix(text: str) -> str:
    """Parse a leading yyyy-MM-dd date, ignoring any trailing text; null if it is not a valid date."""
    return f"IF({matches_regex(text, _DATE_PREFIX_PATTERN)}, try_cast(left({text}, 10) AS date), NULL)"


def parse_json_string_list(text: str) -> str:
    """Parse a JSON array of strings; null for any other input, such as an array of numbers."""
    return f"IF({matches_regex(text, _JSON_STRING_LIST_PATTERN)}, from_json({text}, 'array<string>'), NULL)"


def parse_json_object(text: str) -> str:
    """Parse a JSON object into a map of variants; null for any other input.

    Spark ignores anything after the first JSON value, so the text is parsed twice: wrapped in an array and wrapped
    in an object. Trailing content cannot be valid in both, so it is rejected.
    """
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    parsed_array = (
        f"from_json(concat('[', {text}, ']'), 'array<map<string, variant>>', {options})"
    )
    parsed_object = f"from_json(concat('{{\"value\":', {text}, '}}'), 'map<string, string>', {options})"
    return f"IF(size({parsed_array}) = 1 AND size({parsed_object}) = 1, get({parsed_array}, 0), NULL)"


def format_price(price: str) -> str:
    """Format a finite price with two decimal places, or as 'N/A' if it is null.

    Rounds half away from zero based on the exact binary value: 1.005 is stored as slightly less than that and
    formats as 1.00. Spark's formatting rounds the shortest decimal representation instead, so the cents are
    computed with fixed-point integer arithmetic, in units of 2^-60.
    """
    scale = 2**60
    fraction = f"(abs({price}) % 1)"
    cents = f"((CAST(bigint({fraction} * {scale}) AS decimal(20)) * 100 + {scale // 2}) DIV {scale})"
    integer_part = f"(abs({price}) - {fraction} + {cents} DIV 100)"
    digits = f"IF({integer_part} < {2**63}D, string(bigint({integer_part})), format_string('%.0f', {integer_part}))"
    formatted = f"concat(IF({price} < 0, '-', ''), {digits}, '.', lpad(string({cents} % 100), 2, '0'))"
    return f"IF({price} IS NULL, '{NOT_AVAILABLE}', {formatted})"


def format_text(text: str) -> str:
    """Return the text, or 'N/A' if it is null or empty."""
    return f"coalesce(nullif({text}, ''), '{NOT_AVAILABLE}')"
