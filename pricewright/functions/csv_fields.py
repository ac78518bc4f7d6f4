"""Strict parsing and type casting of a single CSV line.

Spark's CSV reader repairs malformed quoting and accepts values such as ``1e3`` or ``NaN``. Input files
must be validated instead, so these expressions return null for anything but the plain formats.
"""

from __future__ import annotations

from pricewright.functions.sql import literal

# A field is either quoted, with inner quotes doubled, or ends at the next comma. Possessive
# quantifiers give linear matching time and constant stack depth on lines of any length.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)

TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    terminated = f"concat({line}, ',')"
    raw_fields = (
        f"regexp_extract_all({terminated}, {literal(f'({FIELD_PATTERN}),')}, 1)"
    )
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {_matches_pattern(terminated, f"(?:{FIELD_PATTERN},)*+")} THEN transform({raw_fields}, f -> {unquoted})
        END"""


def cast_field(text: str, data_type: str) -> str:
    """Cast a field to ``data_type``, or return null if it does not match that type's format."""
    return f"if({_matches_pattern(text, TYPE_PATTERNS[data_type])}, try_cast({text} AS {data_type}), NULL)"


def _matches_pattern(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"
