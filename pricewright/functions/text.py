"""Label and tag-list expressions."""

from __future__ import annotations

# Unicode space separators (category Zs). Tabs and line breaks are not included.
SPACES = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def trimmed(text: str) -> str:
    """Trim leading and trailing space separators. A string of only spaces becomes empty."""
    # ASCII text can only contain the plain space, which is several times faster to trim.
    return f"if(octet_length({text}) = length({text}), trim({text}), btrim({text}, '{SPACES}'))"


def tags(text: str) -> str:
    """Parse a comma-separated list into distinct, trimmed, lower-case tags. Null gives an empty array."""
    normalized_tags = f"transform(split(coalesce({text}, ''), ','), piece -> lower({trimmed('piece')}))"
    return f"array_remove(array_distinct({normalized_tags}), '')"
