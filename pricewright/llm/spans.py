"""SQL expressions for sliding windows over an array of words."""

from __future__ import annotations


def window_starts(size: str, width: int | str) -> str:
    """Build SQL for the zero-based start indices of all windows over ``size`` items (empty if ``size < width``)."""
    return f"if({size} >= {width}, sequence(0, {size} - {width}), array())"


def count_covered_items(starts: str, width: int | str) -> str:
    """Build SQL that counts the items covered by at least one of the windows beginning at ``starts``."""
    merge_expr = f"named_struct('items', seen.items + least({width}, at + {width} - seen.reach), 'reach', at + {width})"
    initial_state = "named_struct('items', 0, 'reach', 0)"
    return f"aggregate(sort_array({starts}), {initial_state}, (seen, at) -> {merge_expr}, seen -> seen.items)"
