"""Deterministic train/test split."""

from __future__ import annotations

from pricewright.functions.sql import case_when

IS_TRAINING = "data_split = 'train'"


def data_split(key: str, target: str, unlabelled_split: str) -> str:
    """Build a SQL expression that assigns each row to a split.

    The result is ``unlabelled_split`` if the target is null, ``test`` if the key ends in 0 or 5, and ``train`` otherwise.
    """
    return case_when(
        [
            (f"{target} IS NULL", unlabelled_split),
            (f"right({key}, 1) IN ('0', '5')", "test"),
        ],
        "train",
    )
