from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def sample(data_root: str) -> str:
    """Return the path to the 1,000-document sample corpus."""
    return f"{data_root}/sf0.01"
