"""Convergence check for iterative model fits."""

from __future__ import annotations

MAX_ITERATIONS = 2000


def require_convergence(model_name: str, iterations: int) -> None:
    """Raise ``ArithmeticError`` if the fit reached the iteration limit."""
    if iterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{model_name} did not converge in {MAX_ITERATIONS} iterations"
        )
