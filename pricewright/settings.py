"""Business thresholds for the pricing model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Maps misspelt catalogue categories to their canonical labels.
CATEGORY_FIXES = {"Proten Shake": "Protein Shake"}

# Maps each catalogue flag to the lower-case phrases in a product's claims that set it.
CLAIM_PHRASES = {
    "is_high_protein": ("high-protein", "high protein"),
    "is_plant_based": ("plant-based", "plant based"),
    "is_low_sugar": ("low-sugar", "low sugar"),
}


@dataclass(frozen=True)
class Settings:
    """Thresholds for cleaning, estimation and pricing.

    Override them with ``Settings(cap_pp=10)`` or ``dataclasses.replace``. Fields ending in ``_pp``
    are in percentage points of the current price.
    """

    # Cleaning: prices at or above ``max_price`` are treated as data entry errors.
    max_price: float = 5000
    category_fixes: Mapping[str, str] = field(default_factory=CATEGORY_FIXES.copy)
    claim_phrases: Mapping[str, Sequence[str]] = field(
        default_factory=CLAIM_PHRASES.copy
    )

    # Elasticity: price trimming quantiles, equal-frequency bands, and limits on each step and on the estimate.
    trim_low: float = 0.05
    trim_high: float = 0.95
    bands: int = 4
    min_band_orders: int = 5
    step_limit: float = 4
    elasticity_limit: float = 3
    class_cuts: Sequence[float] = (0.5, 1, 2)

    # Demand cliffs: fixed-width price bands and the volume drop that counts as a cliff.
    cliff_band_width: float = 10
    min_cliff_orders: int = 3
    cliff_drop_pct: float = 25

    # Fallbacks for a missing elasticity estimate or demand cliff.
    default_elasticity: float = 0
    default_cliff_multiple: float = 2

    # Price adjustment: a base value per elasticity class (least elastic first), plus context bonuses.
    base_pp: Sequence[float] = (10, 6, 0, -6)
    trend_bonus_pp: float = 3
    tier1_share_pct: float = 40
    geo_bonus_pp: float = 2
    below_market_pp: float = 3
    above_market_pp: float = -2

    # Guardrails: maximum adjustment, ceiling for increases as a fraction of the cliff price, and price floor.
    cap_pp: float = 20
    cliff_factor: float = 0.88
    floor_factor: float = 0.8

    # Labels: percentage-change cutoffs between actions, and risk level thresholds.
    action_cuts: Sequence[float] = (8, 2, -2, -8)
    risky_move: float = 0.05
    high_risk_elasticity: float = 2
    medium_risk_elasticity: float = 1
    near_cliff_factor: float = 0.95

    def __post_init__(self) -> None:
        checks = {
            "max_price must lie between 0 and one million": 0 < self.max_price <= 1e6,
            "claim_phrases must define the three flags": set(self.claim_phrases)
            == set(CLAIM_PHRASES),
            "trim quantiles must ascend within 0 to 1": 0
            <= self.trim_low
            <= self.trim_high
            <= 1,
            "at least two bands are needed": self.bands >= 2,
            "cliff_band_width must be positive": self.cliff_band_width > 0,
            "class_cuts needs three ascending values": _is_sorted_with_length(
                self.class_cuts, 3
            ),
            "base_pp needs one value per elasticity class": len(self.base_pp) == 4,
            "action_cuts needs four descending values": _is_sorted_with_length(
                self.action_cuts[::-1], 4
            ),
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))

    @property
    def min_trimmed_sales(self) -> int:
        """Minimum number of trimmed sales needed to fill two adjacent bands and estimate elasticity."""
        return self.bands * (self.min_band_orders - 1) + 2


def _is_sorted_with_length(values: Sequence[float], length: int) -> bool:
    return len(values) == length and list(values) == sorted(values)


DEFAULTS = Settings()
