"""SQL expressions that derive a posterior, risk state, alert score and alert level from a probability.

Spark orders NaN above every number, so each rule treats NaN as missing: a failed model must never trigger an alert.
"""

from stormwarden.config import AlertConfig
from stormwarden.functions.sql import literal

# Avoids division by zero in the odds when the probability is 1, and in the rarity when all locations are identical.
EPSILON = 1e-8


def _nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def valid_probability(value: str) -> str:
    """Return the value if it is within [0, 1], otherwise null."""
    return f"CASE WHEN {value} >= 0 AND {value} <= 1 THEN {value} END"


def posterior_probability(
    probability: str, rarity_z: str, rain_z: str, config: AlertConfig
) -> str:
    """Return the probability after raising its odds according to the climate rarity and rainfall z-scores.

    Missing or negative z-scores have no effect.
    """
    odds = f"{_nan_to_null(probability)} / (1 - {probability} + {literal(EPSILON)}) * {literal(config.prior_odds_ratio)}"
    for gain, z_score in ((config.rarity_gain, rarity_z), (config.rain_gain, rain_z)):
        odds += f" * (1 + {literal(gain)} * greatest(0D, {_nan_to_null(z_score)}))"
    return f"({odds}) / (1 + {odds})"


def risk_state(probability: str, lower: str = "lower", upper: str = "upper") -> str:
    """Return ``high`` at or above ``upper``, ``low`` below ``lower``, and ``medium`` otherwise or if missing."""
    cleaned = _nan_to_null(probability)
    return f"CASE WHEN {cleaned} >= {upper} THEN 'high' WHEN {cleaned} < {lower} THEN 'low' ELSE 'medium' END"


def alert_score(risk: str, p_high_next: str, config: AlertConfig) -> str:
    """Return the weighted sum of this month's risk and the probability of high risk next month."""
    return f"{literal(config.posterior_weight)} * ({risk}) + {literal(config.outlook_weight)} * ({p_high_next})"


def alert_level(score: str, config: AlertConfig) -> str:
    """Return the highest alert level whose threshold the score meets, or ``none``."""
    thresholds = {"red": config.red, "orange": config.orange, "yellow": config.yellow}
    cases = " ".join(
        f"WHEN {_nan_to_null(score)} >= {literal(threshold)} THEN '{level}'"
        for level, threshold in thresholds.items()
    )
    return f"CASE {cases} ELSE 'none' END"
