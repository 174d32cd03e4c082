"""Markov chains over the three risk states.

A *chain* is one row that holds a transition matrix in the columns ``n_<from>_<to>`` (counts) and
``p_<from>_<to>`` (probabilities). Matrix operations are then plain column arithmetic, so the same code handles a
single pooled chain or one chain for each of millions of municipalities.
"""

from collections.abc import Sequence
from itertools import permutations, product

from pyspark.sql import DataFrame

from stormwarden.config import RISK_STATES, AlertConfig
from stormwarden.functions.risk import risk_state
from stormwarden.functions.sql import literal, rows, struct
from stormwarden.operators.distributions import exact_percentiles, count_frequencies
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.joins import Lookup

_TRANSITIONS = tuple(product(RISK_STATES, repeat=2))
_UNIFORM_PROBABILITY = literal(1 / len(RISK_STATES))

# Stationary probabilities below this are reported as 0.
_NEGLIGIBLE_SHARE = 1e-9


def cut_quantiles(alert_config: AlertConfig) -> dict[str, float]:
    """Return the quantile levels of the training scores that separate the risk states."""
    return {"lower": alert_config.lower_share, "upper": alert_config.upper_share}


def cut_points(
    train_scores: DataFrame, by: Sequence[str], alert_config: AlertConfig
) -> DataFrame:
    """Compute ``n`` and the exact ``lower`` and ``upper`` cut points of each group's non-null probabilities."""
    return exact_percentiles(
        count_frequencies(train_scores, by, "probability"),
        by,
        cut_quantiles(alert_config),
    )


def with_states(scores: DataFrame, cuts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the cut points and the ``state`` of each probability. Groups without cut points are dropped."""
    joined = Lookup(cuts.select(*by, "lower", "upper"), by).attach(scores, "inner")
    return extend(joined, state=risk_state("probability"))


def estimate_chains(states: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate one chain per group from each entity's consecutive rows.

    A state with no observed outgoing transitions gets uniform probabilities.
    """
    partition_keys = ", ".join(dict.fromkeys([*by, "entity"]))
    transitions = extend(
        states,
        next_state=f"lead(state) OVER (PARTITION BY {partition_keys} ORDER BY period)",
    )
    counts = {
        f"n_{src}_{dst}": f"count_if(state = '{src}' AND next_state = '{dst}')"
        for src, dst in _TRANSITIONS
    }
    row_totals = {
        src: " + ".join(f"n_{src}_{dst}" for dst in RISK_STATES) for src in RISK_STATES
    }
    probabilities = {
        f"p_{src}_{dst}": f"coalesce(try_divide(n_{src}_{dst}, {row_totals[src]}), {_UNIFORM_PROBABILITY})"
        for src, dst in _TRANSITIONS
    }
    return extend(
        aggregate(transitions, by, **counts),
        n_pairs=" + ".join(counts),
        **probabilities,
    )


def fit_chains(
    train_scores: DataFrame, by: Sequence[str], alert_config: AlertConfig
) -> DataFrame:
    """Fit each group's cut points and pooled chain from scores with ``entity``, ``period`` and ``probability``."""
    states = with_states(train_scores, cut_points(train_scores, by, alert_config), by)
    return estimate_chains(states, [*by, "lower", "upper"])


def with_stationary_distribution(chains: DataFrame) -> DataFrame:
    """Add ``p_<state>``: the stationary probability of each state, given a uniform initial distribution.

    The Markov chain tree theorem gives a closed form: a state's probability is proportional to the weight of the
    spanning trees rooted at it. No such tree exists if the chain has several closed classes; each transition then
    moves its proportional share of the initial 1/3 from its source state to its destination state.
    """
    tree_weights, net_inflow = {}, {}
    for state in RISK_STATES:
        a, b = (other for other in RISK_STATES if other != state)
        tree_weights[state] = (
            f"p_{a}_{state} * p_{b}_{state} + p_{a}_{b} * p_{b}_{state} + p_{b}_{a} * p_{a}_{state}"
        )
        net_inflow[state] = (
            f"p_{a}_{state} + p_{b}_{state} - p_{state}_{a} - p_{state}_{b}"
        )
    total_weight = " + ".join(tree_weights.values())
    off_diagonal_sum = " + ".join(
        f"p_{src}_{dst}" for src, dst in permutations(RISK_STATES, 2)
    )
    probabilities = {
        f"p_{state}": f"coalesce(try_divide({tree_weights[state]}, {total_weight}),"
        f" {_UNIFORM_PROBABILITY} * (1 + try_divide({net_inflow[state]}, {off_diagonal_sum})), {_UNIFORM_PROBABILITY})"
        for state in RISK_STATES
    }
    thresholded = {
        name: f"if({name} < {literal(_NEGLIGIBLE_SHARE)}, 0D, {name})"
        for name in probabilities
    }
    return extend(extend(chains, **probabilities), **thresholded)


def unpivot_transitions(chains: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot each chain from :func:`fit_chains` into nine rows, with the stationary probability of ``from_state``."""
    records = (
        {
            "from_state": literal(src),
            "to_state": literal(dst),
            "n": f"n_{src}_{dst}",
            "p": f"p_{src}_{dst}",
            "lower": "lower",
            "upper": "upper",
            "long_run_share": f"p_{src}",
        }
        for src, dst in _TRANSITIONS
    )
    return with_stationary_distribution(chains).selectExpr(*by, rows(records))


def forecast_states(chains: DataFrame, by: Sequence[str], horizon: int) -> DataFrame:
    """Forecast the probabilities ``p_<state>`` per chain, initial ``state`` and ``steps_ahead`` (0 to ``horizon``)."""
    initial_states = chains.selectExpr("*", f"explode({literal(RISK_STATES)}) AS state")
    steps = initial_states.selectExpr(
        "*", f"explode(sequence(0, {horizon})) AS steps_ahead"
    )
    initial_probs = struct(
        {f"p_{state}": f"double(state = '{state}')" for state in RISK_STATES}
    )
    next_probs = struct(
        {
            f"p_{dst}": " + ".join(
                f"now.p_{src} * p_{src}_{dst}" for src in RISK_STATES
            )
            for dst in RISK_STATES
        }
    )
    forecasts = extend(
        steps,
        chances=f"aggregate(array_repeat(0, steps_ahead), {initial_probs}, (now, step) -> {next_probs})",
    )
    return forecasts.selectExpr(*by, "state", "steps_ahead", "chances.*")


def with_state_forecast(
    scores: DataFrame, chains: Lookup, probability_column: str
) -> DataFrame:
    """Add the cut points, the probability column's ``state`` and ``p_high_next``. Rows without a chain are dropped."""
    states = extend(
        chains.attach(scores, "inner"), state=risk_state(probability_column)
    )
    when_clauses = " ".join(
        f"WHEN '{state}' THEN p_{state}_high" for state in RISK_STATES
    )
    return states.selectExpr(
        *scores.columns,
        "lower",
        "upper",
        "state",
        f"CASE state {when_clauses} END AS p_high_next",
    )
