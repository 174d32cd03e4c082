"""Test a character model with pruned highest-order n-grams against an unpruned model."""

import numpy as np
import pytest

from stormwarden.llm.deobfuscation import CharacterModel, symbol
from tests.llm.support import make_corpus_df


def continuations(history: str) -> np.ndarray:
    prefix = sum(
        symbol(character) << 12 * offset
        for offset, character in enumerate(reversed(history), start=1)
    )
    return prefix + np.arange(1, 4096)


def test_pruning_preserves_lower_order_costs_and_history_counts(spark):
    documents_df = make_corpus_df(
        spark, [(1, "little " * 100), (2, "littler kitten погода")]
    )
    full_model = CharacterModel.fit(documents_df)
    pruned_model = CharacterModel.fit(documents_df, size=8)
    assert len(pruned_model.grams) < len(full_model.grams)
    for history in ("", " ", "г", "ог", "пог", "itt"):
        assert pruned_model.costs(continuations(history)) == pytest.approx(
            full_model.costs(continuations(history))
        )
    for name in ("histories", "totals", "continuations"):
        assert np.array_equal(getattr(pruned_model, name), getattr(full_model, name))
    for history in ("ttle", "пого"):
        assert np.exp(
            -pruned_model.costs(continuations(history))
        ).sum() == pytest.approx(1, abs=1e-4)
