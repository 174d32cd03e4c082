"""Test excluding documents by ID, within and above the broadcast threshold."""

import pytest

from stormwarden.llm import corpus


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("bound", "texts_move"), [(4, False), (3, True)])
def test_exclude_documents_shuffles_only_above_broadcast_threshold(
    spark, monkeypatch, capsys, bound, texts_move
):
    monkeypatch.setattr(corpus, "BROADCAST_IDS", bound)
    documents_df = spark.range(6).selectExpr(
        "nullif(id, 5) AS doc_id", "string(id) AS text"
    )
    filtered_df = corpus.exclude_documents(
        documents_df, spark.sql("SELECT explode(array(1L, 1L, 3L, 99L)) AS doc_id")
    )
    filtered_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == texts_move
    assert sorted(map(tuple, filtered_df.collect())) == [(0, "0"), (2, "2"), (4, "4")]
