"""Near-duplicate groups need no memory of Spark's driver for the fingerprints."""

import pytest

from strata.llm import simhash


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def docs(spark):
    # made-up texts, some of them alike
    return spark.range(60).selectExpr("id AS doc_id", "concat('the harbour lights went out at ', id div 2, ' and the boats came home') AS text")


def test_fingerprints_are_never_broadcast(spark, docs, monkeypatch):
    plans, components = [], simhash.connected_components

    def recorded(links, a, b):
        plans.append(_plan(links))
        return components(links, a, b)

    monkeypatch.setattr(simhash, "connected_components", recorded)
    groups = simhash.near_duplicate_groups(docs)
    assert groups.count() == 60 and len(plans) == 2
    assert not any("Broadcast" in plan for plan in [*plans, _plan(groups)])


def test_ids_of_kept_documents_are_never_broadcast(docs):
    kept = simhash.keep_one_per_group(docs)
    assert 0 < kept.count() <= 60 and "Broadcast" not in _plan(kept)
