"""Queries that store results, in a cluster session that names no store."""

from __future__ import annotations

import pytest

from tierpay.plans import queries


@pytest.fixture
def cluster_without_store(spark, monkeypatch):
    """The test session, taken for one on a cluster and without the store setting."""
    store = spark.conf.get(queries.STORE_SETTING)
    spark.conf.unset(queries.STORE_SETTING)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    yield spark
    spark.conf.set(queries.STORE_SETTING, store)


@pytest.mark.parametrize("name", ["bookings_stream"])
def test_stores_in_the_checkpoint_folder(cluster_without_store, sf0001, name):
    with pytest.warns(UserWarning, match="spark.tierpay.store"):
        stored = getattr(queries, name)(cluster_without_store, sf0001)
    assert stored.count() > 0
    folder = cluster_without_store.sparkContext.getCheckpointDir().removeprefix("file:")
    assert all(folder in file for file in stored.inputFiles())
