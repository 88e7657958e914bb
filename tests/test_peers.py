"""Nearest baskets against all pairs."""

import numpy as np
import pytest

from basketscope import model
from basketscope.plans import areas, curation, peers


def all_pairs(profiles, k):
    """The sorted distances of each area's k nearest others."""
    ids, matrix = list(profiles), np.array(list(profiles.values()))
    far = np.sqrt(((matrix[:, None] - matrix) ** 2).sum(axis=2))
    np.fill_diagonal(far, np.inf)
    return {i: np.sort(row)[: min(k, len(ids) - 1)] for i, row in zip(ids, far)}


def check(rows, profiles, k):
    found = {}
    for r in sorted(rows, key=lambda r: r.peer_rank):
        assert r.peer_id != r.area_id
        true = np.sqrt(((np.array(profiles[r.area_id]) - profiles[r.peer_id]) ** 2).sum())
        assert abs(true - r.distance) < 1e-12
        found.setdefault(r.area_id, []).append((r.peer_rank, r.peer_id, r.distance))
    want = all_pairs(profiles, k)
    assert found.keys() == {i for i, x in want.items() if len(x)}
    for i, peers_of in found.items():
        assert [x[0] for x in peers_of] == list(range(1, len(want[i]) + 1)) and len({x[1] for x in peers_of}) == len(peers_of)
        assert np.allclose([x[2] for x in peers_of], want[i], atol=1e-12)


@pytest.mark.parametrize("tables, block", [("sf0.01", 2000), ("odd", 30)])
def test_peers_are_the_nearest(spark, data_root, monkeypatch, tables, block):
    monkeypatch.setattr(peers, "BLOCK", block)
    mix = areas.category_mix_per_area(curation.read_long(spark, f"{data_root}/{tables}", level=model.SMALL)).cache()
    profiles = {r.area_id: r.profile for r in peers.basket_profiles(mix).collect()}
    assert all(abs(sum(p) - 1) < 1e-9 for p in profiles.values()) and len(profiles) > 20
    check(peers.nearest_profiles(peers.basket_profiles(mix)).collect(), profiles, 5)


def test_equal_few_and_no_baskets(spark):
    schema = "area_id string, profile array<double>"
    same = {f"A{i}": [1.0, 0.0] for i in range(12)} | {"B": [0.0, 1.0]}
    check(peers.nearest_profiles(spark.createDataFrame(list(same.items()), schema), 3).collect(), same, 3)
    for few in ({"A": [1.0]}, {"A": [1.0], "B": [0.5], "C": [0.5]}):
        check(peers.nearest_profiles(spark.createDataFrame(list(few.items()), schema)).collect(), few, 5)
    assert peers.nearest_profiles(spark.createDataFrame([], schema)).count() == 0


def test_equal_baskets_are_compared_in_one_block_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 50)
    monkeypatch.setattr(peers, "new_work_dir", lambda *_: str(tmp_path / "work"))
    shares = np.random.default_rng(4).dirichlet(np.ones(12), 8).tolist()
    profiles = {f"A{i}": shares[max(0, i % 30 - 22)] for i in range(1200)}  # one basket is far more common than the others
    check(peers.nearest_profiles(spark.createDataFrame(list(profiles.items()), "area_id string, profile array<double>")).collect(), profiles, 5)
    assert spark.read.parquet(str(tmp_path / "work" / "visits")).count() == 0


def test_areas_far_from_all_others_have_peers(spark):
    shares = np.random.default_rng(5).dirichlet(np.ones(12), 600)
    shares[:6] = np.eye(12)[:6]
    profiles = {f"A{i}": share for i, share in enumerate(shares.tolist())}
    check(peers.nearest_profiles(spark.createDataFrame(list(profiles.items()), "area_id string, profile array<double>"), 40).collect(), profiles, 40)
