"""Recommendations and similar movies for invented users whose taste is known."""

import collections
import itertools

import numpy as np

from quarry.plans import recommendations

RATINGS = "user_id long, movie_id long, rating int, rated_at long"
TITLES = "movie_id long, title string"


def test_groups_of_opposite_taste(spark, monkeypatch):
    """Odd users like odd movies and even users even ones; nobody is recommended what the other group likes."""
    monkeypatch.setattr(recommendations, "USERS", 64)
    monkeypatch.setattr(recommendations, "MOVIES", 32)
    rng = np.random.default_rng(0)
    rows = [(2**40 + u, 7 * m, int(rng.integers(4, 6) if (u + m) % 2 == 0 else rng.integers(1, 3)), 1)
            for u in range(200) for m in rng.permutation(100)[:30].tolist()]
    titles = spark.createDataFrame([(0, "ZERO"), (7, "ONE")], TITLES)
    found = recommendations.movie_recommendations(spark.createDataFrame(rows, RATINGS), titles).collect()
    rated, own = {(u, m) for u, m, _, _ in rows}, collections.defaultdict(list)
    for r in found:
        assert (r["user_id"], r["movie_id"]) not in rated and r["title"] == {0: "ZERO", 7: "ONE"}.get(r["movie_id"])
        own[r["user_id"]].append((r["rank"], -r["predicted_rating"], r["movie_id"]))
    assert len(own) == 200
    for ranked in own.values():
        assert [r for r, _, _ in sorted(ranked)] == list(range(1, 11)) and len({m for _, _, m in ranked}) == 10
        assert [p for _, p, _ in sorted(ranked)] == sorted(p for _, p, _ in ranked)
    assert np.mean([(r["user_id"] + r["movie_id"] // 7) % 2 == 0 for r in found]) > 0.95
