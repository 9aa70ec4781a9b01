"""Kinds of music: planted tastes are found, and habits last on the delivered log."""

from __future__ import annotations

from chorus.operators import genres


def _counts(spark, rows):
    return spark.createDataFrame(rows, "user_id long, song_id long, plays float")


def test_planted_tastes_are_found(spark):
    # Made up for this test: listener u plays only songs of kind u % 6, ids beyond 32 bits.
    far = 1 << 40
    rows = [(far + u, far + s, 1.0 + (u * s) % 3) for u in range(90) for s in range(60) if s % 6 == u % 6 and (u + s // 6) % 4]
    found = genres.song_groups(_counts(spark, rows), groups=6).collect()
    assert len(found) == 60 and sum(r.plays for r in found) == sum(r[2] for r in rows)
    assert {r.group_id for r in found} == set(range(1, max(r.group_id for r in found) + 1))
    kinds = {}
    for r in found:
        kinds.setdefault(r.group_id, set()).add(r.song_id % 6)
    assert all(len(k) == 1 for k in kinds.values())


def test_one_hot_song_and_no_plays(spark):
    hot = genres.song_groups(_counts(spark, [(1, 7, 90.0), (1, 8, 1.0), (2, 9, 1.0)])).collect()
    assert sorted(r.song_id for r in hot) == [7, 8, 9]
    assert genres.song_groups(_counts(spark, [])).collect() == []
