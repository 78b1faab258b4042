"""Similar tracks and recommendations."""

from weft.operators import listens as ops
from weft.plans import relational

SCHEMA = "user_id bigint, track_id bigint, local_plays bigint, radio_plays bigint, skips bigint"


def _taste_groups(spark):
    """Made-up users of two tastes: odd ones play tracks 1 to 5, even ones 11 to 15, each all but one of them."""
    rows = [(u, t + 10 * (u % 2 == 0), 3, 0, 0) for u in range(1, 41) for t in range(1, 6) if t != u // 2 % 5 + 1]
    # One user has a single track, one a track that nobody shares, one only skipped a track.
    return spark.createDataFrame(rows + [(100, 3, 0, 1, 0), (101, 99, 5, 0, 0), (102, 1, 0, 0, 7)], SCHEMA)


def test_similarity_is_symmetric(spark):
    found = {(r.track_id, r.similar): (r.common, r.similarity)
             for r in ops.similar_tracks(ops.track_listeners(_taste_groups(spark)), 20).collect()}
    assert all(found[b, a] == value for (a, b), value in found.items())
    assert {a < 10 for a, b in found if b < 10} == {True}
    assert all(a != 99 for a, _ in found)


def test_hidden_tracks_are_recommended_first(spark):
    found = {}
    for r in ops.recommend_tracks(_taste_groups(spark), k=4).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append(r.track_id)
    for user in range(1, 41):
        assert found[user][0] == user // 2 % 5 + 1 + 10 * (user % 2 == 0)
    assert set(found[100]) == {1, 2, 4, 5}
    assert len(found[101]) == 4 and 99 not in found[101]
    assert len(found[102]) == 4 and 1 not in found[102]


def test_candidates_are_not_shuffled(spark):
    """A user's lines are brought together by one shuffle; candidates are added up and ranked where they are."""
    found = ops.recommend_tracks(_taste_groups(spark), k=4)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    above = plan.split("BroadcastHashJoin")[0]
    assert "Window" in above and "HashAggregate" in above and "Exchange" not in above and "ShuffleQueryStage" not in above


def test_large_catalogues_give_the_same(spark, monkeypatch):
    def found():
        return sorted((r.user_id, r.rank, r.track_id, round(r.score, 9)) for r in ops.recommend_tracks(_taste_groups(spark)).collect())
    expected = found()
    monkeypatch.setattr(ops, "MAX_BROADCAST", 0)
    assert found() == expected


def test_recommendations_are_new_and_full(spark, odd):
    known = {(r.user_id, r.track_id) for r in relational.valid_listens(spark, odd).collect()}
    found = [(r.user_id, r.rank, r.track_id) for r in relational.recommend_tracks_job(spark, odd).collect()]
    assert not known & {(user, track) for user, _, track in found}
    assert {(user, rank) for user, rank, _ in found} == {(user, rank) for user, _ in known for rank in range(1, 11)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ops.recommend_tracks(empty).count() == ops.similar_tracks(ops.track_listeners(empty)).count() == 0
