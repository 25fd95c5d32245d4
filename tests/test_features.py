import pytest

from reelhouse.plans import features as FE
from tests.conftest import assert_same_rows

CASES = [
    (FE.rental_features, FE.RENTAL_FEATURES_SQL),
    (FE.film_features, FE.FILM_FEATURES_SQL),
    (FE.actor_fame_influence, FE.ACTOR_FAME_INFLUENCE_SQL),
    (FE.coactor_influence_with_crowds, FE.COACTOR_INFLUENCE_WITH_CROWDS_SQL),
    (FE.actor_features, FE.ACTOR_FEATURES_SQL),
    (FE.coactor_pairs, FE.COACTOR_PAIRS_SQL),
    (FE.rental_counts, FE.RENTAL_COUNTS_SQL),
    (FE.film_special_features, FE.FILM_SPECIAL_FEATURES_SQL),
    (FE.ml_fact, FE.ML_FACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_scale(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_approx_influence_is_close_to_exact(spark, sf001):
    exact = {r.actor_id: r for r in FE.actor_fame_influence(spark, sf001).collect()}
    approx = FE.approx_actor_influence(spark, sf001).collect()
    assert len(approx) == len(exact)
    errors = []
    for r in approx:
        e = exact[r.actor_id]
        assert r.actor_fame == e.actor_fame
        assert r.approx_influence >= 1
        errors.append(abs(r.approx_influence - e.actor_influence) / e.actor_influence)
    assert max(errors) <= 0.15
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_cast_example(spark):
    # Casts {2, 10} and {2, 7}.
    import datetime as dt
    from reelhouse.schema import SOURCE_SCHEMAS as S
    t = dt.datetime(2025, 1, 1)
    fa = spark.createDataFrame([(2, 1, "A", "B", t), (10, 1, "C", "D", t), (2, 2, "A", "B", t),
                                (7, 2, "E", "F", t), (7, 2, "E", "F", t)], S["film_actor"])
    rows = {r.film_id: r for r in FE.build_actor_features(fa).collect()}
    assert rows[1].actor_list == "2,10"
    assert rows[1].total_actor_fame == 3
    assert rows[1].total_actor_influence == 5
    stats = {r.actor_id: r for r in FE.build_actor_fame_influence(fa).collect()}
    assert (stats[2].actor_fame, stats[2].actor_influence) == (2, 3)


def _brute_influence(pairs):
    films, actors = {}, {}
    for a, f in pairs:
        films.setdefault(f, set()).add(a)
        actors.setdefault(a, set()).add(f)
    return {a: (len(fs), len(set().union(*(films[f] for f in fs)))) for a, fs in actors.items()}


@pytest.mark.parametrize("limit", [1, 2, 3, 1000])
def test_influence_is_exact_with_large_casts_unexpanded(spark, limit):
    import datetime as dt
    from reelhouse.schema import SOURCE_SCHEMAS as S
    t = dt.datetime(2025, 1, 1)
    # Casts of several sizes with overlaps, so light and heavy films mix per actor.
    pairs = [(1, 10), (2, 10), (3, 10), (4, 10), (1, 11), (5, 11), (5, 12), (6, 12), (7, 12),
             (2, 13), (6, 13), (8, 14), (1, 14), (2, 14), (9, 15), (3, 16), (4, 16), (9, 16),
             (1, 17), (2, 17), (3, 17), (4, 17), (5, 17), (1, 10)]
    fa = spark.createDataFrame([(a, f, "N", "M", t) for a, f in pairs], S["film_actor"])
    got = {r.actor_id: (r.actor_fame, r.actor_influence)
           for r in FE.build_actor_fame_influence(fa, max_pair_cast=limit).collect()}
    assert got == _brute_influence(pairs)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_influence_with_small_pair_limit_matches_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    fa = spark.read.parquet(f"{folder}/film_actor.parquet")
    assert_same_rows(FE.build_actor_fame_influence(fa, max_pair_cast=3), folder,
                     FE.ACTOR_FAME_INFLUENCE_SQL)


def test_influence_of_performers_booked_one_by_one(spark):
    import random
    # Made-up bookings: 5000 performers, nearly all in a set of large films of their own.
    rng = random.Random(3)
    pairs = [(rng.randrange(1, 10**6) if a % 50 == 0 else a, film)
             for a in range(1, 5001) for film in rng.sample(range(1, 41), rng.randrange(1, 7))]
    cast = spark.createDataFrame(pairs, "actor_id long, film_id long")
    got = {r.actor_id: (r.actor_fame, r.actor_influence) for r in FE.build_actor_fame_influence(cast).collect()}
    assert got == _brute_influence(pairs)
