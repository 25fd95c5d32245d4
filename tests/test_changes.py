import datetime as dt

import pandas as pd
import pytest

from reelhouse.plans import changes as C
from reelhouse.plans import mirror
from tests.conftest import assert_same_rows

CASES = [
    (C.changed_film_rows, C.CHANGED_FILM_ROWS_SQL),
    (C.apply_defaults, C.APPLY_DEFAULTS_SQL),
    (C.assign_surrogate_keys, C.ASSIGN_SURROGATE_KEYS_SQL),
    (C.film_delete_blockers, C.FILM_DELETE_BLOCKERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_scale(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def _events(folder):
    ev = pd.read_parquet(f"{folder}/film_changes.parquet")
    return ev.drop_duplicates(subset=["seq"]).sort_values("seq")


def brute_force_mirror(folder):
    """Apply the feed one event at a time in seq order."""
    film = pd.read_parquet(f"{folder}/film.parquet")
    mirror = {r.film_id: (r.title, r.description) for r in film.itertuples()}
    for e in _events(folder).itertuples():
        old, new = e.old, e.new
        if e.op == "I" and new is not None:
            mirror[new["film_id"]] = (new["title"], new["description"])
        elif e.op == "U" and old is not None and new is not None:
            if old["film_id"] in mirror:
                del mirror[old["film_id"]]
                mirror[new["film_id"]] = (new["title"], new["description"])
        elif e.op == "D" and old is not None:
            mirror.pop(old["film_id"], None)
    return sorted((k, t, d) for k, (t, d) in mirror.items())


def brute_force_cascade(folder):
    inv = pd.read_parquet(f"{folder}/inventory.parquet")
    moves = [(e.old["film_id"], e.new["film_id"]) for e in _events(folder).itertuples()
             if e.op == "U" and e.old is not None and e.new is not None
             and e.old["film_id"] != e.new["film_id"]]
    out = []
    for r in inv.itertuples():
        cur = r.film_id
        for a, b in moves:
            if cur == a:
                cur = b
        out.append((r.inventory_id, r.film_id, cur))
    return sorted(out)


def _norm(rows):
    return sorted((r[0], r[1], None if r[2] is None or (isinstance(r[2], float) and pd.isna(r[2]))
                   else r[2]) for r in rows)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_sync_equals_one_by_one_application(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = _norm(tuple(r) for r in mirror.sync_film_text(spark, folder).collect())
    assert got == _norm(brute_force_mirror(folder))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_cascade_equals_one_by_one_application(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = sorted(tuple(r) for r in C.cascade_film_key_moves(spark, folder).collect())
    assert got == brute_force_cascade(folder)


def test_move_needs_an_existing_source(spark):
    from reelhouse.schema import SOURCE_SCHEMAS as S
    t = dt.datetime(2025, 1, 1)
    film = spark.createDataFrame([(1, "A", None), (2, "B", "b")], "film_id long, title string, description string")
    img = lambda i, ti, d: {"film_id": i, "title": ti, "description": d}
    rows = [
        (1, "U", t, img(1, "A", None), img(3, "A", "now text")),   # 1 -> 3 takes effect
        (2, "U", t, img(1, "A", None), img(4, "A", None)),         # 1 is gone: no effect
        (3, "D", t, img(2, "B", "b"), None),                       # delete 2
        (4, "U", t, img(2, "B", "b"), img(5, "B", "b")),           # 2 is gone: no effect
        (5, "U", t, img(3, "A", "now text"), img(3, "A2", None)),  # in place, to NULL
        (5, "U", t, img(3, "A", "now text"), img(3, "A2", None)),  # repeated delivery
    ]
    feed = spark.createDataFrame(rows, S["film_changes"])
    got = sorted(tuple(r) for r in C.build_sync_film_text(film, feed).collect())
    assert got == [(3, "A2", None)]


def _replay_linked(spark, film, feed, late):
    """Rows of the ids linked to ``late`` events, replayed from their starting rows."""
    ids = C.linked_ids(feed, C.touched_ids(late))
    start = film.select(*C.IMAGE_COLS).join(ids, "film_id", "left_semi")
    after = C.apply_changes(start, C.events_touching(feed, ids))
    return ids, after


def test_linked_ids_follow_move_chains(spark):
    from reelhouse.schema import SOURCE_SCHEMAS as S
    t = dt.datetime(2025, 1, 1)
    film = spark.createDataFrame([(1, "A", "a"), (7, "G", "g"), (9, "I", None)],
                                 "film_id long, title string, description string")
    img = lambda i, ti, d: {"film_id": i, "title": ti, "description": d}
    # Made-up feed for the test: 1 moves to 2 and 2 to 3; 7 and 9 are never linked to them.
    rows = [
        (1, "U", t, img(1, "A", "a"), img(2, "A", "a")),
        (2, "U", t, img(2, "A", "a"), img(3, "A3", "a")),
        (3, "U", t, img(7, "G", "g"), img(7, "G2", "g")),
        (4, "D", t, img(9, "I", None), None),
        (5, "U", t, img(3, "A3", "a"), img(3, "A4", None)),
    ]
    feed = spark.createDataFrame(rows, S["film_changes"])
    late = feed.where("seq = 1")
    ids, after = _replay_linked(spark, film, feed, late)
    assert sorted(r.film_id for r in ids.collect()) == [1, 2, 3]
    assert sorted(tuple(r) for r in after.collect()) == [(3, "A4", None)]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_linked_replay_equals_whole_feed(spark, request, folder_fixture):
    from pyspark.sql import functions as F
    folder = request.getfixturevalue(folder_fixture)
    film = spark.read.parquet(f"{folder}/film.parquet")
    feed = spark.read.parquet(f"{folder}/film_changes.parquet")
    whole = C.build_sync_film_text(film, feed)
    late = feed.where(F.pmod(F.col("seq"), F.lit(7)) == 3)
    ids, after = _replay_linked(spark, film, feed, late)
    want = sorted(tuple(r) for r in whole.join(ids, "film_id", "left_semi").collect())
    got = sorted(tuple(r) for r in after.join(ids, "film_id", "left_semi").collect())
    assert got == want
    assert len(got) > 0


def test_defaults_leave_given_values(spark):
    inserts = spark.createDataFrame([(1, "Made up", "R")], "film_id long, title string, rating string")
    row = C.build_apply_defaults(inserts, dt.datetime(2025, 1, 1)).first()
    assert (row.rating, row.rental_duration) == ("R", 3)


def test_key_moves_reach_cast_and_categories(spark, tmp_path):
    from reelhouse.schema import SOURCE_SCHEMAS as S
    t = dt.datetime(2025, 1, 1)
    img = lambda i: (i, "Made up", None)
    feed = spark.createDataFrame([(1, "U", t, img(1), img(2)), (2, "U", t, img(2), img(3)),
                                  (2, "U", t, img(2), img(3))], S["film_changes"])
    cast = spark.createDataFrame([(7, 1), (7, 3), (8, 1), (9, 5)], "actor_id long, film_id long")
    kinds = spark.createDataFrame([(4, 2)], "category_id long, film_id long")
    got = C.build_cascade_cast_category_moves(cast, kinds, feed, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("film_actor", 7, 1, 3, True), ("film_actor", 7, 3, 3, True), ("film_actor", 8, 1, 3, False),
        ("film_actor", 9, 5, 5, False), ("film_category", 4, 2, 3, False)]
    stored = spark.read.parquet(f"{tmp_path}/film_actor")
    assert sorted(tuple(r) for r in stored.collect()) == [(7, 3), (7, 3), (8, 3), (9, 5)]


def test_each_event_is_merged_once(spark, tmp_path):
    from reelhouse.schema import SOURCE_SCHEMAS as S
    t = dt.datetime(2025, 1, 1)
    img = lambda i: (i, "Made up", None)
    events = [(2, "U", t, img(5), img(6)), (3, "I", t, None, img(5))]
    store = mirror.FilmTextMirror(spark, str(tmp_path), films_per_folder=4)
    store.initialise(spark.createDataFrame([img(1)], "film_id long, title string, description string"))
    ids = lambda: sorted(r.film_id for r in store.current().collect())
    for _ in range(2):
        store.merge_new(spark.createDataFrame(events, S["film_changes"]))
        assert ids() == [1, 5]
    # A merge that stopped after logging its events is finished first.
    store.record(spark.createDataFrame([(4, "I", t, None, img(9))], S["film_changes"]), 2)
    store.merge_new(spark.createDataFrame([(1, "I", t, None, img(5)), *events], S["film_changes"]))
    assert ids() == [1, 5, 6, 9]


def test_merges_in_order_read_no_old_event(spark, tmp_path):
    from reelhouse.schema import SOURCE_SCHEMAS as S
    t = dt.datetime(2025, 1, 1)
    img = lambda i: (i, "Made up", None)
    feed = lambda *seqs: spark.createDataFrame([(s, "I", t, None, img(abs(s))) for s in seqs], S["film_changes"])
    store = mirror.FilmTextMirror(spark, str(tmp_path), films_per_folder=4)
    store.initialise(spark.createDataFrame([img(1)], "film_id long, title string, description string"))
    store.merge(feed(-3, 63, 64, 70, 200), 0)
    # The old events are made unreadable for the test.
    for part in (tmp_path / "events" / "batch=0").glob("part-*"):
        part.write_bytes(b"corrupted")
    store.merge(feed(201, 205), 1)
    store.merge(feed(), 2)
    store.merge(feed(-3, 64, 200, 201, 206), 3)     # some are delivered again
    assert sorted(r.film_id for r in store.current().collect()) == [1, 3, 63, 64, 70, 200, 201, 205, 206]
    assert [r.seq for r in spark.read.parquet(f"{tmp_path}/events/batch=3").collect()] == [206]
    with pytest.raises(Exception, match="(?i)parquet"):
        store.merge(feed(65), 4)                    # a late event needs the log


def _versions(films, events):
    """Versions by applying one event after another."""
    rows, open_, out = {}, {}, []

    def put(i, text, seq):
        if rows.get(i) != text:
            drop(i, seq)
            rows[i], open_[i] = text, seq

    def drop(i, seq):
        if i in rows:
            out.append((i, *rows.pop(i), open_.pop(i), seq))

    for f in films:
        put(f[0], f[1:], None)
    for seq, op, _, old, new in sorted({e[0]: e for e in events}.values()):
        if op == "I" and new:
            put(new[0], new[1:], seq)
        elif op == "D" and old:
            drop(old[0], seq)
        elif op == "U" and old and new and old[0] in rows:
            if old[0] != new[0]:
                drop(old[0], seq)
            put(new[0], new[1:], seq)
    return out + [(i, *rows[i], open_[i], None) for i in rows]


def test_history_equals_one_event_at_a_time(spark):
    import random

    from reelhouse.schema import SOURCE_SCHEMAS as S
    pick = random.Random(3)
    # Made-up films and events for the test.
    img = lambda: (pick.randrange(8), pick.choice("AB"), pick.choice(["a", None]))
    films = [(i, "A", None) for i in range(4)]
    events = [(seq, pick.choice("IUUUD"), dt.datetime(2025, 1, 1), img(), img()) for seq in range(1, 200)]
    feed = spark.createDataFrame(events + events[:20], S["film_changes"])
    start = spark.createDataFrame(films, "film_id long, title string, description string")
    got = C.build_film_text_history(start, feed).collect()
    key = lambda r: tuple((x is not None, x) if x is not None else (False, 0) for x in r)
    assert (sorted(((r.film_id, r.title, r.description, r.from_seq, r.to_seq) for r in got), key=key)
            == sorted(_versions(films, events), key=key))
    for film in range(8):
        own = sorted((r for r in got if r.film_id == film), key=lambda r: r.version)
        assert [r.version for r in own] == list(range(1, len(own) + 1))
        assert [r.from_seq or 0 for r in own] == sorted(r.from_seq or 0 for r in own)
