import datetime as dt

from reelhouse.plans import mirror, search
from reelhouse.plans.search_index import FilmSearchIndex, count_tokens, film_search_index
from reelhouse.schema import SOURCE_SCHEMAS
from tests.conftest import rows_of_spark


def test_index_equals_one_built_anew(spark, odd, tmp_path):
    got = rows_of_spark(film_search_index(spark, odd, str(tmp_path)))
    films = mirror.sync_film_text(spark, odd)
    assert got == rows_of_spark(count_tokens(films)) and len(got) > 1000
    assert rows_of_spark(spark.read.parquet(f"{tmp_path}/answer")) == rows_of_spark(
        search.build_search_film_text(films))


def test_updates_follow_each_merge(spark, tmp_path):
    t, film = dt.datetime(2025, 1, 1), lambda i, title, text=None: (i, title, text)
    store = mirror.FilmTextMirror(spark, str(tmp_path / "mirror"))
    store.initialise(spark.createDataFrame([film(1, "Red red", "Boat"), film(2, "RED sea")],
                                           "film_id long, title string, description string"))
    index = FilmSearchIndex(store, str(tmp_path / "index"))
    index.build()

    def merge(*events):
        store.merge_new(spark.createDataFrame(list(events), SOURCE_SCHEMAS["film_changes"]))
        index.update()
        return {(r.token, r.film_id): r.occurrences for r in index.postings().collect()}

    move = (5, "U", t, film(1, "Red red", "Boat"), film(3, "Red boat", "Boat"))
    assert merge(move) == {("red", 3): 1, ("boat", 3): 2, ("red", 2): 1, ("sea", 2): 1}
    assert merge(move) == merge()                                  # delivered again
    # A late event: film 2 was deleted before it could be seen, then film 4 arrives.
    assert merge((3, "D", t, film(2, "RED sea"), None), (6, "I", t, None, film(4, "Red"))) == {
        ("red", 3): 1, ("boat", 3): 2, ("red", 4): 1}
    found = index.search("Boat")
    assert [(r.film_id, r.rank) for r in found.collect()] == [(3, 1)]
    plan = index.postings(["boat"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(token,boat)" in plan
