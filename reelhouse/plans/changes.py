"""Catalogue change feed: mirror maintenance, key moves, defaults and new ids.

The feed holds insert (I), update (U) and delete (D) events with old and new images of
(film_id, title, description). Events are identified by ``seq``; repeated deliveries of
one seq are copies and count once, and events apply in seq order whatever their
arrival order or ``changed_at``.

The film_text mirror is computed per film id from *touches*: every event touches the id
of its new image and, for a delete or a key move, the id of its old image. Only one
thing couples different ids: a move ``a -> b`` takes effect only if ``a`` exists at that
moment. Move effects are settled in a few set-based rounds (a move depends only on
earlier events), and then each id's final row is a per-key aggregate.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import differs
from reelhouse.operators.ranking import rank_within, running_max_before
from reelhouse.schema import FILM_DEFAULTS
from reelhouse.session import ensure_checkpoint_dir, fresh_location
from reelhouse.sources import RentalSource
from reelhouse.sources.files import store_by_range

SNAPSHOT_SEQ = -(2 ** 63)
IMAGE_COLS = ["film_id", "title", "description"]


def distinct_events(film_changes: DataFrame) -> DataFrame:
    """One row per seq (repeated deliveries of a seq are identical copies)."""
    return film_changes.dropDuplicates(["seq"])


def _image(col: str) -> Column:
    return F.struct(*[F.col(f"{col}.{c}").alias(c) for c in IMAGE_COLS])


# ---------------------------------------------------------------- mirror

def _touches(mirror: DataFrame, events: DataFrame) -> DataFrame:
    """(key, seq, kind, image, src) rows. kind: SET, DEL, OUT (move source), CSET (move
    target, conditional on src existing), SELF (update in place, conditional on key)."""
    snap = mirror.select(F.col("film_id").alias("key"), F.lit(SNAPSHOT_SEQ).alias("seq"),
                         F.lit("SET").alias("kind"),
                         F.struct(*[F.col(c) for c in IMAGE_COLS]).alias("image"),
                         F.lit(None).cast("long").alias("src"))
    ev = distinct_events(events)
    has_old, has_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    ins = ev.where((F.col("op") == "I") & has_new).select(
        F.col("new.film_id").alias("key"), "seq", F.lit("SET").alias("kind"),
        _image("new").alias("image"), F.lit(None).cast("long").alias("src"))
    dele = ev.where((F.col("op") == "D") & has_old).select(
        F.col("old.film_id").alias("key"), "seq", F.lit("DEL").alias("kind"),
        F.lit(None).cast(snap.schema["image"].dataType).alias("image"),
        F.lit(None).cast("long").alias("src"))
    upd = ev.where((F.col("op") == "U") & has_old & has_new)
    same = F.col("old.film_id").eqNullSafe(F.col("new.film_id"))
    in_place = upd.where(same).select(
        F.col("new.film_id").alias("key"), "seq", F.lit("SELF").alias("kind"),
        _image("new").alias("image"), F.lit(None).cast("long").alias("src"))
    moves = upd.where(~same)
    out = moves.select(F.col("old.film_id").alias("key"), "seq", F.lit("OUT").alias("kind"),
                       F.lit(None).cast(snap.schema["image"].dataType).alias("image"),
                       F.lit(None).cast("long").alias("src"))
    into = moves.select(F.col("new.film_id").alias("key"), "seq", F.lit("CSET").alias("kind"),
                        _image("new").alias("image"), F.col("old.film_id").alias("src"))
    return reduce(DataFrame.unionByName, [snap, ins, dele, in_place, out, into])


def _status(effect: Column) -> Column:
    """Existence after a touch: 'T' exists, 'F' absent, 'U' not settled yet, NULL no change."""
    return (F.when(F.col("kind") == "SET", "T")
            .when(F.col("kind").isin("DEL", "OUT"), "F")
            .when((F.col("kind") == "CSET") & effect.isNull(), "U")
            .when((F.col("kind") == "CSET") & effect, "T"))


def settle_moves(touches: DataFrame) -> DataFrame:
    """(seq, effective) of every key move: a move takes effect iff its source exists.

    Existence of the source just before the move is the latest earlier touch of the
    source that decides existence. Rounds repeat while some move depends on a move not
    yet settled; each round settles at least the earliest pending move, and in practice
    all moves whose chain of earlier moves is settled. Only ids that are the source of
    some move take part.
    """
    spark = touches.sparkSession
    settled = spark.createDataFrame([], "seq long, effective boolean")
    if touches.where(F.col("kind") == "OUT").isEmpty():
        return settled
    ensure_checkpoint_dir(spark)
    sources = touches.where(F.col("kind") == "OUT").select("key").distinct()
    relevant = touches.join(sources, "key", "left_semi").checkpoint()
    pending = relevant.where(F.col("kind") == "OUT").count()
    while pending:
        marked = (relevant.join(settled.withColumnRenamed("effective", "_eff"), "seq", "left")
                  .withColumn("_st", _status(F.col("_eff"))))
        decided = F.when(F.col("_st").isNotNull(), F.struct("seq", F.col("_st").alias("st")))
        prior = running_max_before(marked, ["key"], ["seq"], decided, "_prior")
        reads = prior.where(F.col("kind") == "OUT").join(settled, "seq", "left_anti")
        now = reads.where(F.coalesce(F.col("_prior.st"), F.lit("F")) != "U").select(
            "seq", F.coalesce(F.col("_prior.st") == "T", F.lit(False)).alias("effective"))
        settled = settled.unionByName(now).checkpoint()
        left = relevant.where(F.col("kind") == "OUT").join(settled, "seq", "left_anti").count()
        if left >= pending:
            raise RuntimeError("key moves could not be settled")
        pending = left
    return settled


def apply_changes(mirror: DataFrame, events: DataFrame) -> DataFrame:
    """The mirror (film_id, title, description) after applying ``events`` in seq order.

    I sets the new image; U with both images replaces the old id's row by the new image
    under the new id if the old id exists, else does nothing; D removes the old id.
    Events with another op or without the image they need change nothing. NULL
    descriptions are compared and carried like any value.
    """
    touches = _touches(mirror.select(*IMAGE_COLS), events)
    effects = settle_moves(touches)
    marked = (touches.join(effects.withColumnRenamed("effective", "_eff"), "seq", "left")
              .withColumn("_st", _status(F.col("_eff")))
              .withColumn("_sets", F.col("kind").isin("SET", "SELF")
                          | ((F.col("kind") == "CSET") & F.coalesce(F.col("_eff"), F.lit(False)))))
    final = marked.groupBy("key").agg(
        F.max(F.when(F.col("_st").isNotNull(), F.struct("seq", "_st"))).alias("last"),
        F.max_by(F.when(F.col("_sets"), F.col("image")), F.when(F.col("_sets"), F.col("seq")))
        .alias("image"))
    return (final.where(F.col("last._st") == "T")
            .select(F.col("key").alias("film_id"), F.col("image.title").alias("title"),
                    F.col("image.description").alias("description")))


def build_sync_film_text(film: DataFrame, film_changes: DataFrame) -> DataFrame:
    """Mirror of the catalogue after the change feed, starting from the current films."""
    return apply_changes(film.select(*IMAGE_COLS), film_changes)


def build_film_text_history(film: DataFrame, film_changes: DataFrame) -> DataFrame:
    """Every version of each film's text that the feed passes through, numbered from 1.

    ``from_seq`` is the event that began a version (NULL: a starting film), ``to_seq`` the one
    that changed or removed it (NULL: it still stands). Events without effect begin none.
    """
    touches = _touches(film.select(*IMAGE_COLS).dropDuplicates(["film_id"]), film_changes)
    effects = settle_moves(touches).withColumnRenamed("effective", "_eff")
    marked = touches.join(effects, "seq", "left").withColumn("_st", _status(F.col("_eff")))
    decided = F.when(F.col("_st").isNotNull(), F.struct("seq", F.col("_st").alias("st")))
    marked = running_max_before(marked, ["key"], ["seq"], decided, "_prior")
    updated = (F.col("kind") == "SELF") & F.coalesce(F.col("_prior.st") == "T", F.lit(False))
    states = marked.where(F.col("_st").isNotNull() | updated).select(
        "key", "seq", "image", (updated | F.coalesce(F.col("_st") == "T", F.lit(False))).alias("present"))

    # Keep the events that change a film's text, begin it or end it.
    states = running_max_before(states, ["key"], ["seq"], F.struct("seq", "present", "image"), "_last")
    was = F.coalesce(F.col("_last.present"), F.lit(False))
    new_text = (differs(F.col("image.title"), F.col("_last.image.title"))
                | differs(F.col("image.description"), F.col("_last.image.description")))
    turns = (states.where((F.col("present") != was) | (F.col("present") & new_text))
             .select("key", "seq", "image", "present", F.bitwise_not("seq").alias("back")))
    # In descending order of seq, the largest complement so far is that of the next event.
    turns = running_max_before(turns, ["key"], ["back"], F.col("back"), "_next")
    return rank_within(turns.where("present"), ["key"], ["seq"], out="version").select(
        F.col("key").alias("film_id"), "version", "image.title", "image.description",
        F.nullif(F.col("seq"), F.lit(SNAPSHOT_SEQ)).alias("from_seq"),
        F.bitwise_not("_next").alias("to_seq"))


def touched_ids(film_changes: DataFrame) -> DataFrame:
    """Film ids an event may change: the new image's id and, for updates and deletes,
    the old image's id."""
    ev = distinct_events(film_changes)
    new_ids = ev.where(F.col("op").isin("I", "U") & F.col("new").isNotNull()
                       & ((F.col("op") == "I") | F.col("old").isNotNull())).select(
        F.col("new.film_id").alias("film_id"))
    old_ids = ev.where((F.col("op").isin("U", "D")) & F.col("old").isNotNull()
                       & ((F.col("op") == "D") | F.col("new").isNotNull())).select(
        F.col("old.film_id").alias("film_id"))
    return new_ids.unionByName(old_ids).distinct()


def _move_edges(film_changes: DataFrame) -> DataFrame:
    """(a, b): both directions of every key move (an update whose id changes)."""
    ev = distinct_events(film_changes)
    moves = ev.where((F.col("op") == "U") & F.col("old.film_id").isNotNull()
                     & F.col("new.film_id").isNotNull()
                     & (F.col("old.film_id") != F.col("new.film_id")))
    forward = moves.select(F.col("old.film_id").alias("a"), F.col("new.film_id").alias("b"))
    return forward.unionByName(forward.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def linked_ids(film_changes: DataFrame, seeds: DataFrame) -> DataFrame:
    """``seeds`` (film_id) and every id joined to them by a chain of key moves in the feed.

    An id's final row depends only on its own events and, through a move into it, on
    the history of the move's source; so replaying the feed for this closed set of ids
    from their starting rows gives their exact final rows, and no id outside the set
    can change. The set grows one move step per round (a breadth-first search, each
    round checkpointed below the shared folder) until it stops growing.
    """
    spark = seeds.sparkSession
    ensure_checkpoint_dir(spark)
    edges = _move_edges(film_changes).checkpoint()
    ids = seeds.select("film_id").distinct().checkpoint()
    size = ids.count()
    while True:
        reached = edges.join(ids.withColumnRenamed("film_id", "a"), "a", "left_semi")
        grown = ids.unionByName(reached.select(F.col("b").alias("film_id"))).distinct().checkpoint()
        new_size = grown.count()
        if new_size == size:
            return grown
        ids, size = grown, new_size


def events_touching(film_changes: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct events whose old or new image names one of ``ids``."""
    ev = distinct_events(film_changes)
    keyed = ev.select("seq", F.explode(F.array_compact(F.array(F.col("old.film_id"),
                                                               F.col("new.film_id"))))
                      .alias("film_id"))
    seqs = keyed.join(ids, "film_id", "left_semi").select("seq").distinct()
    return ev.join(seqs, "seq", "left_semi")


FILMS_PER_FOLDER = 100_000   # a mirror row holds a whole description


def store_mirror(films: DataFrame, path: str, films_per_folder: int = FILMS_PER_FOLDER) -> None:
    """Store a mirror table (by range of film_id, with a ``deleted`` flag) from film rows."""
    store_by_range(films.select(*IMAGE_COLS, F.lit(False).alias("deleted")), path, "film_id",
                   films_per_folder)


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of a stored mirror."""
    return spark.read.parquet(path).where(~F.col("deleted")).select(*IMAGE_COLS)


# ---------------------------------------------------------------- other feed jobs

def build_changed_film_rows(film_changes: DataFrame) -> DataFrame:
    """Updates that change film_id, title or description (NULL-safe), naming the columns."""
    upd = distinct_events(film_changes).where(
        (F.col("op") == "U") & F.col("old").isNotNull() & F.col("new").isNotNull())
    flags = [F.when(differs(F.col(f"old.{c}"), F.col(f"new.{c}")), F.lit(c)) for c in IMAGE_COLS]
    return (upd.select("seq", F.col("old.film_id").alias("old_film_id"),
                       F.col("new.film_id").alias("new_film_id"),
                       F.concat_ws(",", *flags).alias("changed"))
            .where(F.col("changed") != ""))


def build_apply_defaults(inserts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Given film inserts, add the declared defaults of omitted columns and last_update.

    A column that the inserts have keeps its values."""
    given = ["film_id", "title", "description", "release_year", "language_id",
             "original_language_id", "length", "special_features"]
    filled = [F.col(c) if c in inserts.columns else F.lit(None) for c in given]
    defaults = [(F.col(col) if col in inserts.columns else F.lit(value)).cast(dtype).alias(col)
                for col, (value, dtype) in FILM_DEFAULTS.items()]
    return inserts.select(*[c.alias(n) for c, n in zip(filled, given)], *defaults,
                          F.lit(as_of).cast("timestamp_ntz").alias("last_update"))


def build_assign_surrogate_keys(film: DataFrame, film_changes: DataFrame) -> DataFrame:
    """Number the inserted films after the current largest film id, in seq order."""
    new_rows = (distinct_events(film_changes)
                .where((F.col("op") == "I") & F.col("new").isNotNull())
                .select("seq", F.col("new.film_id").alias("proposed_id"),
                        F.col("new.title").alias("title")))
    top = film.agg(F.max("film_id")).first()[0] or 0
    return (rank_within(new_rows, [], ["seq"], out="i")
            .select("seq", "proposed_id", "title", (F.lit(top) + F.col("i")).alias("assigned_id")))


def key_moves(film_changes: DataFrame) -> DataFrame:
    """(seq, old_id, new_id) of updates that change the film id."""
    return (distinct_events(film_changes)
            .where((F.col("op") == "U") & F.col("old").isNotNull() & F.col("new").isNotNull()
                   & differs(F.col("old.film_id"), F.col("new.film_id")))
            .select("seq", F.col("old.film_id").alias("old_id"), F.col("new.film_id").alias("new_id")))


def follow_moves(ids: DataFrame, moves: DataFrame) -> DataFrame:
    """(start_id, film_id): each id carried through the moves in seq order.

    A position (current id, time) follows the earliest later move out of its id, so a
    to b then b to c gives c, while a move b to c made *before* a to b does not apply.
    Rounds repeat until no position moves; each round is one join, and only ids that
    still move stay in play.
    """
    spark = ids.sparkSession
    ensure_checkpoint_dir(spark)
    pos = ids.select(F.col("start_id"), F.col("start_id").alias("cur"),
                     F.lit(SNAPSHOT_SEQ).alias("at"))
    done = None
    while True:
        step = (pos.join(moves, (pos["cur"] == moves["old_id"]) & (moves["seq"] > pos["at"]), "left")
                .groupBy("start_id", "cur", "at")
                .agg(F.min_by(F.struct("seq", "new_id"), "seq").alias("nxt")))
        stay = step.where(F.col("nxt").isNull()).select("start_id", F.col("cur").alias("film_id"))
        moving = step.where(F.col("nxt").isNotNull()).select(
            "start_id", F.col("nxt.new_id").alias("cur"), F.col("nxt.seq").alias("at")).checkpoint()
        done = stay if done is None else done.unionByName(stay)
        if moving.isEmpty():
            break
        pos = moving
    return done


def carry_key_moves(child: DataFrame, film_changes: DataFrame) -> DataFrame:
    """Rows of any table that names films, with ``old_film_id`` as stored and ``film_id``
    after all key moves."""
    moves = key_moves(film_changes)
    starts = (child.select(F.col("film_id").alias("start_id")).distinct()
              .join(moves.select(F.col("old_id").alias("start_id")), "start_id", "left_semi"))
    moved = follow_moves(starts, moves).select(F.col("start_id").alias("old_film_id"),
                                               F.col("film_id").alias("_moved"))
    return (child.withColumnRenamed("film_id", "old_film_id").join(moved, "old_film_id", "left")
            .withColumn("film_id", F.coalesce("_moved", "old_film_id")).drop("_moved"))


def build_cascade_film_key_moves(inventory: DataFrame, film_changes: DataFrame) -> DataFrame:
    """Each copy with its stored film id and the id after all key moves."""
    return (carry_key_moves(inventory.select("inventory_id", "film_id"), film_changes)
            .select("inventory_id", "old_film_id", "film_id"))


def build_cascade_cast_category_moves(film_actor: DataFrame, film_category: DataFrame,
                                      film_changes: DataFrame, target: str) -> DataFrame:
    """Store the cast and category tables under ``target`` with the film ids after all key
    moves, and return each row's old and new id.

    ``collides`` marks rows that now share their key with another row of their table.
    """
    ensure_checkpoint_dir(film_changes.sparkSession)
    parts = []
    for name, child, member in (("film_actor", film_actor, "actor_id"),
                                ("film_category", film_category, "category_id")):
        carried = carry_key_moves(child, film_changes).checkpoint()
        carried.select(*child.columns).write.mode("overwrite").parquet(f"{target}/{name}")
        same_key = Window.partitionBy(member, "film_id")
        parts.append(carried.select(F.lit(name).alias("child_table"), F.col(member).alias("member_id"),
                                    "old_film_id", "film_id",
                                    (F.count("*").over(same_key) > 1).alias("collides")))
    return reduce(DataFrame.unionByName, parts)


def build_film_delete_blockers(film_changes: DataFrame, inventory: DataFrame,
                               film_actor: DataFrame, film_category: DataFrame) -> DataFrame:
    """Child rows that block each film deleted in the feed, per child table."""
    deleted = (distinct_events(film_changes).where((F.col("op") == "D") & F.col("old").isNotNull())
               .select(F.col("old.film_id").alias("film_id")).distinct())
    parts = []
    for name, child in (("inventory", inventory), ("film_actor", film_actor),
                        ("film_category", film_category)):
        counts = child.groupBy("film_id").agg(F.count("*").alias("blocking_rows"))
        parts.append(counts.join(deleted, "film_id", "left_semi")
                     .select("film_id", F.lit(name).alias("child_table"), "blocking_rows"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- runners

def film_text_history(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_film_text_history(s.film, s.film_changes)


def changed_film_rows(spark: SparkSession, source: str) -> DataFrame:
    return build_changed_film_rows(RentalSource(spark, source).film_changes)


def apply_defaults(spark: SparkSession, source: str,
                   as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Film rows reduced to the columns an insert gives, completed with the defaults."""
    film = RentalSource(spark, source).film
    given = film.select("film_id", "title", "description", "release_year", "language_id",
                        "original_language_id", "length", "special_features")
    return build_apply_defaults(given, as_of)


def assign_surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_assign_surrogate_keys(s.film, s.film_changes)


def cascade_film_key_moves(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_cascade_film_key_moves(s.inventory, s.film_changes)


def cascade_cast_category_moves(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    s = RentalSource(spark, source)
    return build_cascade_cast_category_moves(s.film_actor, s.film_category, s.film_changes,
                                             target or fresh_location(spark, "moved-films"))


def film_delete_blockers(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_film_delete_blockers(s.film_changes, s.inventory, s.film_actor, s.film_category)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHANGED_FILM_ROWS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM film_changes ORDER BY seq)
SELECT seq, old.film_id AS old_film_id, new.film_id AS new_film_id,
       concat_ws(',',
         CASE WHEN old.film_id IS DISTINCT FROM new.film_id THEN 'film_id' END,
         CASE WHEN old.title IS DISTINCT FROM new.title THEN 'title' END,
         CASE WHEN old.description IS DISTINCT FROM new.description THEN 'description' END)
       AS changed
FROM e
WHERE op = 'U' AND old IS NOT NULL AND new IS NOT NULL
  AND (old.film_id IS DISTINCT FROM new.film_id OR old.title IS DISTINCT FROM new.title
       OR old.description IS DISTINCT FROM new.description)
"""

APPLY_DEFAULTS_SQL = """
SELECT film_id, title, description, release_year, language_id, original_language_id, length,
       special_features, 3 AS rental_duration, CAST(4.99 AS DECIMAL(4,2)) AS rental_rate,
       CAST(19.99 AS DECIMAL(5,2)) AS replacement_cost, 'G' AS rating,
       TIMESTAMP '2026-01-01 00:00:00' AS last_update
FROM film
"""

ASSIGN_SURROGATE_KEYS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM film_changes ORDER BY seq)
SELECT seq, new.film_id AS proposed_id, new.title AS title,
       (SELECT COALESCE(max(film_id), 0) FROM film) + row_number() OVER (ORDER BY seq)
         AS assigned_id
FROM e WHERE op = 'I' AND new IS NOT NULL
"""

FILM_DELETE_BLOCKERS_SQL = """
WITH d AS (SELECT DISTINCT old.film_id AS film_id
           FROM (SELECT DISTINCT ON (seq) * FROM film_changes ORDER BY seq)
           WHERE op = 'D' AND old IS NOT NULL)
SELECT film_id, 'inventory' AS child_table, COUNT(*) AS blocking_rows
FROM inventory WHERE film_id IN (SELECT film_id FROM d) GROUP BY film_id
UNION ALL
SELECT film_id, 'film_actor', COUNT(*) FROM film_actor
WHERE film_id IN (SELECT film_id FROM d) GROUP BY film_id
UNION ALL
SELECT film_id, 'film_category', COUNT(*) FROM film_category
WHERE film_id IN (SELECT film_id FROM d) GROUP BY film_id
"""
