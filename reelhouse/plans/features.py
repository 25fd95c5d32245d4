"""Per-film features for rating classification, from rentals, the catalogue and the cast graph.

Each feature group is aggregated per film on its own and the groups are inner-joined on
film_id, so no join multiplies rows before an aggregate (a film in two categories never
doubles its cast count). The co-actor graph is built from distinct (actor, film) edges.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import ordered_string_agg, set_members, whole_hours_between
from reelhouse.operators import payments_by_rental
from reelhouse.schema import SPECIAL_FEATURES
from reelhouse.session import shared_root
from reelhouse.sources import RentalSource


def cast_edges(film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) edges of the bipartite cast graph."""
    return film_actor.select("actor_id", "film_id").distinct()


# ---------------------------------------------------------------- feature groups

def build_rental_features(payment: DataFrame, rental: DataFrame,
                          inventory: DataFrame) -> DataFrame:
    """Per film: mean amount paid and mean whole hours kept, over paid rentals.

    A rental paid twice counts twice. avg_hours_rented is 0 unless some paid rental
    of the film has a non-negative duration; open rentals are left out of the mean.
    """
    rows = (payments_by_rental(payment, ["amount"])
            .join(rental.select("rental_id", "inventory_id",
                                whole_hours_between(F.col("rental_date"), F.col("return_date"))
                                .alias("hours")), "rental_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id"))
    return (rows.groupBy("film_id")
            .agg((F.sum("amount").cast("double") / F.count("amount")).alias("avg_rental_cost"),
                 F.when(F.bool_or(F.col("hours") >= 0),
                        F.round(F.avg(F.col("hours").cast("double")), 4))
                 .otherwise(F.lit(0.0)).alias("avg_hours_rented")))


def build_film_features(film: DataFrame, film_category: DataFrame,
                        film_actor: DataFrame) -> DataFrame:
    """Catalogue attributes, lowest category id and true cast size of each film that has
    at least one category and one actor."""
    lowest_category = (film_category.groupBy("film_id")
                       .agg(F.min("category_id").alias("category_id")))
    cast_size = (cast_edges(film_actor).groupBy("film_id")
                 .agg(F.count("*").alias("actors_in_film")))
    return (film.join(lowest_category, "film_id").join(cast_size, "film_id")
            .select("film_id", "title", "description", "category_id", "language_id",
                    (F.col("rental_duration") * 24).cast("double").alias("avg_hours_rental_allowed"),
                    F.round(F.col("length").cast("double") / 60.0, 4).alias("hours_length"),
                    F.col("replacement_cost").cast("double").alias("avg_replacement_cost"),
                    "rating", "special_features", "actors_in_film"))


def coactor_edges(film_actor: DataFrame) -> DataFrame:
    """Ordered co-actor pairs (actor_id, co_actor_id) sharing a film, self-pairs included,
    one row per shared film. Its size is the sum of squared cast sizes."""
    edges = cast_edges(film_actor)
    other = edges.select(F.col("film_id"), F.col("actor_id").alias("co_actor_id"))
    return edges.join(other, "film_id")


# Casts larger than this are never expanded into co-actor pairs.
MAX_PAIR_CAST = 100


def build_actor_fame_influence(film_actor: DataFrame, max_pair_cast: int = MAX_PAIR_CAST) -> DataFrame:
    """Per actor: fame (distinct films) and influence (distinct co-actors, self included).

    Exact, without forming all pairs of a large cast. Films are split by cast size:
    *light* casts (at most ``max_pair_cast`` actors) are expanded into pairs, which costs
    at most ``max_pair_cast`` rows per edge; *heavy* casts are never expanded. For an
    actor a, with L(a) the co-actors from light films and H(a) the union of its heavy
    casts, influence = |H(a)| + |L(a) minus H(a)|:

    * |H(a)| is the size of a union of casts. Each heavy cast is held as bitmaps of actor
      ids, one for every 32,768 ids; the union takes one row per film and bitmap, however many
      actors they hold. Performers booked for the same heavy films share one union;
    * a light co-actor b is in H(a) when a and b share a heavy film, found by joining the
      light pairs to the heavy memberships of both actors.
    """
    edges = cast_edges(film_actor)
    fame = edges.groupBy("actor_id").agg(F.count("*").alias("actor_fame"))
    sizes = edges.groupBy("film_id").agg(F.count("*").alias("cast_size"))
    sized = edges.join(sizes, "film_id")
    light = sized.where(F.col("cast_size") <= max_pair_cast).select("actor_id", "film_id")
    heavy = sized.where(F.col("cast_size") > max_pair_cast).select("actor_id", "film_id")

    pairs = (light.join(light.select("film_id", F.col("actor_id").alias("co_actor_id")), "film_id")
             .select("actor_id", "co_actor_id").distinct())
    shares_heavy = (pairs.join(heavy, "actor_id")
                    .join(heavy.select(F.col("actor_id").alias("co_actor_id"), "film_id"),
                          ["co_actor_id", "film_id"], "left_semi")
                    .select("actor_id", "co_actor_id").distinct())
    light_only = (pairs.join(shares_heavy, ["actor_id", "co_actor_id"], "left_anti")
                  .groupBy("actor_id").agg(F.count("*").alias("n_light")))

    # A group is known by two independent 64-bit hashes of its set of films, which can be
    # added up before the shuffle however many films an actor is in.
    films_hash = F.struct(F.count("*"), F.bit_xor(F.xxhash64("film_id")),
                          F.bit_xor(F.xxhash64("film_id", F.lit(1))))
    group_of = heavy.groupBy("actor_id").agg(films_hash.alias("films"))
    groups = group_of.groupBy("films").agg(F.min("actor_id").alias("actor_id"))
    booked = groups.join(heavy, "actor_id").select("films", "film_id")
    casts = heavy.groupBy("film_id", F.bitmap_bucket_number("actor_id").alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("actor_id")).alias("members"))
    union_size = (booked.join(casts, "film_id").groupBy("films", "chunk")
                  .agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("n"))
                  .groupBy("films").agg(F.sum("n").alias("n_heavy")))
    heavy_part = group_of.join(union_size, "films").select("actor_id", "n_heavy")

    return (fame.join(light_only, "actor_id", "left").join(heavy_part, "actor_id", "left")
            .select("actor_id", "actor_fame",
                    (F.coalesce("n_light", F.lit(0)) + F.coalesce("n_heavy", F.lit(0)))
                    .cast("long").alias("actor_influence")))


def build_approx_actor_influence(film_actor: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact fame and a HyperLogLog estimate of influence, linear in the number of edges.

    Each film's cast becomes one mergeable sketch; each actor unions the sketches of its
    films. No co-actor pair is ever formed, so a film with a huge cast costs one sketch.
    lg_config_k = 14 keeps the relative standard error near 0.8%, and small casts are
    counted exactly by the sketch's sparse mode.
    """
    edges = cast_edges(film_actor)
    sketches = edges.groupBy("film_id").agg(
        F.hll_sketch_agg("actor_id", lg_config_k).alias("cast_sketch"))
    per_actor = (edges.join(sketches, "film_id").groupBy("actor_id")
                 .agg(F.count("*").alias("actor_fame"),
                      F.hll_union_agg("cast_sketch", True).alias("sketch")))
    return per_actor.select("actor_id", "actor_fame",
                            F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1))
                            .cast("long").alias("approx_influence"))


def build_actor_features(film_actor: DataFrame,
                         fame_influence: DataFrame | None = None) -> DataFrame:
    """Per film: ordered actor id list and the summed fame and influence of its cast."""
    stats = fame_influence if fame_influence is not None else build_actor_fame_influence(film_actor)
    return (cast_edges(film_actor).join(stats, "actor_id")
            .groupBy("film_id")
            .agg(ordered_string_agg("CAST(actor_id AS STRING)", "actor_id", ",").alias("actor_list"),
                 F.sum("actor_fame").alias("total_actor_fame"),
                 F.sum("actor_influence").alias("total_actor_influence")))


def build_coactor_pairs(film_actor: DataFrame) -> DataFrame:
    """Unordered pairs of different actors sharing a film, with the films shared."""
    return (coactor_edges(film_actor)
            .where(F.col("actor_id") < F.col("co_actor_id"))
            .groupBy(F.col("actor_id").alias("actor_a"), F.col("co_actor_id").alias("actor_b"))
            .agg(F.count("*").alias("shared_films")))


def build_rental_counts(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per rented film: the number of rentals of its copies, open ones included.

    Rentals are counted per copy first (map-side), so only one row per copy reaches
    the copy and film joins.
    """
    per_copy = rental.groupBy("inventory_id").agg(F.count("*").alias("n"))
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id"), "film_id")
            .groupBy("film_id").agg(F.sum("n").cast("long").alias("num_rent")))


def build_film_special_features(film: DataFrame) -> DataFrame:
    """One row per film and distinct non-empty special-feature member, as written."""
    return (film.select("film_id", F.explode(set_members("special_features")).alias("feature"))
            .distinct()
            .withColumn("in_domain", F.col("feature").isin(*SPECIAL_FEATURES)))


ML_FACT_COLUMNS = [
    "film_id", "avg_rental_cost", "avg_hours_rented", "avg_hours_rental_allowed", "category_id",
    "language_id", "hours_length", "avg_replacement_cost", "rating", "description",
    "special_features", "actors_in_film", "actor_list", "total_actor_fame",
    "total_actor_influence", "num_rent",
]


def build_ml_fact(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                  film_category: DataFrame, film_actor: DataFrame) -> DataFrame:
    """The per-film feature table: a film needs a paid rental, a category and a cast."""
    return (build_rental_features(payment, rental, inventory)
            .join(build_film_features(film, film_category, film_actor), "film_id")
            .join(build_actor_features(film_actor), "film_id")
            .join(build_rental_counts(rental, inventory, film), "film_id")
            .select(*ML_FACT_COLUMNS))


def ml_fact_of(s: RentalSource) -> DataFrame:
    return build_ml_fact(s.payment, s.rental, s.inventory, s.film, s.film_category, s.film_actor)


def ml_fact_from_source(spark: SparkSession, source: str) -> DataFrame:
    return ml_fact_of(RentalSource(spark, source))


def default_warehouse(spark: SparkSession, source: str) -> str:
    """A stable warehouse folder for ``source`` below the shared root."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/reelhouse/warehouse/{tag}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- runners

def rental_features(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_rental_features(s.payment, s.rental, s.inventory)


def film_features(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_film_features(s.film, s.film_category, s.film_actor)


def actor_fame_influence(spark: SparkSession, source: str) -> DataFrame:
    return build_actor_fame_influence(RentalSource(spark, source).film_actor)


def approx_actor_influence(spark: SparkSession, source: str) -> DataFrame:
    return build_approx_actor_influence(RentalSource(spark, source).film_actor)


def coactor_influence_with_crowds(spark: SparkSession, source: str) -> DataFrame:
    """Fame and influence when background performers count as cast, too."""
    s = RentalSource(spark, source)
    return build_actor_fame_influence(s.film_actor.select("actor_id", "film_id").unionByName(
        s.crowd_cast.select("actor_id", "film_id")))


def actor_features(spark: SparkSession, source: str) -> DataFrame:
    return build_actor_features(RentalSource(spark, source).film_actor)


def coactor_pairs(spark: SparkSession, source: str) -> DataFrame:
    return build_coactor_pairs(RentalSource(spark, source).film_actor)


def rental_counts(spark: SparkSession, source: str) -> DataFrame:
    s = RentalSource(spark, source)
    return build_rental_counts(s.rental, s.inventory, s.film)


def film_special_features(spark: SparkSession, source: str) -> DataFrame:
    return build_film_special_features(RentalSource(spark, source).film)


def ml_fact(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Build ml_fact, replace the stored table under ``warehouse`` and return it."""
    target = f"{warehouse or default_warehouse(spark, source)}/ml_fact"
    return write_table(ml_fact_from_source(spark, source), target)


# ---------------------------------------------------------------- reference SQL (DuckDB)

RENTAL_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment),
x AS (SELECT i.film_id, p.amount,
             date_sub('hour', r.rental_date, r.return_date) AS hours
      FROM p JOIN rental r ON r.rental_id = p.rental_id
      JOIN inventory i ON i.inventory_id = r.inventory_id)
SELECT film_id, CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS avg_rental_cost,
       CASE WHEN bool_or(hours >= 0) THEN round(avg(hours), 4) ELSE 0 END AS avg_hours_rented
FROM x GROUP BY film_id
"""

FILM_FEATURES_SQL = """
SELECT f.film_id, f.title, f.description, c.category_id, f.language_id,
       CAST(f.rental_duration * 24 AS DOUBLE) AS avg_hours_rental_allowed,
       round(f.length / 60.0, 4) AS hours_length,
       CAST(f.replacement_cost AS DOUBLE) AS avg_replacement_cost,
       f.rating, f.special_features, a.actors_in_film
FROM film f
JOIN (SELECT film_id, min(category_id) AS category_id FROM film_category GROUP BY film_id) c
  ON c.film_id = f.film_id
JOIN (SELECT film_id, COUNT(DISTINCT actor_id) AS actors_in_film FROM film_actor
      GROUP BY film_id) a ON a.film_id = f.film_id
"""

ACTOR_FAME_INFLUENCE_SQL = """
WITH e AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT e1.actor_id, COUNT(DISTINCT e1.film_id) AS actor_fame,
       COUNT(DISTINCT e2.actor_id) AS actor_influence
FROM e e1 JOIN e e2 ON e2.film_id = e1.film_id
GROUP BY e1.actor_id
"""

COACTOR_INFLUENCE_WITH_CROWDS_SQL = """
WITH e AS (SELECT actor_id, film_id FROM film_actor UNION SELECT actor_id, film_id FROM crowd_cast)
SELECT a.actor_id, COUNT(DISTINCT a.film_id) AS actor_fame, COUNT(DISTINCT b.actor_id) AS actor_influence
FROM e a JOIN e b ON b.film_id = a.film_id
GROUP BY a.actor_id
"""

ACTOR_FEATURES_SQL = f"""
WITH e AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
s AS ({ACTOR_FAME_INFLUENCE_SQL})
SELECT e.film_id, string_agg(CAST(e.actor_id AS VARCHAR), ',' ORDER BY e.actor_id) AS actor_list,
       SUM(s.actor_fame) AS total_actor_fame, SUM(s.actor_influence) AS total_actor_influence
FROM e JOIN s ON s.actor_id = e.actor_id
GROUP BY e.film_id
"""

COACTOR_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, COUNT(*) AS shared_films
FROM e a JOIN e b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY 1, 2
"""

RENTAL_COUNTS_SQL = """
SELECT f.film_id, COUNT(*) AS num_rent
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
GROUP BY f.film_id
"""

FILM_SPECIAL_FEATURES_SQL = """
SELECT DISTINCT film_id, feature,
       feature IN ('Trailers', 'Commentaries', 'Deleted Scenes', 'Behind the Scenes') AS in_domain
FROM (SELECT film_id, unnest(string_split(special_features, ',')) AS feature FROM film)
WHERE feature <> ''
"""

ML_FACT_SQL = f"""
SELECT r.film_id, r.avg_rental_cost, r.avg_hours_rented, f.avg_hours_rental_allowed,
       f.category_id, f.language_id, f.hours_length, f.avg_replacement_cost, f.rating,
       f.description, f.special_features, f.actors_in_film, a.actor_list,
       a.total_actor_fame, a.total_actor_influence, c.num_rent
FROM ({RENTAL_FEATURES_SQL}) r
JOIN ({FILM_FEATURES_SQL}) f ON f.film_id = r.film_id
JOIN ({ACTOR_FEATURES_SQL}) a ON a.film_id = r.film_id
JOIN ({RENTAL_COUNTS_SQL}) c ON c.film_id = r.film_id
"""
