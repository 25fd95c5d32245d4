"""Declared types, keys, relationships and column rules of the rental source tables.

Ids are ``bigint``, times are ``timestamp_ntz`` (microseconds), money is ``decimal``.
Sources are always read with these schemas so that no type is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TS = T.TimestampNTZType()
STR = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FILM_IMAGE = _struct(("film_id", ID), ("title", STR), ("description", STR))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "city": _struct(("city_id", ID), ("city", STR), ("country_id", ID), ("country", STR),
                    ("last_update", TS)),
    "address": _struct(("address_id", ID), ("address", STR), ("address2", STR),
                       ("district", STR), ("city_id", ID), ("postal_code", STR),
                       ("phone", STR), ("last_update", TS)),
    "store": _struct(("store_id", ID), ("manager_staff_id", ID), ("address_id", ID),
                     ("last_update", TS)),
    "staff": _struct(("staff_id", ID), ("first_name", STR), ("last_name", STR),
                     ("address_id", ID), ("email", STR), ("store_id", ID),
                     ("active", T.BooleanType()), ("username", STR), ("password", STR),
                     ("last_update", TS)),
    "renter": _struct(("customer_id", ID), ("store_id", ID), ("first_name", STR),
                      ("last_name", STR), ("email", STR), ("address_id", ID),
                      ("active", T.BooleanType()), ("create_date", TS), ("last_update", TS)),
    "film": _struct(("film_id", ID), ("title", STR), ("description", STR),
                    ("release_year", T.IntegerType()), ("language_id", ID),
                    ("original_language_id", ID), ("rental_duration", T.IntegerType()),
                    ("rental_rate", T.DecimalType(4, 2)), ("length", T.IntegerType()),
                    ("replacement_cost", T.DecimalType(5, 2)), ("rating", STR),
                    ("special_features", STR), ("last_update", TS)),
    "film_actor": _struct(("actor_id", ID), ("film_id", ID), ("first_name", STR),
                          ("last_name", STR), ("last_update", TS)),
    "crowd_cast": _struct(("actor_id", ID), ("film_id", ID), ("credit", STR), ("last_update", TS)),
    "film_category": _struct(("film_id", ID), ("category_id", ID), ("category", STR),
                             ("last_update", TS)),
    "inventory": _struct(("inventory_id", ID), ("film_id", ID), ("store_id", ID),
                         ("last_update", TS)),
    "rental": _struct(("rental_id", ID), ("rental_date", TS), ("inventory_id", ID),
                      ("customer_id", ID), ("return_date", TS), ("staff_id", ID),
                      ("last_update", TS)),
    "payment": _struct(("payment_id", ID), ("customer_id", ID), ("staff_id", ID),
                       ("rental_id", ID), ("amount", T.DecimalType(5, 2)),
                       ("payment_date", TS), ("last_update", TS)),
    "film_changes": _struct(("seq", ID), ("op", STR), ("changed_at", TS),
                            ("old", FILM_IMAGE), ("new", FILM_IMAGE)),
}

# Primary and unique keys, in declaration order.
KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("city", ("city_id",)),
    ("address", ("address_id",)),
    ("store", ("store_id",)),
    ("store", ("manager_staff_id",)),
    ("staff", ("staff_id",)),
    ("renter", ("customer_id",)),
    ("film", ("film_id",)),
    ("film_actor", ("actor_id", "film_id")),
    ("film_category", ("film_id", "category_id")),
    ("inventory", ("inventory_id",)),
    ("rental", ("rental_id",)),
    ("rental", ("rental_date", "inventory_id", "customer_id")),
    ("payment", ("payment_id",)),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("address", "city_id", "city", "city_id"),
    ("renter", "address_id", "address", "address_id"),
    ("staff", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
    ("renter", "store_id", "store", "store_id"),
    ("staff", "store_id", "store", "store_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
]

# The five film ratings the catalogue allows, and the four special-feature members.
RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]
SPECIAL_FEATURES = ["Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes"]

# Maximum lengths in characters of the declared text columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "address": {"address": 50, "address2": 50, "district": 20, "postal_code": 10, "phone": 20},
    "city": {"city": 50, "country": 50},
    "renter": {"first_name": 45, "last_name": 45, "email": 50},
    "staff": {"first_name": 45, "last_name": 45, "email": 50, "username": 16, "password": 40},
    "film": {"title": 128},
    "film_actor": {"first_name": 45, "last_name": 45},
    "film_category": {"category": 25},
}

# Columns that must be filled.
NOT_NULL: dict[str, list[str]] = {
    "address": ["district", "phone"],
    "renter": ["first_name", "last_name"],
    "film": ["title", "language_id", "rental_duration", "rental_rate", "replacement_cost"],
}

# Columns that may not be negative.
NON_NEGATIVE: dict[str, list[str]] = {"film": ["length", "rental_duration"]}

# Defaults a film insert receives for the columns it omits.
FILM_DEFAULTS = {
    "rental_duration": ("3", T.IntegerType()),
    "rental_rate": ("4.99", T.DecimalType(4, 2)),
    "replacement_cost": ("19.99", T.DecimalType(5, 2)),
    "rating": ("G", STR),
}

# The nine numeric model features, in model order.
MODEL_FEATURES = [
    "avg_rental_cost",
    "avg_hours_rented",
    "avg_hours_rental_allowed",
    "hours_length",
    "avg_replacement_cost",
    "actors_in_film",
    "total_actor_fame",
    "total_actor_influence",
    "num_rent",
]
