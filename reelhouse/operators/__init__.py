"""Relational building blocks that Spark does not offer as a single call."""

from reelhouse.operators.ranking import rank_within, with_row_index
from reelhouse.operators.relational import (dealt_by, distinct_payments, partitions_for,
                                            payments_by_rental, payments_keyed_by_rental, rental_key, stack_by_name)

__all__ = ["rank_within", "with_row_index", "dealt_by", "distinct_payments", "partitions_for", "payments_by_rental",
           "payments_keyed_by_rental", "rental_key", "stack_by_name"]
