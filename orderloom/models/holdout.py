"""Holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column

HORIZON_DAYS = 90
HOLD_OUT_ONE_IN = 5


def is_held_out(entity_id: Column) -> Column:
    """Return whether a customer or product is excluded from training. Held-out entities are still scored."""
    return entity_id % HOLD_OUT_ONE_IN == 0
