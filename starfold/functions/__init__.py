"""Column expressions shared by the operators."""

from starfold.functions.hashing import record_bucket, record_key
from starfold.functions.ratings import rating_magnitude, rating_sign, rating_value, reversed_rating
from starfold.functions.timestamps import instant, iso_instant, utc_day_start

__all__ = [
    "instant",
    "iso_instant",
    "rating_magnitude",
    "rating_sign",
    "rating_value",
    "record_bucket",
    "record_key",
    "reversed_rating",
    "utc_day_start",
]
