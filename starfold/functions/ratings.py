"""Rating text: sign, unsigned text and numeric value.

Ratings travel as text. A rating containing ``-`` is a retraction: it
subtracts from its star bucket, the count and the sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number, optionally signed: "4.5", "-4.0", "5", ".5".
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_sign(rating: str | Column = "rating") -> Column:
    """-1 when the text contains a minus anywhere, else 1."""
    return F.when(F.coalesce(_col(rating).contains("-"), F.lit(False)), F.lit(-1)).otherwise(F.lit(1))


def rating_magnitude(rating: str | Column = "rating") -> Column:
    """The rating text with every minus removed; not trimmed."""
    return F.replace(_col(rating), F.lit("-"), F.lit(""))


def rating_value(rating: str | Column = "rating") -> Column:
    """The rating read as a plain decimal number; null when it is not one.

    Only digits, one point and a leading sign are accepted (no exponent, no
    white space, no NaN): a character check plus ``try_cast`` gives the same
    answer as matching ``NUMBER_PATTERN`` at a fraction of the cost.
    """
    r = _col(rating)
    plain = F.translate(r, "0123456789.+-", "") == F.lit("")
    return F.when(plain, r.try_cast("double"))


def reversed_rating(rating: str | Column = "rating") -> Column:
    """The retraction of a rating: a minus in front of the stored text."""
    return F.concat(F.lit("-"), _col(rating))
