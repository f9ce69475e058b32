"""Column expressions for the rating and reader tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating text is usable when, trimmed of spaces, it is a decimal integer.
USABLE_RATING_PATTERN = r"^[+-]?[0-9]+\z"


def trimmed_rating(rating: Column | str) -> Column:
    """The rating text with surrounding spaces removed (other whitespace kept)."""
    return F.trim(F.col(rating) if isinstance(rating, str) else rating)


def parsed_rating(rating: Column | str = "rating") -> Column:
    """The rating as an integer, or null when the text is not a usable integer."""
    t = trimmed_rating(rating)
    return F.when(t.rlike(USABLE_RATING_PATTERN), t.try_cast("int"))


def rejection_reason(rating: Column | str = "rating") -> Column:
    """Why a rating text is unusable: 'missing', 'not_integer', or null when usable."""
    t = trimmed_rating(rating)
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(parsed_rating(rating).isNull(), F.lit("not_integer"))
    )


def is_explicit(rating: Column | str = "rating") -> Column:
    """Rating 0 is implicit; every other usable value is an explicit rating."""
    c = F.col(rating) if isinstance(rating, str) else rating
    return c != 0


def city_of(location: Column | str = "location") -> Column:
    """The city: location text before its first comma, or all of it without one.

    No trimming or case folding, so ' oslo' and 'oslo' are different cities and
    an empty city is the empty string.  A null location gives a null city.
    """
    c = F.col(location) if isinstance(location, str) else location
    return F.substring_index(c, ",", 1)
