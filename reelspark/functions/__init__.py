"""Column expressions shared by the jobs."""

from reelspark.functions.columns import (
    ACTING_CATEGORIES, ACTOR_PROFESSIONS, NULL_TOKEN, age_years, comma_list, decade,
    decimal_mean, exact_mean, feed_date, first_element, genre_list, rating_tenths, utc_date,
)

__all__ = [
    "ACTING_CATEGORIES", "ACTOR_PROFESSIONS", "NULL_TOKEN", "age_years", "comma_list",
    "decade", "decimal_mean", "exact_mean", "feed_date", "first_element", "genre_list",
    "rating_tenths", "utc_date",
]
