"""Popularity-weighted rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_rating(
    popularity: Column | str,
    rating: Column | str,
    min_popularity: Column | str,
    avg_rating: Column | str,
) -> Column:
    """score = v/(v+m)·R + m/(v+m)·C: a rating shrunk toward the mean rating.

    v is the product's popularity, R its rating, m the popularity cut-off and C
    the mean rating of all candidates.
    """
    v, r, m, c = (F.col(x) if isinstance(x, str) else x for x in (popularity, rating, min_popularity, avg_rating))
    v = v.cast("double")
    return v / (v + m) * r + m / (v + m) * c
