"""Casting a full category path to the one shop category it belongs to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five top-level categories the shop recommends within.
TARGET_CATEGORIES = (
    "Gry komputerowe",
    "Gry na konsole",
    "Sprzęt RTV",
    "Komputery",
    "Telefony i akcesoria",
)

PATH_SEPARATOR = ";"


def _literal_regex(text: str) -> str:
    # Spark's split takes a Java regex; quote the separator so any text works.
    return "\\Q" + text + "\\E"


def matched_categories(
    path: Column | str,
    targets: Sequence[str] = TARGET_CATEGORIES,
    separator: str = PATH_SEPARATOR,
) -> Column:
    """Distinct targets that equal a whole element of the path, at any depth.

    Matching is exact: case, blanks and Unicode form all matter.
    """
    path = F.col(path) if isinstance(path, str) else path
    elements = F.split(path, _literal_regex(separator), -1)
    return F.array_intersect(F.array(*[F.lit(t) for t in targets]), elements)


def cast_category(
    path: Column | str,
    targets: Sequence[str] = TARGET_CATEGORIES,
    separator: str = PATH_SEPARATOR,
) -> Column:
    """The single target category of a path, or null when it has none or two.

    A path naming the same target twice still casts. A null path gives null.
    """
    hits = matched_categories(path, targets, separator)
    return F.when(F.size(hits) == 1, hits.getItem(0))


def cast_failure(
    path: Column | str,
    targets: Sequence[str] = TARGET_CATEGORIES,
    separator: str = PATH_SEPARATOR,
) -> Column:
    """Why a path does not cast ('null_path', 'no_category', 'many_categories'), else null."""
    path = F.col(path) if isinstance(path, str) else path
    n = F.size(matched_categories(path, targets, separator))
    return (
        F.when(path.isNull(), F.lit("null_path"))
        .when(n == 0, F.lit("no_category"))
        .when(n > 1, F.lit("many_categories"))
    )
