"""String expressions for display cells, studio names and comma-separated lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CELL_WIDTH = 20
_ELLIPSIS = "..."


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def format_cell(value: Column, truncate: bool | int = True) -> Column:
    """Cast a value to a string and truncate it to a width in code points. Nulls are preserved.

    ``truncate`` is a width, ``True`` for the default width or ``False`` for no limit. Truncated
    values end in an ellipsis, unless the width is too small to fit one.
    """
    width = DEFAULT_CELL_WIDTH if truncate is True else int(truncate)
    text = value.cast("string")
    if width <= 0:
        return text
    if width <= len(_ELLIPSIS):
        return F.substring(text, 1, width)
    truncated = F.concat(F.substring(text, 1, width - len(_ELLIPSIS)), F.lit(_ELLIPSIS))
    return F.when(F.length(text) > width, truncated).otherwise(text)


def normalize_name(text: Column) -> Column:
    """Trim and lowercase a name so that its variants compare equal. Blank names become null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.lower(trimmed))


def genre_names(genres: Column) -> Column:
    """Extract the distinct genres from a list like ``Action, Puzzle``."""
    return _distinct_names(F.split(genres, ","))


def tag_names(tags: Column) -> Column:
    """Extract the distinct tags from a list like ``Puzzle: 120, Indie: 85``, without vote counts."""
    return _distinct_names(F.split(tags, ":[^,]*,?|,"))


def _distinct_names(entries: Column) -> Column:
    names = F.transform(entries, lambda entry: F.lower(F.trim(entry)))
    return F.array_remove(F.array_distinct(names), "")
