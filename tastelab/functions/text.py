"""Expressions for comma-separated lists and other string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to strip from an id when a list was stored as its string representation, e.g. "['a', 'b']".
LIST_PUNCTUATION = "[]\"' "

# Matches one comma-separated token, excluding leading and trailing Unicode whitespace.
_TRIMMED_PIECE = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def first_listed(joined: Column | str) -> Column:
    """Return the text before the first comma, untrimmed. For a track's artist ids, this is the primary artist."""
    return F.substring_index(joined, ",", 1)


def first_listed_bare(joined: Column | str) -> Column:
    """Like ``first_listed``, but strip surrounding brackets, quotes and spaces."""
    return F.btrim(first_listed(joined), F.lit(LIST_PUNCTUATION))


def join_list(values: Column | str) -> Column:
    """Join an array's non-null values with commas. A null array yields an empty string."""
    return F.concat_ws(",", values)


def join_filled(values: Column | str) -> Column:
    """Like ``join_list``, but also skip empty strings."""
    return join_list(F.array_remove(values, ""))


def parse_id_list(typed: Column | str) -> Column:
    """Split a user-entered, comma-separated list into trimmed ids, dropping blanks and keeping duplicates."""
    return F.regexp_extract_all(F.coalesce(typed, F.lit("")), F.lit(_TRIMMED_PIECE), 0)


def empty_as_null(text: Column | str) -> Column:
    """Replace an empty string with null, as a CSV round trip does."""
    return F.nullif(text, F.lit(""))


def genre_name(text: Column | str) -> Column:
    """Normalize a genre name for comparison: trimmed, lowercased, and null if blank."""
    return F.lower(empty_as_null(F.trim(text)))


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL and ``F.col``, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
