"""Column expressions for text processing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)


def is_nonempty(column: str) -> Column:
    """Return whether the text is neither null nor ''. Whitespace-only text counts as non-empty."""
    return col(column).isNotNull() & (col(column) != "")


def split_at_whitespace(column: str) -> Column:
    """Lowercase and split on every ASCII whitespace character, keeping empty tokens."""
    return split(lower(column), r"\s")


def split_into_words(column: str) -> Column:
    """Lowercase and tokenize into runs of Unicode letters and decimal digits."""
    return regexp_extract_all(lower(column), lit(r"[\p{L}\p{Nd}]+"), 0)


def normalize_text(column: str) -> Column:
    """Lowercase, collapse runs of whitespace and non-breaking spaces to one space, and trim."""
    return trim(regexp_replace(lower(column), r"[\s ]+", " "))


def replace_values(column: str, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`."""
    result = col(column)
    for old, new in replacements.items():
        result = when(col(column) == old, new).otherwise(result)
    return result


def contains_any(column: str, substrings: Sequence[str]) -> Column:
    """Return whether the text contains any of `substrings`. Supports predicate pushdown."""
    result = lit(False)
    for substring in substrings:
        result = result | col(column).contains(substring)
    return result
