"""Column expressions that define text and word handling for the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
)

WHITESPACE_CLASS = r"\x20\x09-\x0D"
WHITESPACE_CHARACTERS = " \t\n\v\f\r"
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("long")


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate the text after its first ``num_words`` words, preserving whitespace."""
    words_with_whitespace = extract_matches(
        text, rf"\G[{WHITESPACE_CLASS}]*+{WORD_PATTERN}"
    )
    return array_join(F.slice(words_with_whitespace, 1, num_words.cast("int")), "")
