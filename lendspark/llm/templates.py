"""Column expressions for the two token representations used to match benchmark items.

Both have one element per token. The *literal* representation ignores only case and punctuation. In the *template*,
"Tom walks 3 km" becomes ``<name> walks <number> <unit>``. Neither depends on the text surrounding a passage.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    ltrim,
    regexp_replace,
    replace,
    split,
    upper,
    when,
)

from lendspark.llm.text import extract_matches

PLACEHOLDERS = NAME, NUMBER, UNIT = "<name>", "<number>", "<unit>"
# Scripts that are written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0e00}-\x{0eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3040}-\x{30ff}"
    r"\x{3400}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{3ffff}"
)
# Matches a word, a number with its separators, one character of an unspaced script, a unit
# symbol, or an operator before a number. Other punctuation is ignored.
TOKEN_PATTERN = "|".join(
    [
        rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]++",
        r"\p{N}++(?:[.,]\p{N}++){0,8}+",
        f"[{UNSPACED_SCRIPT_RANGES}]",
        r"[%$€£](?:(?=\p{N})|(?<=\p{N}.))",
        r"[-+*/=<>^×÷−](?<!\p{L}\p{L}.)(?=\s*+\(?\p{N})",
    ]
)
# Java regex checks individual Latin-1 characters with one table lookup, but ranges and Unicode classes sequentially.
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# Fast path: consume a run of whole, space-separated Latin-1 words in a single match.
LATIN_RUN_PATTERN = rf"[{LATIN_LETTERS}][{LATIN_LETTERS} ]*(?<! )(?=[\x00-@])"
# Units of length, mass, volume, time, speed and money. They are treated as units only after a number.
UNITS_PATTERN = (
    "mm|cm|m|km|(?:milli|centi|kilo)?met(?:er|re)s?|inch(?:es)?|ft|foot|feet|yards?|miles?"
    "|mg|g|kg|(?:milli|kilo)?grams?|oz|ounces?|lbs?|pounds?|tons?"
    "|ml|l|(?:milli)?lit(?:er|re)s?|cups?|gallons?"
    "|ms|s|sec|seconds?|min|minutes?|h|hrs?|hours?|days?|weeks?|months?|years?|mph|kph"
    "|cents?|dollars?|euros?|usd|eur|gbp|percent|degrees?"
)
# Numbers that are usually spelled out in questions.
NUMBER_WORDS_PATTERN = "two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|twenty|thirty|forty|fifty|hundred"
# Words that are capitalised only because they start a sentence: English question words, function words and
# imperatives, then German, French and Spanish question words and articles.
COMMON_WORDS = tuple("""
    What Which Who Whom Whose When Where Why How
    The An This That These Those There It He She They We You His Her Its Their Each Every All Some
    Is Are Was Were Do Does Did Has Have Had Can Could Would Should
    If Then And But Or So In On At Of To For From By With After Before During According
    Answer Assume Calculate Choose Compute Consider Define Describe Determine Evaluate Explain Find Give Given
    Identify Let List Name Please Prove Question Show Simplify Solve State Suppose Tell Translate Write
    Wer Wie Wo Wann Warum Welche Welcher Welches Der Die Das Ein Eine Wenn
    Qui Que Quel Quelle Quels Quelles Quand Où Pourquoi Comment Combien Le La Les Un Une Si
    Qué Quién Cuál Cuándo Dónde Cómo Cuánto Cuántos Cuántas El Los Las Una
    """.split())


def with_token_representations(
    df: DataFrame, common_words: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Replace ``text`` with the ``literal`` and ``template`` token arrays. Both are null if the text has no tokens."""
    delimited = col("spaced")
    tokenized_df = df.withColumn("spaced", _delimit_tokens(col("text")))
    # Uppercasing, unlike lowercasing, folds ß with ss and the two forms of sigma with each other.
    representations = {
        "literal": upper(delimited),
        "template": _substitute_placeholders(delimited, common_words),
    }
    token_cols = {
        name: when(delimited != "", split(ltrim(expr), " "))
        for name, expr in representations.items()
    }
    return tokenized_df.withColumns(token_cols).drop("text", "spaced")


def _delimit_tokens(text: Column) -> Column:
    """Join the tokens, prefixing each with one space. A second consecutive space becomes a tab to end a Latin run."""
    single_spaced = replace(text, lit("  "), lit(" \t"))
    return concat_ws(
        " ",
        lit(""),
        extract_matches(single_spaced, f"{LATIN_RUN_PATTERN}|{TOKEN_PATTERN}"),
    )


def _substitute_placeholders(delimited: Column, common_words: Sequence[str]) -> Column:
    name_pattern = (
        rf" (?=\p{{Lu}}\p{{Ll}})(?!{_build_word_pattern(common_words)})[^ ]++"
    )
    names_masked = lower(regexp_replace(delimited, name_pattern, f" {NAME}"))
    numbers_masked = regexp_replace(
        names_masked,
        rf" (?:\p{{N}}[^ ]*+|{_build_word_pattern(NUMBER_WORDS_PATTERN.split('|'))})",
        f" {NUMBER}",
    )
    units_masked = regexp_replace(
        numbers_masked, f"{NUMBER} (?:{UNITS_PATTERN})(?![^ ])", f"{NUMBER} {UNIT}"
    )
    return regexp_replace(units_masked, " [%$€£]", f" {UNIT}")


def _build_word_pattern(words: Iterable[str]) -> str:
    """Build a regex matching any of ``words`` as a whole token, grouped by first letter to limit backtracking."""
    groups = groupby(sorted(words), lambda word: word[:1])
    branches = (
        f"{re.escape(initial)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for initial, group in groups
    )
    return f"(?:{'|'.join(branches)})(?![^ ])"
