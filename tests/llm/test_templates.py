"""Test the literal and template representations against a per-token reference, using synthetic edge-case texts."""

import random
import re

import regex
from pyspark.sql.functions import col

from lendspark.llm.templates import (
    COMMON_WORDS,
    NAME,
    NUMBER,
    NUMBER_WORDS_PATTERN,
    TOKEN_PATTERN,
    UNIT,
    UNITS_PATTERN,
    with_token_representations,
)
from lendspark.llm.text import extract_matches
from tests.llm.support import corpus

TEXT_FRAGMENTS = [
    *"aZéÿßµāж中́ \t\n.,:@[_%$€£+-<>×(7٣²",
    *" " * 12,
    "The",
    "Then",
    "Où",
    "Tom",
    "ten",
    "km",
    "days",
]


def build_template(tokens):
    template = []
    for token in tokens:
        if regex.match(r"\p{Lu}\p{Ll}", token) and token not in COMMON_WORDS:
            template.append(NAME)
        elif regex.fullmatch(rf"\p{{N}}.*|{NUMBER_WORDS_PATTERN}", token.lower()):
            template.append(NUMBER)
        elif token in "%$€£" or (
            template[-1:] == [NUMBER] and re.fullmatch(UNITS_PATTERN, token.lower())
        ):
            template.append(UNIT)
        else:
            template.append(token.lower())
    return template


def test_representations_match_per_token_reference(spark):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(4_000)
    ]
    texts += [
        None,
        "word " * 200_000,
        "a" * 500_000 + "ā",
        "a" + " " * 500_001 + "b.",
        "ab " * 100_000 + "cā",
    ]
    df = corpus(spark, list(enumerate(texts))).select(
        "text", extract_matches(col("text"), TOKEN_PATTERN).alias("tokens")
    )
    for tokens, literal, template in with_token_representations(df).collect():
        assert literal == ([token.upper() for token in tokens] if tokens else None)
        assert template == (build_template(tokens) if tokens else None)


def test_all_capitalised_words_are_names_when_common_words_is_empty(spark):
    df = corpus(spark, [(1, "What has Ann?")]).select("text")
    assert with_token_representations(df, common_words=()).first().template == [
        NAME,
        "has",
        NAME,
    ]
