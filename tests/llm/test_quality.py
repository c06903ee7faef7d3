"""Test quality counts against a pure Python reference, and the label model on votes with known accuracies."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendspark.llm.quality import LabelModel, score_quality, vote
from lendspark.llm.queries import quality_votes
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    corpus,
    generate_text,
    stored,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def reference_posteriors(votes):
    """Compute posteriors by expectation-maximisation over individual documents, using odds rather than log-odds."""
    one_hot = np.array(votes)[:, :, None] == [-1, 0, 1]
    posteriors = 1 / (1 + 3.0 ** -np.sum(votes, axis=1))
    for _ in range(300):
        if_good, if_bad = (
            np.average(one_hot, axis=0, weights=weights)
            for weights in (posteriors, 1 - posteriors)
        )
        for rule in np.flatnonzero(
            one_hot[:, :, 0].any(axis=0) & one_hot[:, :, 2].any(axis=0)
        ):
            accuracy = np.concatenate(
                [posteriors[one_hot[:, rule, 2]], 1 - posteriors[one_hot[:, rule, 0]]]
            ).mean()
            if_good[rule, ::2] = (1 - if_good[rule, 1]) * np.array(
                [1 - accuracy, accuracy]
            )
            if_bad[rule, ::2] = (1 - if_bad[rule, 1]) * np.array(
                [accuracy, 1 - accuracy]
            )
        ratios = np.clip(
            (if_good + 1e-6) / (if_bad + 1e-6),
            [1 / 99, 1 / 99, 1.25],
            [1 / 1.25, 99, 99],
        )
        odds = (
            (posteriors.sum() + 1)
            / ((1 - posteriors).sum() + 1)
            * (one_hot * ratios).sum(axis=2).prod(axis=1)
        )
        posteriors = odds / (1 + odds)
    return posteriors


def test_counts_match_reference_on_edge_case_texts(spark):
    phrase = generate_text(1, 11)
    texts = [
        None,
        "",
        " \n\n \n",
        "a " * 9,
        "x\r\nx\nx\r\n \n \n😀\u00a0é <|>",
        f"{phrase} {generate_text(2, 90)}\n{phrase}",
    ]
    texts += [
        generate_text(3, 60_000),
        "again " * 60_000,
        generate_text(4, 19),
        generate_text(4, 20),
        generate_text(4, 20),
    ]
    rows = [*enumerate(texts), (None, "no id"), (8, texts[8])]
    scored_df, _ = score_quality(corpus(spark, rows))
    assert_no_python_udfs(scored_df)
    result = scored_df.collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in result
    ) == Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert {row.doc_id for row in result if row.kept} == {5, 6, 9, 10}


def test_label_model_recovers_accuracies_and_downweights_weak_rules(spark):
    rng = random.Random(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.55}
    true_labels = rng.choices([1, -1], [0.7, 0.3], k=20_000)
    votes = {
        rule: [
            rng.choices([label, -label, 0], [accuracy, 1 - accuracy, 0.4])[0]
            for label in true_labels
        ]
        for rule, accuracy in accuracies.items()
    }
    model = LabelModel.fit(spark.createDataFrame(pa.table(votes)))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    votes_df = spark.sql(
        "SELECT named_struct('a', 1, 'b', 0, 'c', -1, 'd', -1) AS votes"
    )
    assert votes_df.select(model.posterior(votes_df.votes)).first()[0] > 0.9


def test_negative_only_rules_get_weights_for_votes_and_abstentions(spark):
    rng = random.Random(1)
    recalls = {"a": 0.9, "b": 0.6, "c": 0.4}
    bad_flags = rng.choices([True, False], [0.2, 0.8], k=20_000)
    votes = {
        rule: [-(rng.random() < (0.02, recall)[is_bad]) for is_bad in bad_flags]
        for rule, recall in recalls.items()
    }
    model = LabelModel.fit(spark.createDataFrame(pa.table(votes)))
    assert {
        rule: rates.if_bad[-1] for rule, rates in model.rates.items()
    } == pytest.approx(recalls, abs=0.03)
    assert all(
        rates.weight(-1) < -2 and rates.weight(0) > 0.4
        for rates in model.rates.values()
    )


def test_posterior_equal_to_threshold_is_kept(spark):
    scored_df, _ = score_quality(
        corpus(spark, [(1, generate_text(1, 30))]), {"silent": vote()}
    )
    assert scored_df.select("p_good", "kept").collect() == [(0.5, True)]


def test_posteriors_and_predictions_match_reference(spark, medium_data):
    scored_df, _ = score_quality(spark.read.parquet(f"{medium_data}/documents.parquet"))
    rows = [row for row in scored_df.collect() if not row.base_failed]
    expected = reference_posteriors([tuple(row.votes) for row in rows])
    assert [row.p_good for row in rows] == pytest.approx(expected, abs=1e-5)
    assert [row.kept for row in rows] == (expected >= 0.5).tolist()


def test_empty_input_returns_no_rows(spark):
    assert score_quality(corpus(spark, []))[0].collect() == []


def test_query_agrees_with_unseen_ground_truth_labels(spark, medium_data):
    result = collect_by_id(quality_votes(spark, medium_data))
    for row in stored(medium_data, "documents"):
        assert tuple(
            result[row["doc_id"]][name] for name in COUNT_COLUMNS
        ) == reference_counts(row["text"])
    labels = [
        row
        for row in stored(medium_data, "labels")
        if not result[row["doc_id"]].base_failed
    ]
    confusion = Counter((row["quality"], result[row["doc_id"]].kept) for row in labels)
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.15 * confusion[0, False]
    )
