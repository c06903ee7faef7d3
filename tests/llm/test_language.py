"""Test the language ID network against a scalar forward pass and finite differences, and check held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from lendspark.llm.gru import GruNetwork
from lendspark.llm.language import LanguageModel, LanguageSettings
from lendspark.llm.queries import languages
from lendspark.llm.sampling import collect_balanced_sample
from tests.llm.support import collect_by_id, corpus, generate_text, stored

ALPHABETS = {"north": "aeiklmnst", "south": "aoubdgrzñ"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 40, ALPHABETS[name]), name)
        for seed, name in enumerate(["north", "south"] * 10)
    ]
    rows += [
        (None, "no id", "east"),
        (50, None, "west"),
        (51, "123", "west"),
        (52, "no language", None),
        rows[0],
    ]
    return LanguageModel.fit(corpus(spark, rows), LanguageSettings(steps=40))


def reference_hidden_states(network, direction, window):
    """Yield the GRU hidden state after each byte for one direction, using scalar arithmetic."""
    input_weights = network.inputs[direction].tolist()
    recurrent_weights = network.recurrent[direction].tolist()
    hidden_size = network.outputs.shape[2]
    state = [0.0] * hidden_size
    for byte in window:
        input_proj = [
            math.sumprod(row, network.embedding[byte].tolist()) for row in input_weights
        ]
        hidden_proj = [math.sumprod(row, state) for row in recurrent_weights]
        gates = [
            1 / (1 + math.exp(-2 * (x + h))) for x, h in zip(input_proj, hidden_proj)
        ]
        candidate = [
            math.tanh(input_proj[n] + gates[n - hidden_size] * hidden_proj[n])
            for n in range(2 * hidden_size, 3 * hidden_size)
        ]
        state = [
            update * old + (1 - update) * new
            for update, old, new in zip(gates, state, candidate)
        ]
        yield state


def reference_prediction(model, text):
    network = model.network
    data = text.lower().encode()
    scores = Counter()
    for start in range(0, len(data), model.window):
        window = data[start : start + model.window].ljust(model.window)
        bidirectional_states = zip(
            reference_hidden_states(network, 0, window),
            reversed(list(reference_hidden_states(network, 1, window[::-1]))),
        )
        for states in list(bidirectional_states)[: len(data) - start]:
            exp_logits = [
                math.exp(
                    bias
                    + sum(map(math.sumprod, network.outputs[:, label].tolist(), states))
                )
                for label, (bias,) in enumerate(network.bias.tolist())
            ]
            scores.update(
                {
                    language: exp_logit / sum(exp_logits) / len(data)
                    for language, exp_logit in zip(model.languages, exp_logits)
                }
            )
    return scores.most_common(1)[0]


def test_predictions_match_scalar_forward_pass_with_pooling(spark, model):
    texts = [
        "a",
        "Ñ" * 32,
        generate_text(7, 40, ALPHABETS["south"]),
        generate_text(8, 30).upper(),
        f"{generate_text(9, 25)} 😀 ñ",
    ]
    result = collect_by_id(model.identify(corpus(spark, list(enumerate(texts)))))
    for doc_id, text in enumerate(texts):
        language, score = reference_prediction(model, text)
        assert result[doc_id][1:] == (language, pytest.approx(score, abs=1e-4))


def test_ties_resolve_to_first_language(spark, model):
    zeroed_network = model.network._replace(
        outputs=0 * model.network.outputs, bias=0 * model.network.bias
    )
    uniform_model = LanguageModel(model.languages, zeroed_network, model.window)
    assert uniform_model.identify(corpus(spark, [(1, "any word")])).first() == (
        1,
        "north",
        0.5,
    )


@pytest.mark.parametrize(
    "sample_bytes", [16 * 2**20, 50_000], ids=["within the bound", "beyond it"]
)
def test_learns_language_with_only_very_long_texts(spark, sample_bytes):
    rows = [
        (seed, generate_text(seed, 40, ALPHABETS["north"]), "north")
        for seed in range(10)
    ]
    rows += [
        (seed, generate_text(seed, 4_000, ALPHABETS["south"]) * 100, "south")
        for seed in (10, 11)
    ]
    fitted_model = LanguageModel.fit(
        corpus(spark, rows), LanguageSettings(sample_bytes=sample_bytes, steps=40)
    )
    held_out_df = corpus(
        spark,
        [
            (seed, generate_text(seed, 30, alphabet))
            for seed, alphabet in enumerate(ALPHABETS.values(), 20)
        ],
    )
    assert [
        row.lang_pred for row in sorted(fitted_model.identify(held_out_df).collect())
    ] == list(ALPHABETS)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GruNetwork(
        *(weights.astype(float) for weights in GruNetwork.random(3, 4, 5, rng))
    )
    windows = rng.integers(0, 6, (7, 2))
    labels = np.array([2, 0])

    def loss(param_index, delta):
        perturbed = GruNetwork(
            *(
                weights + delta if i == param_index else weights
                for i, weights in enumerate(network)
            )
        )
        return -np.log(perturbed.probabilities(windows)[:, labels, [0, 1]]).mean()

    for param_index, gradient in enumerate(network.gradients(windows, labels)):
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (
            loss(param_index, delta) - loss(param_index, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_identify_handles_edge_cases(spark, model):
    mixed_text = f"{generate_text(1, 3_000, ALPHABETS['north'])} {generate_text(2, 30_000, ALPHABETS['south'])}"
    north_text = generate_text(99, 20, ALPHABETS["north"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 !"),
        (None, north_text),
        (4, north_text.upper()),
        (4, north_text),
        (5, mixed_text),
    ]
    result = model.identify(corpus(spark, rows)).collect()
    assert model.languages == ("north", "south")
    expected = zip([row[0] for row in rows], ["und"] * 3 + ["north"] * 3 + ["south"])
    assert Counter((row.doc_id, row.lang_pred) for row in result) == Counter(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.8 < row.score <= 1
        for row in result
    )


def test_spans_cover_text_and_locate_language_switch(spark, model):
    north_text = generate_text(1, 200, ALPHABETS["north"])
    south_text = " " + generate_text(2, 200, ALPHABETS["south"])
    spans = sorted(
        model.spans(corpus(spark, [(0, None), (1, north_text + south_text)])).collect()
    )
    assert sum(span.n_bytes for span in spans) == len(
        (north_text + south_text).encode()
    )
    assert (spans[0].first_byte, spans[0].lang, spans[-1].lang) == (0, "north", "south")
    assert spans[-1].first_byte == pytest.approx(len(north_text), abs=model.window)


def test_handles_empty_inputs(spark, model):
    assert model.identify(corpus(spark, [])).collect() == []
    assert LanguageModel.fit(corpus(spark, [])).identify(
        corpus(spark, [(1, "word")])
    ).first() == (1, "und", 0.0)


def test_training_sample_is_bounded_and_balanced(spark):
    docs = corpus(
        spark,
        [
            (doc_id, f"{doc_id:010}", "rare" if doc_id < 10 else "usual")
            for doc_id in range(1000)
        ],
    )
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = collect_balanced_sample(
        docs, labels, max_rows=50, max_bytes=10_000, seed=1
    )
    assert Counter(label for label, _ in sample.examples) == {"rare": 10, "usual": 40}
    assert (
        collect_balanced_sample(
            docs.repartition(3), labels, 50, max_bytes=205, seed=1
        ).examples
        == sample.examples[:20]
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    result = collect_by_id(languages(spark, medium_data))
    documents = stored(medium_data, "documents")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in result.items()
    )
    held_out = [row for row in documents if result[row["doc_id"]].held_out]
    assert (
        np.mean([result[row["doc_id"]].lang_pred == row["lang"] for row in held_out])
        > 0.97
    )
