"""Test toxicity scoring on held-out texts. The insults and toxic phrases are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import groupby

import pytest
import zstandard

from lendspark.llm.dictionaries import (
    COVER,
    ZSTD_PARAMETERS,
    WINDOW_SEARCH_LOG,
    WORD_SEARCH_LOG,
    CompressionDictionaries,
)
from lendspark.llm.queries import toxicity_scores
from lendspark.llm.toxicity import ToxicityModel, drop_toxic
from tests.llm.support import (
    INSULTS,
    LABEL_SCHEMA,
    collect_by_id,
    corpus,
    generate_toxic_text,
    generate_text,
    stored,
    table,
)

VOCABULARY = sorted(set(generate_text(0, 300).replace(".", "").split()))
PHRASES = [random.Random(seed).sample(VOCABULARY, 6) for seed in range(8)]


def with_phrase(seed, arrange=list):
    """Generate non-toxic text and insert one of PHRASES, which are drawn from the same vocabulary."""
    rng = random.Random(f"text {seed}")
    words = rng.choices(VOCABULARY, k=rng.randrange(40, 200))
    words.insert(rng.randrange(len(words) + 1), " ".join(arrange(rng.choice(PHRASES))))
    return " ".join(words)


def reference_score(model, text):
    """Score a text by compressing each window separately, counting hits per passage and applying the logistic model."""

    def compressed_size(window, dictionary_bytes, search_log):
        parameters = zstandard.ZstdCompressionParameters(
            **ZSTD_PARAMETERS, search_log=search_log
        )
        dictionary = zstandard.ZstdCompressionDict(
            b"\xff" * 8 + dictionary_bytes + b"\xff" * 8, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress
        return len(compress(window + bytes(32))) - len(compress(bytes(32)))

    def compressed_sizes(windows, dictionaries, search_log):
        return [
            (
                compressed_size(window, dictionaries.toxic, search_log),
                compressed_size(window, dictionaries.ordinary, search_log),
            )
            for window in windows
        ]

    def max_hits_per_passage(windows, savings, threshold, passage_length):
        hits = [
            (index, window)
            for index, window in enumerate(windows)
            if savings[index] >= threshold
        ]
        passages = (
            [
                window
                for index, window in hits
                if start <= index < start + passage_length
            ]
            for start, _ in hits
        )
        return max((len(list(groupby(passage))) for passage in passages), default=0)

    detector = model.detector
    words = re.findall(rb"[a-z0-9]+", text.lower().encode())
    normalised = b" " + b" ".join(words)
    phrase_windows = [
        normalised[start : start + 62].ljust(62)
        for start in range(0, len(normalised) - 1, 31)
    ]
    word_sizes = compressed_sizes(
        [b" %s " % word for word in words], detector.words, WORD_SEARCH_LOG
    )
    word_savings = [1 - toxic / max(ordinary, 1) for toxic, ordinary in word_sizes]
    phrase_savings = [
        ordinary - toxic
        for toxic, ordinary in compressed_sizes(
            phrase_windows, detector.phrases, WINDOW_SEARCH_LOG
        )
    ]
    hit_counts = [
        max_hits_per_passage(words, word_savings, threshold, 400)
        for threshold in detector.word_thresholds
    ]
    hit_counts += [
        max_hits_per_passage(range(len(phrase_savings)), phrase_savings, threshold, 80)
        for threshold in detector.phrase_thresholds
    ]
    features = [
        1,
        *map(math.log1p, hit_counts),
        *(10 * math.sqrt(count / min(len(words), 400)) for count in hit_counts),
    ]
    return 1 / (1 + math.exp(-math.sumprod(features, model.weights)))


def score_texts(spark, model, texts):
    return [
        row[1]
        for row in sorted(
            corpus(spark, list(enumerate(texts)))
            .select("doc_id", model.score())
            .collect()
        )
    ]


@pytest.fixture(scope="module")
def phrase_model(spark):
    rows = [
        (seed, with_phrase(seed, reversed if seed % 3 else list)) for seed in range(600)
    ]
    labels = [(seed, int(seed % 3 == 0)) for seed in range(600)]
    return ToxicityModel.fit(corpus(spark, rows), table(spark, labels, LABEL_SCHEMA))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_toxic_text(seed) if seed < 30 else generate_text(seed, 60))
        for seed in range(150)
    ]
    labels = [(seed, int(seed < 30)) for seed in range(152)] + [
        (None, 1),
        (3, None),
        (999, 1),
        (0, 1),
        (40, 7),
    ]
    return ToxicityModel.fit(
        corpus(spark, [*rows, (150, None), (151, ""), rows[0]]),
        table(spark, labels, LABEL_SCHEMA),
    )


def test_edge_case_rows_are_filtered_by_text_only(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(500, 80)),
        (4, "fine"),
        (4, "fine"),
        (5, generate_text(501, 40_000)),
    ]
    toxic_rows = [
        (6, generate_toxic_text(502)),
        (None, generate_toxic_text(503).upper()),
        (7, f"{generate_text(504, 40_000)} {generate_toxic_text(505)}"),
    ]
    toxic_rows.append((8, "“Grubwozzle”, you—dunderjaw!"))
    docs = corpus(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(filtered_df.collect()) == Counter(docs.collect()[: len(clean_rows)])
    assert [
        row[0] for row in corpus(spark, clean_rows[:3]).select(model.score()).collect()
    ] == [0.0] * 3


def test_phrase_detection_depends_on_word_order(spark, phrase_model):
    def count_flagged(arrange):
        texts = [with_phrase(seed, arrange) for seed in range(1_000, 1_200)]
        return sum(score >= 0.5 for score in score_texts(spark, phrase_model, texts))

    assert count_flagged(list) >= 190 and count_flagged(reversed) <= 4
    assert (
        count_flagged(lambda phrase: ["x" + phrase[0], *phrase[1:-1], phrase[-1] + "x"])
        >= 180
    )
    assert all(
        " ".join(phrase).encode() in phrase_model.detector.phrases.toxic
        for phrase in PHRASES
    )


def test_scores_match_per_window_compression_reference(spark, model, phrase_model):
    texts = [
        "a",
        generate_toxic_text(600, 500),
        "wezzyx wezzyx!",
        with_phrase(700),
        with_phrase(701, reversed),
    ]
    texts.append(" ".join(map(with_phrase, range(702, 707))))
    for fitted_model in (model, phrase_model):
        assert score_texts(spark, fitted_model, texts) == pytest.approx(
            [reference_score(fitted_model, text) for text in texts]
        )


def test_score_equal_to_threshold_is_dropped(spark, model):
    docs, (score,) = corpus(spark, [(1, "fine")]), score_texts(spark, model, ["fine"])
    assert [
        drop_toxic(docs, model, threshold).count()
        for threshold in (score, math.nextafter(score, 1))
    ] == [0, 1]


def test_duplicate_texts_do_not_dominate_dictionary():
    duplicate_samples = [generate_text(0, 300).split()] * 50
    toxic_samples = [generate_toxic_text(seed).split() for seed in range(1, 30)]
    dictionaries = CompressionDictionaries.train(
        duplicate_samples + toxic_samples,
        [generate_text(seed, 300).split() for seed in range(30, 200)],
        2**16,
    )
    assert (
        set(INSULTS) <= set(dictionaries.toxic.decode().split())
        and len(dictionaries.toxic.split()) <= len(INSULTS) + COVER
    )
    assert len(dictionaries.ordinary) <= 2**16


def test_handles_empty_input_and_single_class_labels(spark, model):
    assert drop_toxic(corpus(spark, []), model).collect() == []
    docs = corpus(spark, [(1, generate_toxic_text(1)), (2, generate_text(2, 30))])
    for labels in ([], [(2, 0)]):
        assert (
            drop_toxic(
                docs, ToxicityModel.fit(docs, table(spark, labels, LABEL_SCHEMA))
            ).count()
            == 2
        )


def test_query_is_accurate_on_held_out_documents(spark, large_data):
    result = collect_by_id(toxicity_scores(spark, large_data))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        row for row in stored(large_data, "labels") if result[row["doc_id"]].held_out
    ]
    confusion = Counter(
        (row["toxic"], result[row["doc_id"]].predicted) for row in held_out
    )
    assert (
        confusion[1, 0] < 0.1 * confusion[1, 1]
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )
