import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skywake.llm import convnet
from skywake.llm.quality import quality_score, train_quality_model
from skywake.llm.training import sample_examples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    to_utf8_array,
)


def make_junk_text(rng, n_words):
    words = make_random_text(rng, n_words).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), "#$% ".join(words)]
    )


def make_labelled_texts(rng, count):
    """Yield (text, label) pairs: 1 for clean text, 0 for text that is partly or entirely junk."""
    for i in range(count):
        passages = [
            make_random_text(rng, rng.randint(5, 120)) for _ in range(rng.randint(1, 3))
        ]
        if i % 4 == 0:
            passages[rng.randrange(len(passages))] = make_junk_text(rng, 40)
        yield "\n".join(passages), int(i % 4 > 0)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(random.Random(14), 200))
    labels_df = spark.createDataFrame(
        list(enumerate(labels)), "doc_id long, quality int"
    )
    return train_quality_model(
        make_documents_df(spark, enumerate(texts)), labels_df, steps=150
    )


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 240, 241, 255])
def test_chunks_cover_every_window_without_crossing_text_boundaries(length):
    text = bytes(range(length))
    texts = pa.array([b"\xff" * 9, text, b"\xff" * 300], pa.large_binary())
    chunks, offsets = convnet.chunk_texts(texts)
    text_chunks = [
        bytes(chunk[chunk < 256].tolist()) for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[i : i + convnet.FILTER_WIDTH] in c for c in text_chunks)
        for i in range(length)
    )


def test_marks_only_spaces_after_repeated_words_within_same_text():
    chunks, _ = convnet.chunk_texts(
        to_utf8_array(["é é é b é ", "é b   b ", "", "b b", "ab ba ba "])
    )
    marker_positions = [
        np.flatnonzero(chunk == convnet.ECHO).tolist() for chunk in chunks
    ]
    assert marker_positions == [[5, 8], [], [], [], [8]]


def test_learns_repetition_from_few_examples_and_generalizes_to_unseen_words():
    rng = random.Random(21)

    def make_repetitive_text():
        return " ".join(
            word
            for word in make_random_text(rng, 8).split()
            for _ in range(rng.randint(3, 9))
        )

    labels = np.arange(160) % 8 > 0
    texts = to_utf8_array(
        make_random_text(rng, 50) if is_clean else make_repetitive_text()
        for is_clean in labels
    )
    weights = convnet.train(texts[:40], labels[:40], steps=150, seed=0)
    assert ((convnet.predict(weights, texts[40:]) >= 0.3) == labels[40:]).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = convnet.init_weights(rng)
    weights = weights._replace(
        filters=weights.filters.astype(float), output=rng.normal(0, 0.3, 32)
    )
    texts = to_utf8_array([make_random_text(random.Random(1), 60), "", "a | b"])
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss(perturbed_weights):
        return -np.log(
            1 - np.abs(labels - convnet.predict(perturbed_weights, texts))
        ).mean()

    for name, gradient in (
        convnet.compute_gradients(weights, texts, labels)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        plus, minus = (
            weights._replace(**{name: getattr(weights, name) + s})
            for s in (step, -step)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifies_unseen_texts_and_detects_trailing_junk(model):
    rng = random.Random(15)
    texts, labels = zip(*make_labelled_texts(rng, 300))
    assert (
        np.mean((convnet.predict(model, to_utf8_array(texts)) >= 0.3) == labels) >= 0.97
    )
    clean_text = make_random_text(rng, 20_000)
    clean_score, junk_score = convnet.predict(
        model, to_utf8_array([clean_text, f"{clean_text} {make_junk_text(rng, 300)}"])
    )
    assert junk_score < 0.3 < clean_score


def test_edge_case_scores_match_single_text_predictions(spark, scattered, model):
    rows = make_edge_case_rows(random.Random(16))
    actual = (
        make_documents_df(spark, rows)
        .select("doc_id", "text", quality_score(model))
        .collect()
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(
        row[2] == convnet.predict(model, to_utf8_array([row.text or ""]))[0]
        for row in actual
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([1, 1], 0.75), ([0, 0, 0], 0.2)]
)
def test_predicts_base_rate_when_a_class_is_missing(labels, expected):
    weights = convnet.train(
        to_utf8_array(["text"] * len(labels)), np.array(labels), steps=9, seed=0
    )
    assert convnet.predict(weights, to_utf8_array(["", "other"])) == pytest.approx(
        [expected] * 2
    )


def test_sampling_respects_limits_and_handles_null_and_conflicting_labels(spark):
    docs = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d"), (4, "e" * 99)]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1), (5, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    texts, labels = sample_examples(docs, labels_df, ["quality"], max_bytes=50)
    assert sorted(zip(texts.to_pylist(), labels[:, 0])) == [(b"", 0), (b"a", 1)]
    assert (
        len(sample_examples(docs, labels_df.filter("doc_id < 5"), ["quality"], 2).texts)
        == 2
    )
