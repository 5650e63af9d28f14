"""Tests for the toxicity classifier chain. All abusive words and texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from skywake.llm.chains import fit_chain, predict_out_of_fold, build_term_matrix
from skywake.llm.toxicity import toxicity_scores, train_toxicity_chain
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    to_utf8_array,
)

INSULTS = ["blorf", "Snarg!", "“gruk”"]
THREATS = ["zapzap", "zapzaps", "zapzapping"]


def make_labelled_texts(rng, count):
    """Yield (text, [insult, threat, toxic]) pairs, where toxic means insult or threat."""
    for _ in range(count):
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.1
        toxic_words = [rng.choice(INSULTS)] * has_insult + [
            rng.choice(THREATS)
        ] * has_threat
        text = " ".join(
            [
                make_random_text(rng, rng.randint(3, 80)),
                *toxic_words,
                make_random_text(rng, 3),
            ]
        )
        yield text, [int(has_insult), int(has_threat), int(has_insult or has_threat)]


@pytest.fixture(scope="module")
def examples():
    texts, labels = zip(*make_labelled_texts(random.Random(17), 500))
    return texts, np.array(labels, float)


def test_chained_classifier_uses_earlier_probabilities_as_features(examples):
    texts, labels = examples
    labels = labels.copy()
    # Keep too few overall labels to learn every word; the subcategories stay fully labelled.
    labels[60:, 2] = np.nan
    chain = fit_chain(
        build_term_matrix(to_utf8_array(texts)),
        labels,
        ["insult", "threat", "toxic"],
        5,
        100,
    )
    assert (chain.links[2].earlier_weights > 0).all()
    test_texts, test_labels = zip(*make_labelled_texts(random.Random(18), 400))
    assert ((chain.predict(to_utf8_array(test_texts)) >= 0.5) == test_labels).mean(
        axis=0
    ).min() >= 0.99


def test_unseen_word_is_scored_by_its_lexicon_category(examples):
    texts, labels = examples
    lexicon = dict.fromkeys(["blorf", "snarg", "gruk", "wuzz"], "insult") | {
        "quib": "unlabelled"
    }

    def fit_and_predict(matrix):
        chain = fit_chain(matrix, labels, ["insult", "threat", "toxic"], 5, 100)
        return (
            chain.predict(to_utf8_array(["you Wuzz!", "you quib", "[insult]"])) >= 0.5
        ).tolist()

    no_flags = [False] * 3
    assert fit_and_predict(build_term_matrix(to_utf8_array(texts))) == [no_flags] * 3
    assert fit_and_predict(build_term_matrix(to_utf8_array(texts), lexicon)) == [
        [True, False, True],
        no_flags,
        no_flags,
    ]


def test_out_of_fold_predictions_do_not_leak_labels(examples):
    texts, labels = examples
    matrix = build_term_matrix(to_utf8_array(texts))
    empty_features = np.empty((len(texts), 0))
    flipped_labels = np.where(
        np.arange(len(texts)) % 5 == 0, 1 - labels[:, 0], labels[:, 0]
    )
    before, after = (
        predict_out_of_fold(matrix, empty_features, y, 5, 100)
        for y in (labels[:, 0], flipped_labels)
    )
    assert (before[::5] == after[::5]).all() and (before[1::5] != after[1::5]).all()


def test_chain_trained_on_overall_label_scores_texts_without_truncation(
    spark, scattered, examples
):
    rng = random.Random(19)
    texts, labels = examples
    label_rows = [*enumerate(labels[:, 2].astype(int).tolist()), (None, 1), (0, None)]
    chain = train_toxicity_chain(
        make_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(label_rows, "doc_id long, toxic int"),
        cues={"insult": "blorf snarg gruk", "never seen": "absent"},
    )
    rows = [
        *make_edge_case_rows(rng),
        (1, f"{make_random_text(rng, 30_000)} BLORF."),
        (2, "they zapzapped us"),
    ]
    actual = (
        make_documents_df(spark, rows)
        .select("doc_id", toxicity_scores(chain).alias("p"))
        .collect()
    )
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    flagged_ids = [
        {row.doc_id for row in actual if row.p[name] >= 0.5}
        for name in chain.categories
    ]
    assert flagged_ids == [{1}, set(), {1, 2}]
