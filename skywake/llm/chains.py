"""Classifier chains of sparse logistic regression models over text terms (Read et al., 2011).

A term is a word, a stem (a byte prefix, so inflected forms share features), or a word family from
a lexicon (so words with similar meanings share features). Each term yields two binary features:
whether it is present in a text and whether it is frequent in that text.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skywake.llm.arrays import (
    binary_array,
    byte_lengths,
    change_mask,
    unpack_binary_array,
    sigmoid,
    split_words,
)

_STEM_BYTES = (4, 6, 8)
# A term is frequent in a text if it repeats and accounts for at least this fraction of the words.
_FREQUENT_SHARE = 0.005

# G-test critical value at p = 0.001.
_MIN_G_STATISTIC = 10.83
_L1_PENALTY = 0.5
_COORDINATE_DESCENT_PASSES = 40

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)
# UTF-8 byte patterns for the General Punctuation block and the Latin-1 symbols U+00A0 to U+00BF.
_MULTIBYTE_PUNCTUATION = ((0xE2, 0x80, 0x81, 3), (0xC2, 0xA0, 0xBF, 2))


class TermMatrix(NamedTuple):
    """Sparse feature matrix for `n_texts` texts in COO format. Term t has features 2t and 2t + 1."""

    rows: np.ndarray
    features: np.ndarray
    terms: pa.Array
    n_texts: int
    lexicon: Mapping[str, str]


class CategoryClassifier(NamedTuple):
    """Logistic model for one category, over term features and earlier predictions in the chain."""

    features: np.ndarray
    feature_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def predict(self, matrix: TermMatrix, earlier_probs: np.ndarray) -> np.ndarray:
        """Return each text's probability, given the probabilities of the preceding categories."""
        weights = np.zeros(2 * len(matrix.terms), np.float32)
        weights[self.features] = self.feature_weights
        entry_weights = weights[matrix.features]
        nonzero = np.flatnonzero(entry_weights)
        term_logits = np.bincount(
            matrix.rows[nonzero], entry_weights[nonzero], matrix.n_texts
        )
        return sigmoid(
            term_logits + (earlier_probs * self.earlier_weights).sum(axis=1) + self.bias
        )


class ClassifierChain(NamedTuple):
    """One classifier per category, in chain order, with the terms used by any of them."""

    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]
    terms: pa.Array
    lexicon: Mapping[str, str]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with shape (texts, categories)."""
        matrix = build_term_matrix(texts, self.lexicon, self.terms)
        probabilities = np.empty((len(texts), len(self.links)))
        for index, classifier in enumerate(self.links):
            probabilities[:, index] = classifier.predict(
                matrix, probabilities[:, :index]
            )
        return probabilities


def build_term_matrix(
    texts: pa.Array,
    lexicon: Mapping[str, str] | None = None,
    terms: pa.Array | None = None,
) -> TermMatrix:
    """Build the feature matrix for `terms`, or for all terms in `texts` if omitted.

    Texts are split on whitespace and punctuation. `lexicon` maps lowercase words to family names.
    """
    lexicon = lexicon or {}
    rows, word_ids, vocabulary = split_words(_replace_punctuation(texts))
    form_groups = [
        _lookup_word_families(vocabulary, lexicon),
        vocabulary,
        *(_stem_words(vocabulary, length) for length in _STEM_BYTES),
    ]
    forms = pa.concat_arrays(form_groups)
    terms = forms.drop_null().unique() if terms is None else terms
    form_to_term = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    frequency_thresholds = np.maximum(
        2, _FREQUENT_SHARE * np.bincount(rows, minlength=len(texts))
    )

    coordinates = []
    for word_to_term in np.split(form_to_term, len(form_groups)):
        term_ids = word_to_term[word_ids]
        is_known = term_ids >= 0
        pairs = rows[is_known] << 32
        pairs |= term_ids[is_known]
        pairs.sort()
        starts = np.flatnonzero(change_mask(pairs))
        term, row = pairs[starts].view("<i4").reshape(-1, 2).T
        is_frequent = np.diff(starts, append=len(pairs)) >= frequency_thresholds[row]
        coordinates += [
            np.stack([row, 2 * term]),
            np.stack([row[is_frequent], 2 * term[is_frequent] + 1]),
        ]
    return TermMatrix(*np.hstack(coordinates), terms, len(texts), lexicon)


def fit_chain(
    matrix: TermMatrix,
    labels: np.ndarray,
    categories: Sequence[str],
    n_folds: int,
    max_features: int,
) -> ClassifierChain:
    """Fit one classifier per column of `labels`, where NaN marks a missing label.

    Each classifier trains on out-of-fold predictions for the preceding categories. These are as
    uncertain as predictions on unseen texts, which prevents the classifier from overweighting them.
    """
    earlier_probs = np.empty((matrix.n_texts, 0))
    classifiers = []
    for target in labels.T:
        classifiers.append(
            _fit_category_classifier(matrix, earlier_probs, target, max_features)
        )
        if len(classifiers) < len(categories):
            oof_probs = predict_out_of_fold(
                matrix, earlier_probs, target, n_folds, max_features
            )
            earlier_probs = np.column_stack([earlier_probs, oof_probs])
    used_terms = np.unique(
        np.concatenate([classifier.features // 2 for classifier in classifiers])
    )
    reindexed = (
        classifier._replace(
            features=2 * used_terms.searchsorted(classifier.features // 2)
            + classifier.features % 2
        )
        for classifier in classifiers
    )
    return ClassifierChain(
        tuple(categories),
        tuple(reindexed),
        matrix.terms.take(used_terms),
        matrix.lexicon,
    )


def predict_out_of_fold(
    matrix: TermMatrix,
    earlier_probs: np.ndarray,
    target: np.ndarray,
    n_folds: int,
    max_features: int,
) -> np.ndarray:
    """Return each text's probability, using only the other folds to select features and fit."""
    probabilities = np.empty(matrix.n_texts)
    for fold in range(n_folds):
        is_held_out = np.arange(matrix.n_texts) % n_folds == fold
        classifier = _fit_category_classifier(
            matrix, earlier_probs, np.where(is_held_out, np.nan, target), max_features
        )
        probabilities[is_held_out] = classifier.predict(matrix, earlier_probs)[
            is_held_out
        ]
    return probabilities


def _replace_punctuation(texts: pa.Array) -> pa.Array:
    offsets, data = unpack_binary_array(texts)
    cleaned = np.frombuffer(bytearray(data).translate(_PUNCTUATION_TO_SPACE), np.uint8)
    for lead_byte, second_min, second_max, length in _MULTIBYTE_PUNCTUATION:
        starts = np.flatnonzero(data[: 1 - length] == lead_byte)
        starts = starts[
            (data[starts + 1] >= second_min) & (data[starts + 1] <= second_max)
        ]
        cleaned[starts[:, None] + np.arange(length)] = 0x20
    return binary_array(offsets, cleaned)


def _stem_words(words: pa.Array, length: int) -> pa.Array:
    """Return each word's first `length` bytes plus an asterisk, or null if the word is shorter."""
    suffix, separator = (pa.scalar(value, words.type) for value in (b"*", b""))
    stems = pc.binary_join_element_wise(
        pc.binary_slice(words, 0, length), suffix, separator
    )
    return pc.if_else(byte_lengths(words) >= length, stems, None)


def _lookup_word_families(words: pa.Array, lexicon: Mapping[str, str]) -> pa.Array:
    """Return each word's family, bracketed to avoid colliding with words, or null if it has none."""
    families = pa.array([f"[{family}]" for family in lexicon.values()], words.type)
    return families.take(pc.index_in(words, pa.array(list(lexicon), words.type)))


def _fit_category_classifier(
    matrix: TermMatrix, earlier_probs: np.ndarray, target: np.ndarray, max_features: int
) -> CategoryClassifier:
    n_positive = (target == 1).sum()
    n_negative = (target == 0).sum()
    if not (n_positive and n_negative):
        bias = np.log((n_positive + 0.5) / (n_negative + 1))
        return CategoryClassifier(
            np.empty(0, np.int64), np.empty(0), np.zeros(earlier_probs.shape[1]), bias
        )

    features = _select_features(matrix, target, max_features)
    is_labelled = np.isfinite(target)
    is_selected = np.zeros(2 * len(matrix.terms), bool)
    is_selected[features] = True
    entries = np.flatnonzero(is_selected[matrix.features])
    entries = entries[is_labelled[matrix.rows[entries]]]
    entries = entries[np.argsort(matrix.features[entries], kind="stable")]
    rows_by_feature = np.split(
        matrix.rows[entries], matrix.features[entries].searchsorted(features)
    )[1:]

    labelled_rows = np.flatnonzero(is_labelled)
    columns = [(rows, 1.0) for rows in (labelled_rows, *rows_by_feature)]
    columns += [
        (labelled_rows, probabilities[is_labelled]) for probabilities in earlier_probs.T
    ]
    bias, feature_weights, earlier_weights = np.split(
        _fit_logistic(columns, target), [1, 1 + len(features)]
    )
    return CategoryClassifier(
        features[feature_weights != 0],
        feature_weights[feature_weights != 0],
        earlier_weights,
        bias[0],
    )


def _select_features(
    matrix: TermMatrix, target: np.ndarray, max_features: int
) -> np.ndarray:
    """Select the features most significantly overrepresented in positive texts, using a G-test.

    Negatively correlated features are excluded so benign words cannot outweigh a positive signal.
    """
    pos_counts, neg_counts = np.zeros((2, 2 * len(matrix.terms)), np.int64)
    np.add.at(pos_counts, matrix.features[(target == 1)[matrix.rows]], 1)
    np.add.at(neg_counts, matrix.features[(target == 0)[matrix.rows]], 1)
    base_rate = np.nanmean(target)
    features = np.flatnonzero(pos_counts > base_rate * (pos_counts + neg_counts))
    pos_counts = pos_counts[features]
    neg_counts = neg_counts[features]
    total = pos_counts + neg_counts
    g_statistic = 2 * pos_counts * np.log(pos_counts / (total * base_rate))
    g_statistic += (
        2 * neg_counts * np.log(np.maximum(neg_counts, 1) / (total * (1 - base_rate)))
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:max_features]
    return np.sort(features[top_indices[g_statistic[top_indices] >= _MIN_G_STATISTIC]])


def _fit_logistic(
    columns: Sequence[tuple[np.ndarray, np.ndarray | float]], target: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on sparse (rows, values) columns by Newton coordinate descent.

    All weights except the first (the bias) are L1-regularized, so most stay at 0. Each pass skips
    zero weights whose gradient magnitude does not exceed the penalty.
    """
    weights = np.zeros(len(columns))
    logits = np.zeros(len(target))
    all_rows = np.concatenate([rows for rows, _ in columns])
    all_values = np.concatenate(
        [np.broadcast_to(values, len(rows)) for rows, values in columns]
    )
    column_ids = np.repeat(np.arange(len(columns)), [len(rows) for rows, _ in columns])
    for _ in range(_COORDINATE_DESCENT_PASSES):
        gradients = np.bincount(
            column_ids, (sigmoid(logits) - target)[all_rows] * all_values
        )
        active = (
            np.flatnonzero(((weights != 0) | (np.abs(gradients) > _L1_PENALTY))[1:]) + 1
        )
        for index in (0, *active):
            rows, values = columns[index]
            predicted = sigmoid(logits[rows])
            curvature = (predicted * (1 - predicted) * values**2).sum() + 1e-6
            new_weight = (
                weights[index] - ((predicted - target[rows]) * values).sum() / curvature
            )
            shrinkage = _L1_PENALTY / curvature if index else 0.0
            new_weight -= min(max(new_weight, -shrinkage), shrinkage)
            new_weight = min(max(new_weight, weights[index] - 1), weights[index] + 1)
            logits[rows] += (new_weight - weights[index]) * values
            weights[index] = new_weight
    return weights
