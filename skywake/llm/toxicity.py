"""Score documents for categories of toxicity with a classifier chain."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from skywake.functions import ColumnOrName
from skywake.llm.chains import ClassifierChain, TermMatrix, fit_chain, build_term_matrix
from skywake.llm.tasks import apply_kernel, text_bytes
from skywake.llm.training import MAX_EXAMPLE_BYTES, MAX_EXAMPLES, sample_examples

# Common English keywords per abuse category. Each category's weight is learned from the labels.
CATEGORY_KEYWORDS = {
    "insult": "clown dumb fool idiot idiots ignorant imbecile jerk loser moron stupid ugly",
    "degradation": "disgusting filth garbage pathetic scum subhuman trash vermin worthless",
    "obscenity": "asshole bastard bitch bullshit crap damn fuck fucking piss shit",
    "threat": "destroy hurt kill murder punch shoot stab strangle",
}


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, str] | None = None,
    folds: int = 5,
    max_features: int = 2_000,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> ClassifierChain:
    """Train a classifier chain on the binary `categories` columns of `labels`.

    Each category is predicted from the text's words and the preceding categories.

    When only an overall label exists, `cues` prepends finer-grained categories to the chain: an
    example is positive for one if it is positive for the last of `categories` and contains one of
    the space-separated keywords. A category's keywords also share a feature, so rare ones benefit
    from examples of the others. Each classifier still selects up to `max_features` features of its
    own from the data.

    The chain is fitted on a sample from `sample_examples`, bounded by `max_examples` and
    `max_bytes`. A null label excludes the row for that category only. A category missing either
    class gets a constant prediction, which is below 0.5 if it has no positive examples.
    """
    if folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    cues = cues or {}
    texts, sample_labels = sample_examples(
        docs, labels, categories, max_examples, max_bytes
    )
    lexicon = {
        word: category for category, words in cues.items() for word in words.split()
    }
    matrix = build_term_matrix(texts, lexicon)
    derived_labels = [
        sample_labels[:, -1] * _contains_any(matrix, words.split())
        for words in cues.values()
    ]
    targets = np.column_stack([*derived_labels, sample_labels])
    return fit_chain(matrix, targets, [*cues, *categories], folds, max_features)


def toxicity_scores(chain: ClassifierChain, text: ColumnOrName = "text") -> Column:
    """Return a struct column of per-category probabilities, based only on the full text's words.

    Null is scored as an empty text, and identical texts get identical scores. As a column
    expression, it needs no shuffle and preserves ids, duplicate rows, other columns and empty input.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(chain.predict(texts).T), list(chain.categories)
        )

    schema = StructType([StructField(name, DoubleType()) for name in chain.categories])
    return apply_kernel(kernel, text_bytes(text), schema)


def _contains_any(matrix: TermMatrix, words: list[str]) -> np.ndarray:
    is_keyword = pc.is_in(matrix.terms, pa.array(words, pa.large_binary()))
    is_match = is_keyword.to_numpy(zero_copy_only=False).repeat(2)[matrix.features]
    return np.bincount(matrix.rows[is_match], minlength=matrix.n_texts) > 0
