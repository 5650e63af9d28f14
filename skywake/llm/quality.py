"""Classify document quality with a byte-level convolutional network."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from skywake.functions import ColumnOrName
from skywake.llm import convnet
from skywake.llm.tasks import apply_kernel, text_bytes
from skywake.llm.training import MAX_EXAMPLE_BYTES, MAX_EXAMPLES, sample_examples


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    steps: int = 600,
    seed: int = 0,
) -> convnet.Weights:
    """Train a text classifier on the 0/1 `label_col` of `labels`, joined to `docs` on `doc_id`.

    The network (about 130 kB) is fitted on a sample from `sample_examples`, limited by
    `max_examples` and `max_bytes`. If the sample is missing a class, the model predicts the
    smoothed positive rate for every text, which is 0.5 when there are no labels.
    """
    examples = sample_examples(docs, labels, [label_col], max_examples, max_bytes)
    return convnet.train(examples.texts, examples.labels[:, 0], steps, seed)


def quality_score(model: convnet.Weights, text: ColumnOrName = "text") -> Column:
    """Return the probability of label 1, using all of the text's bytes and no other features.

    Null text is scored as an empty string, and identical texts get identical scores. As a column
    expression, it needs no shuffle and preserves ids, duplicate rows, other columns and empty
    tables.
    """
    return apply_kernel(
        lambda texts: pa.array(convnet.predict(model, texts)),
        text_bytes(text),
        "double",
    )
