"""Detect license text in documents by diagonal voting, using only DataFrame functions.

Document word k-grams are joined to template k-grams on their hash. Each hit votes for a diagonal:
its document position minus its template position. An exact copy puts all votes on one diagonal,
and each inserted or deleted word shifts later hits to an adjacent one. Nearby diagonals are merged
into a span, and spans with enough votes are verified by word-level edit distance to the template.

Matching shuffles only hits, never texts: each span is reconstructed from its hits, whose words were
compared in the join. Words outside any hit count as mismatches, so similarity is never overstated.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.llm.columns import left_join_by_key, document_key, json_literal
from skywake.llm.license_texts import TEMPLATES, Template

# A word is a run of ASCII letters, digits and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Caps the broadcast at roughly 30 MB of k-grams.
MAX_TEMPLATE_WORDS = 250_000

# Encode each distinct template word as one character to compute word-level edit distance.
_FIRST_SYMBOL = 0x10000
_UNKNOWN_WORD_SYMBOL = "?"


def with_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Add a `licenses` column with all verified spans in each text, ordered by position.

    Each span has zero-based `first_word` and `last_word` positions, its `template` index and
    `label`, and a `similarity`. Matching ignores ASCII case and punctuation. Diagonals up to
    `max_drift` apart are merged, capped at the number of edits the template allows.

    Null and empty texts have no spans. Each row gets the spans of its own text, even if ids are
    null or duplicated. Empty input produces empty output.
    """
    templates_df = _build_template_table(docs_df.sparkSession, templates, k)
    template_grams_df = _explode_ngrams(templates_df, k, "template", "symbols").select(
        "hash",
        "template",
        F.col("gram").alias("template_gram"),
        F.col("position").alias("template_position"),
        F.substring("symbols", F.col("position") + 1, k).alias("symbols"),
    )
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercase_text, F.lit(LICENSE_WORD_PATTERN), 0)
    join_key = document_key()
    hits_df = (
        _explode_ngrams(
            docs_df.select(*alias_columns(**join_key, words=words)), k, *join_key
        ).join(F.broadcast(template_grams_df), "hash")
        # Avoid a plain equality: Spark would add the words to the join key probed for every gram.
        .filter(F.array_contains(F.array("gram"), F.col("template_gram")))
    )
    spans_df = _verify_spans(
        _merge_diagonals(hits_df, templates_df.drop("words"), max_drift), k
    )
    span = F.struct("first_word", "last_word", "template", "label", "similarity")
    licenses_df = spans_df.groupBy(*join_key).agg(
        F.sort_array(F.collect_list(span)).alias("licenses")
    )
    return left_join_by_key(docs_df, join_key, licenses_df).withColumn(
        "licenses", F.coalesce("licenses", F.array())
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    rows = []
    for index, (label, text, min_similarity) in enumerate(templates):
        words = re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())
        if len(words) < k:
            raise ValueError(f"the template {text!r} has fewer than {k} words")
        word_to_symbol = {
            word: chr(_FIRST_SYMBOL + position) for position, word in enumerate(words)
        }
        rows.append(
            {
                "template": index,
                "label": label,
                "min_similarity": min_similarity,
                "words": words,
                "symbols": "".join(map(word_to_symbol.get, words)),
            }
        )
    if sum(len(row["words"]) for row in rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_WORDS} template words at a time"
        )
    schema = "template int, label string, min_similarity double, words array<string>, symbols string"
    return spark.range(1, numPartitions=1).select(
        F.inline(json_literal(rows, f"array<struct<{schema}>>"))
    )


def _explode_ngrams(df: DataFrame, k: int, *passthrough_cols: str) -> DataFrame:
    """Explode `words` into one row per k-gram, with `position`, `gram` and `hash` columns."""
    n_grams = F.greatest(F.size("words") - k + 1, F.lit(0))
    shifted = [
        F.slice("words", shift + 1, n_grams).alias(f"word{shift}") for shift in range(k)
    ]
    grams_df = df.select(
        *passthrough_cols,
        F.posexplode(F.arrays_zip(*shifted)).alias("position", "gram"),
    )
    return grams_df.withColumn("hash", F.xxhash64("gram"))


def _merge_diagonals(
    hits_df: DataFrame, templates_df: DataFrame, max_drift: int
) -> DataFrame:
    """Merge nearby diagonals into bands and collect each band's `hits` in text order."""
    group_cols = [*document_key(), "template"]
    diagonal = F.col("position") - F.col("template_position")
    diagonals_df = hits_df.groupBy(*group_cols, diagonal.alias("diagonal")).agg(
        F.collect_set(F.struct("position", "symbols")).alias("hits")
    )
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    drift = F.least(
        F.lit(max_drift), (1 - F.col("min_similarity")) * F.length("symbols")
    )
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    return (
        diagonals_df.join(
            F.broadcast(templates_df.select("template", drift.alias("drift"))),
            "template",
        )
        .withColumn("apart", is_new_band)
        .withColumn("band", F.count_if("apart").over(window))
        .groupBy(*group_cols, "band")
        .agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
        .join(F.broadcast(templates_df), "template")
    )


def _verify_spans(bands_df: DataFrame, k: int) -> DataFrame:
    hits = F.col("hits")
    template_length = F.length("symbols")

    def pad_hit_symbols(hit: Column, index: Column) -> Column:
        """Pad or truncate a hit's symbols to end where the next hit starts."""
        width = F.coalesce(
            F.get(hits, index + 1)["position"] - hit["position"], F.lit(k)
        )
        return F.rpad(hit["symbols"], width, F.lit(_UNKNOWN_WORD_SYMBOL))

    distance = F.levenshtein("spelled", "symbols")
    max_length = F.greatest(template_length, F.length("spelled"))
    return (
        bands_df.filter(F.size(hits) * k / template_length >= F.col("min_similarity"))
        .withColumn("spelled", F.array_join(F.transform(hits, pad_hit_symbols), ""))
        .withColumn("similarity", (max_length - distance) / max_length)
        .filter("similarity >= min_similarity")
        .withColumn("first_word", hits[0]["position"].cast("long"))
        .withColumn(
            "last_word", F.element_at(hits, -1)["position"].cast("long") + k - 1
        )
    )
