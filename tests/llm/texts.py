"""Helpers for small test corpora. All texts, including junk and abusive ones, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ren tu sa vor el di pan é ßu or ne the ing".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "It's  two,\u00a0three \u2003 \n\n 4 ",
    "naïve Ünïcode 漢字かな 🙂🙂 \x00\x1c\x85 İK",
    "<|endoftext|> stands in this text",
]

# Intermediate and output column names used by the operators, for testing name collisions.
COLLIDING_COLUMNS = """
    doc variant _doc _variant _fields key _key place _place line token probe tile hash position
    fingerprint first own count origin _origin draw _size ids words template label licenses
    REMOVED_LINES token_ids decoded copies copy target source_size score shard dimensions
""".split()


def make_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, and null, extreme and duplicate IDs.

    IDs from 0 to 9,999 are left unused.
    """
    duplicate_row = (20_000, make_random_text(rng, 30))
    return [
        *enumerate(EDGE_CASE_TEXTS, start=10_000),
        (2**62, make_random_text(rng, 40_000)),
        (-5, make_random_text(rng, 12)),
        (None, make_random_text(rng, 20)),
        duplicate_row,
        duplicate_row,
        (20_001, make_random_text(rng, 15)),
        (20_001, make_random_text(rng, 16)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame with extra columns to test collisions."""
    rows = list(rows)
    ids, texts = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(("i8", "str"))
    )
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )
    extra_columns = [f"'mine' AS `{name}`" for name in (*COLLIDING_COLUMNS, "with.dot")]
    return docs.selectExpr("*", *extra_columns, "map(1, 2) AS unordered")


def to_utf8_array(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.large_binary())


def assert_columns_preserved(result: DataFrame, *added_columns: str) -> None:
    """Assert that the result has exactly the `make_documents_df` columns plus `added_columns`.

    An added column replaces any input column with the same name, ignoring case.
    """
    passthrough_columns = [
        name
        for name in (*COLLIDING_COLUMNS, "with.dot")
        if name.lower() not in added_columns
    ]
    assert sorted(result.columns) == sorted(
        ["doc_id", "text", "unordered", *passthrough_columns, *added_columns]
    )


def assert_native_plan(result: DataFrame, capsys) -> None:
    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Pandas", "InArrow", "Cartesian", "Nested")
    )
