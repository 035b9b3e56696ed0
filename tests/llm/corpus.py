"""Synthetic documents and pure-Python reference implementations for the corpus operators."""

import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.runtime.literals import create_literal_df

# Column names that collide with those the operators use internally.
CLASHING_NAMES = (
    "document _document score kept size words item line rows n_tokens host".split()
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text in which lower-numbered words are more frequent."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words with words unique to the seed and position."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "?!"),
    (5, "One row, said twice over."),
    (5, "One row, said twice over."),
    (6, "An id with one text"),
    (6, "and the same id with quite another"),
    (None, "A text that has no id at all"),
    (None, "Ünïcödé 文字 🙂 without one either"),
    (7, generate_text(7, 120_000)),
    (8, "x" * 70_000),
]


def make_documents(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    df = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    extra_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    return df.withColumns({**extra_columns, "lang": F.lit(None).cast("string")})


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def shingle_bag(text: str | None) -> Counter:
    tokens = words(text)
    if not tokens:
        return Counter([text or ""])
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> Fraction:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return Fraction(intersection, left.total() + right.total() - intersection)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
