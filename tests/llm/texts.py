"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def random_text(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = random_text(1, (seed, index)) + "x"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows).coalesce(2)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))


def make_shingles(words: list[str], width: int) -> frozenset:
    width = min(width, len(words))
    return frozenset(zip(*(words[start:] for start in range(width))))


def is_similar(left: frozenset, right: frozenset, min_jaccard_pct: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= min_jaccard_pct * (
        len(left) + len(right) - overlap
    )


def build_adjacency(nodes: Iterable[Hashable], has_edge: Callable) -> dict:
    adjacency = {node: set() for node in nodes}
    for left, right in combinations(adjacency, 2):
        if has_edge(left, right):
            adjacency[left].add(right)
            adjacency[right].add(left)
    return adjacency


def find_component_roots(adjacency: dict) -> dict:
    roots = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
