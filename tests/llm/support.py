"""Helpers for building small test corpora. All texts, conversations and pages in this directory are synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def words(seed: int, n: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)]


def prose(seed: int, n: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(seed, n, syllables))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with unique placeholder tokens."""
    positions = set(positions)
    return " ".join(
        f"other{tag}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    components: dict[int, int] = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
