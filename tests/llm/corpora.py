"""Synthetic documents and pure-Python helpers shared by the brute-force reference implementations."""

import random
import re
from collections.abc import Iterable

from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("source", "string")
    .add("n_chars", "long")
)

# Names that collide with the operators' internal columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "spans",
    "copies",
    "size",
    "fingerprint",
    "ids",
    "lot",
    "kept",
    "node",
    "_piece",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate random words interspersed with English stop words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return " ".join(
        rng.choice(("the", "of", "and")) if i % 4 == 1 else word
        for i, word in enumerate(words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"x{rng.randrange(1000)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


# Covers null and duplicate ids; null, blank and very long texts; null sources; and exact duplicate rows.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n", None),
    (None, generate_text(1), None),
    (None, generate_text(2), "b"),
    (4, generate_text(2), "b"),
    (5, generate_text(3), "b"),
    (5, generate_text(3), "b"),
    (6, generate_text(4), ""),
    (6, generate_text(5), "a"),
    (-7, generate_text(6, 30_000), "a"),
    (8, "😀 ሰላም \u00a0 \x00", "é"),
    (None, None, None),
]


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{i} for i in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for i in merged:
                components[i] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
