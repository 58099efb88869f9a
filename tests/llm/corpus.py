"""Synthetic documents and naive reference implementations of the corpus operators."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, groupby

from trackloom.session import create_small_dataframe

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "position",
    "size",
    "digest",
    "spans",
    "words",
    "place",
    "best",
    "a.b",
)

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t"),
    (None, "a row without an id"),
    (-4, "said twice"),
    (-4, "said twice"),
]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words. Texts with different seeds have no long common substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, positions, seed: int = 0) -> str:
    return " ".join(
        f"x{seed}y{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def make_documents_df(
    spark, rows, extra_columns: tuple[str, ...] = CONFLICTING_COLUMNS
):
    """Build a multi-partition DataFrame from `(doc_id, text)` rows and add the extra columns."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def to_multiset(rows) -> Counter:
    return Counter(tuple(row) for row in rows)


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_near_duplicates(rows) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    components = reference_connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingle_set), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


def reference_repeats(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal spans covered by repeated substrings, by counting every window of `length` bytes."""
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    spans = []
    for text in texts:
        starts = [
            start
            for start in range(len(text) - length + 1)
            if window_counts[text[start : start + length]] > 1
        ]
        spans.append(merged((start, start + length) for start in starts))
    return spans


def merged(stretches) -> list[tuple[int, int]]:
    spans = []
    for start, end in sorted(stretches):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def group_rows_by(rows, field: str) -> dict:
    sorted_rows = sorted(rows, key=lambda row: row[field])
    return {
        value: list(group)
        for value, group in groupby(sorted_rows, lambda row: row[field])
    }
