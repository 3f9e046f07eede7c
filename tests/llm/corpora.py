"""Small synthetic test corpora, generated from random syllables with edge-case rows mixed in."""

from __future__ import annotations

import random

from skillharbor.runtime import create_local_dataframe, materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for their intermediate columns.
CLASHING_COLUMN_NAMES = "doc version _doc bytes words node root size copies origin score spans best matches host part".split()
SYLLABLES = {
    "aa": "ka ki ku ke ko sa shi su ta chi tsu na ni mo ya".split(),
    "bb": "der ung sch ein lich keit ach ver ber pf tz ü ö".split(),
    "cc": "eau oi ment que elle ier ç è é tre eux ou ai".split(),
}


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, lang: str = "aa") -> str:
    return " ".join(words(rng, count, lang))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{rng.getrandbits(32)}"
    return " ".join(tokens)


def table(spark, rows, schema: str):
    """Materialize rows as a multi-file table, adding columns whose names collide with intermediate columns."""
    df = create_local_dataframe(spark, rows, schema)
    extra_columns = [
        f"'extra' as {name}" for name in CLASHING_COLUMN_NAMES if name not in df.columns
    ]
    return materialize(df.selectExpr("*", *extra_columns).repartition(3))


def documents(spark, rows):
    """Build a documents table from (doc_id, text) tuples, optionally followed by lang and source."""
    return table(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENT_SCHEMA
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_component_ids(ids: list, edges) -> list:
    """Return the minimum non-null ID in each node's connected component. Edges are pairs of indices into ``ids``."""
    labels = list(range(len(ids)))
    for src, dst in edges:
        src_label, dst_label = labels[src], labels[dst]
        if src_label != dst_label:
            labels = [src_label if label == dst_label else label for label in labels]
    return [
        min(
            (
                node_id
                for node_id, node_label in zip(ids, labels)
                if node_label == label and node_id is not None
            ),
            default=None,
        )
        for label in labels
    ]
