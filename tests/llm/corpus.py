"""Small tables with the rows that break careless code: nulls, empty and long texts, repeats, clashing columns."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, doc string, id int, key string, row_key int, size int, shard int, score double"
EXTRA = ("x", 1, "k", 2, 3, 4, 0.5)


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def frame(spark, rows):
    """Documents of (doc_id, text) or (doc_id, text, lang), with extra columns named like internal ones."""
    return spark.createDataFrame([(*r, *[None] * (3 - len(r)), *EXTRA) for r in rows], COLUMNS)


def odd_rows():
    """Documents with copies, near copies, shared passages, nulls, repeated rows and one long text."""
    base, shared = prose(1, 120), prose(2, 40)
    return [
        (1, base), (2, base.upper()), (3, base + " tail"), (4, prose(3, 30) + " " + shared), (5, shared + " " + prose(4, 30)),
        (6, None), (7, ""), (8, "  \n\t "), (9, "word"), (10, "two words"), (11, "Äé ß 日本 𝄞"), (12, "ab " * 200),
        (13, prose(5, 20000)), (14, "ABC é"), (15, "abc É"), (None, prose(6, 50)), (16, prose(7, 60)), (16, prose(7, 60)),
    ]
