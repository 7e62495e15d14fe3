"""Small invented corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

WORDS = "ba be bi bo bu da de di do du ka ke ki ko ku é ß 漢 a- 12".split()


def invented_texts(seed: int, count: int = 60) -> list[tuple[int | None, str | None]]:
    """Made-up documents that share passages, copies, repeats, nulls and empty texts."""
    draw = random.Random(seed)
    sentence = lambda n: " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))
    shared = [sentence(draw.randint(15, 60)) for _ in range(6)] + ["ba" * 70, "x " * 45]
    rows: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (902, " \t\n"), (903, "ba")]
    for i in range(count):
        parts = [sentence(draw.randint(0, 40)) for _ in range(3)]
        for _ in range(draw.randint(0, 3)):
            parts.insert(draw.randint(0, len(parts)), draw.choice(shared))
        rows.append((i, draw.choice([" ", "\n", "  "]).join(parts)))
    rows += [(1000 + i, rows[10 + i % 3][1]) for i in range(9)]
    draw.shuffle(rows)
    return rows
