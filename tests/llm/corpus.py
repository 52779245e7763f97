"""Small made-up tables with odd rows, and plain Python versions of what the operators compute."""

from __future__ import annotations

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, n_lines string"


def lower(text: str | None) -> str:
    return (text or "").translate(LETTERS)


def texts(seed: int = 1) -> list[tuple]:
    """Documents with copies, near-copies, shared lines, repeated rows and ids, NULLs, and empty and long texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeÉß") for _ in range(draw.randint(1, 4)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared = [line(12) for _ in range(3)]
    rows = []
    for k in range(60):
        rows.append((k, "\n".join([line(draw.randint(1, 40)), draw.choice(shared), line(5)]), "x"))
    for k in range(60, 100):
        words = rows[k % 4][1].split(" ")
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = word()
        rows.append((k, " ".join(words).upper() if k % 2 else " ".join(words), "x"))
    odd = [(None, shared[0], None), (None, None, None), (100, None, "y"), (101, "", "y"), (102, " \n\t\n", "y"), (103, line(5000), "y"), (5, rows[5][1], "x"), (5, "other text", "x"), (104, "one", "y"), (105, "ONE", "y")]
    return rows + odd
