"""Small document tables made up for the tests, with odd rows on purpose."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, score string, text_key string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdeéilnorst", k=chosen.randint(2, 8))) for _ in range(n)) + "."


def edited(text: str, every: int, seed: int) -> str:
    """The text with every so manieth word replaced."""
    return " ".join(f"w{seed}x{i}" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def odd_rows() -> list[tuple]:
    """Nulls, blanks, repeated rows and ids, copies, near copies, and one long text."""
    base, long = prose(1, 200), prose(2, 30_000)
    texts = [None, "", " \n\t", "One", "one", "two words", base, base, base.upper(), long, long + " end"]
    texts += [edited(base, k, k) for k in (20, 40, 60, 80, 120)] + [edited(base, 25, s) for s in range(8)]
    texts += [prose(s, s) for s in range(3, 40)]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[6], rows[3], (6, "another text under a used id", None, None, None), (None, base, "s1", None, None)]
