"""Made-up rows shared by the corpus tests: odd texts, and copies with small edits."""

from __future__ import annotations

import random

ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "  two  words ", "a b c d e", "A\tb\x0bC\x0cd\re", "É é É  x", "x" * 5000,
    "same line here\nsame line here\n\nsame line here", "one two three four five six seven eight " * 6,
    "# $ % & | < > *\n", "emoji 😀 text 😀\r\nnext", "tail space ", "\u0000 nul \u001c sep",
]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" + (".\n" if rng.random() < 0.05 else "") for _ in range(words))


def edited(text: str, seed: int, share: float) -> str:
    rng = random.Random(seed)
    return " ".join(f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split(" "))


def corpus(seed: int = 1) -> list[tuple[int, str | None]]:
    """Odd texts, exact copies, near copies of several degrees and unrelated prose."""
    texts = list(ODD_TEXTS) + [prose(seed + i, 30 + 17 * i) for i in range(12)]
    for i in range(6):
        base = prose(100 + seed + i, 120)
        texts += [base, base] + [edited(base, k, 0.004 * k) for k in range(12)]
    order = list(range(len(texts)))
    random.Random(seed).shuffle(order)
    return [(3 * i + 1, texts[k]) for i, k in enumerate(order)]


def table(spark, rows, clash: str = "n_words"):
    """``documents`` rows with an extra column named like one that operators make."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "extra") for i, t in rows],
                                 f"doc_id long, text string, lang string, source string, n_chars long, {clash} string")
