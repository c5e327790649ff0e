from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from immoflow.llm.collocations import collocations
from tests.llm.rows import ODD_TEXTS, prose, table


def plain(rows, least, longest, share, best):
    """The same, by counting every phrase in plain Python."""
    f, n = {}, Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", low):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    f.setdefault(lang or "und", Counter())[tuple(words[i: i + k])] += 1
    out = []
    for lang, counts in f.items():
        chosen = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in chosen.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i: i + k]] = max(a, inside.get(p[i: i + k], 0))
        found = []
        for p, a in chosen.items():
            if 100 * inside.get(p, 0) >= share * a:
                continue
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, le, r, n[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(found)[:best])]
    return sorted(out)


def rows():
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(prose(i, 200, 30) for i in range(20)), "New York, new york; NEW YORK " * 9, "É a É a É a a a a a", "x y z w v u t " * 12]
    return [(rng.choice(["en", "fr", None]), t) for t in texts for _ in range(2)]


def test_equals_plain_counting(spark):
    made = rows()
    docs = spark.createDataFrame([(t, lang, "x") for lang, t in made], "text string, lang string, phrase string").repartition(3)
    for least, longest, share, best in [(5, 5, 100, 2000), (8, 4, 60, 7)]:
        got = collocations(docs, least, longest, share, best).collect()
        assert sorted(tuple(r) for r in got) == plain(made, least, longest, share, best)


def test_products_beyond_64_bits(spark):
    score = "(cast(1000 as decimal(4)) * cast({0} as decimal(16)) * cast({1} as decimal(16))) div (cast({2} as decimal(18)) * cast({3} as decimal(18)))"
    a, n, l, r = 3_000_000_000_019, 9_000_000_000_000_007, 3_100_000_000_000, 3_000_000_000_021
    assert spark.range(1).select(F.expr(score.format(a, n, l, r))).first()[0] == 1000 * a * n // (l * r)


def test_empty_table(spark):
    assert collocations(table(spark, [(1, "a b")]).where(F.lit(False))).count() == 0
    assert collocations(table(spark, [(1, None), (2, " .")])).count() == 0
