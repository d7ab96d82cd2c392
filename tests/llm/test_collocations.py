"""Collocations against plain counts of all phrases, on texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stratus.llm import quotient_filter
from stratus.llm.collocations import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _plain(rows, least, longest, top, percent):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * inside[p] < percent * a:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.mark.parametrize(("least", "top", "percent"), [(5, 2000, 100), (3, 7, 80), (10_000, 5, 100)])
def test_matches_plain_counts(spark, least, top, percent):
    dice = random.Random(4)
    words, gaps = ["The", "of", "Ü", "wörld", "x", "y", "zed"], [" ", " ", "  ", "\t", "\n", ",", "."]
    rows = [(dice.choice(["en", "fr", None]), "".join(dice.choice(words) + dice.choice(gaps) for _ in range(dice.choice((0, 3, 50))))) for _ in range(200)]
    rows += [(None, None), ("de", ""), ("und", "of the of the"), ("x" * 50, "once"), rows[2], rows[2]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int").repartition(3)
    assert sorted(tuple(r) for r in collocations(docs, least, top=top, covered_percent=percent).collect()) == _plain(rows, least, 5, top, percent)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize(("length", "bits", "range_bits"), [(2, 8, 0), (2, 32, 5), (3, 17, 3), (4, 21, 4), (5, 32, 9)])
def test_filters_lose_nothing(length, bits, range_bits):
    dice = np.random.default_rng(1)
    ids = [dice.integers(0, 1 << bits, 3000) >> (bits - 3 if k else 0) for k in range(length)]
    want = Counter(zip(*(i.tolist() for i in ids), strict=True))
    keys = quotient_filter.permuted(quotient_filter.packed(ids, bits), 2 * bits)
    shards = [quotient_filter.build([k[half::2] for k in keys], 2 * bits, range_bits) for half in range(2)]
    by_range = defaultdict(list)
    for f in (f for shard in shards for f in shard):
        by_range[f["range"]].append(f)
    got = {}
    for filters in by_range.values():
        parts, times = quotient_filter.merge(filters, 2 * bits, range_bits)
        back = quotient_filter.unpacked(quotient_filter.restored(parts, 2 * bits), length, bits)
        got |= dict(zip(zip(*(i.tolist() for i in back), strict=True), times.tolist(), strict=True))
    assert got == dict(want)
