"""Removal of recurring passages against a plain count of all windows, on texts made up for these tests."""

import random
import re
from collections import Counter

from stratus.llm.repeated_passages import remove_repeats


def _plain(rows, size):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(words[i : i + size]) for words in texts for i in range(len(words) - size + 1))
    result = []
    for (doc_id, _), words in zip(rows, texts, strict=True):
        gone = {j for i in range(len(words) - size + 1) if seen[tuple(words[i : i + size])] > 1 for j in range(i, i + size)}
        result.append((doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(result, key=str)


def _result(docs, size):
    return sorted((tuple(r) for r in remove_repeats(docs, size).select("doc_id", "n_words", "n_removed", "kept_text").collect()), key=str)


def test_repeats_inside_and_across_documents(spark):
    dice = random.Random(3)
    words = ["a", "b", "Ü", "d.", *(f"w{k}" for k in range(200))]
    passages = [dice.choices(words, k=120) for _ in range(4)]
    rows = []
    for k in range(150):
        text = dice.choices(words, k=dice.choice((0, 5, 60)))
        for _ in range(dice.choice((0, 1, 2))):
            at = dice.randrange(90)
            text += dice.choice(passages)[at : at + dice.choice((20, 34, 35, 36, 90))]
            if text and dice.random() < 0.3:
                text[dice.randrange(len(text))] = "changed"
        rows.append((k, " \n".join(text)))
    rows += [(None, "x " * 400), (7, None), (7, ""), (8, "a b " * 30), (9, " ".join(passages[0])), (9, " ".join(passages[0]))]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, words string").repartition(4)
    assert _result(docs, 35) == _plain(rows, 35)
    assert _result(docs, 3) == _plain(rows, 3)


def test_boundary_and_empty_table(spark):
    shared = " ".join(f"s{k}" for k in range(35))
    rows = [(1, f"before {shared} after"), (2, f"{shared} end"), (3, shared.rsplit(" ", 1)[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _result(docs, 35) == [(1, 37, 35, "before after"), (2, 36, 35, "end"), (3, 34, 0, rows[2][1])]
    assert _result(docs.limit(0), 35) == []
