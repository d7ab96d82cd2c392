"""Corpus operators against brute force and round trips, on small rows made up for these tests."""

import datetime as dt
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm import benchmark_overlap, exact_copies, fuse_filter, language, mixing, near_copies, separators, sharding, text_model, token_blocks, tokens, url_lists, word_mixing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, rule string"
ITEM = "one early train from the coast carried eleven painted wooden boxes of winter pears"


def _rows():
    """Invented prose with copies, near copies, nulls, empty and long texts, repeated rows and clashing columns."""
    dice = random.Random(5)
    words = ["lake", "Stone", "river", "tall", "über", "green,", "house.", "walks", "été", "seven", "again", "bright", "the", "of"]
    texts = [" ".join(dice.choices(words, k=dice.choice((3, 20, 60)))) for _ in range(24)]
    base = [f"w{k}" for k in range(60)]
    near = [" ".join(base[:j] + ["other"] + base[j + 1 :]) for j in (0, 3, 59)] + [" ".join(base)]
    leaked = ITEM.replace("coast", "north")
    texts += [*near, texts[0], texts[1].replace(" ", "  \n"), None, None, "", " \t", "word", "A" * 5000, "x " * 20_000, f"before {leaked} after"]
    rows = [(k, t, ("en", "fr", None)[k % 3], ("a", "b", None)[min(k % 5, 2)], None, "x", "y") for k, t in enumerate(texts)]
    return [*rows, rows[2], rows[2], (None, texts[3], None, None, 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(docs, size, percent):
    rows = [(r[0], _words((r[1] or "").lower())) for r in _rows()]
    sets = [{tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for _, w in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label = [label[b] if x == label[a] else x for x in label]
    smallest = lambda a: min((rows[b][0] for b in range(len(rows)) if label[b] == label[a] and rows[b][0] is not None), default=None)
    want = [(i, len(sets[a]), smallest(a) if sets[a] else i) for a, (i, _) in enumerate(rows)]
    got = near_copies.near_copies(docs, size, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(_key, got)) == sorted(map(_key, want))


def test_large_clusters_are_compared_in_blocks(docs, monkeypatch):
    whole = near_copies.near_copies(docs, 3, 60).select("doc_id", "component_id").collect()
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 50)
    monkeypatch.setattr(near_copies, "BLOCK_BITMAPS", 2)
    assert sorted(map(_key, near_copies.near_copies(docs, 3, 60).select("doc_id", "component_id").collect())) == sorted(map(_key, whole))


def test_bitmaps_never_differ_more_than_their_sets():
    dice = np.random.default_rng(3)
    for shared, own in ((0, 1), (900, 40), (5000, 2000)):
        a, b = (np.unique(np.concatenate([np.arange(shared, dtype=np.uint64) << np.uint64(33), dice.integers(0, 2**63, own, np.uint64)])) for _ in range(2))
        bits = [np.frombuffer(near_copies.parity_bitmap(x), np.uint8) for x in (a, b)]
        assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= len(np.setxor1d(a, b))


def test_exact_copies_equal_brute_force(docs):
    groups = {}
    for i, t, *_ in _rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i or 0))
    want = []
    for text, members in groups.items():
        best, *_ = members = sorted(members)
        name = lambda m: None if m[1] else m[2]
        want += [(name(m), name(best), len(members), k == 0, hashlib.sha256(text.encode()).hexdigest()) for k, m in enumerate(members)]
    late = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    got = exact_copies.exact_copies([docs.where(~late), docs.where(late)]).collect()
    assert sorted(map(_key, got)) == sorted(map(_key, want))


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_filter_finds_every_key(n):
    keys = np.random.default_rng(1).integers(0, 1 << 62, n).astype(np.uint64)
    data = fuse_filter.build(keys)
    assert fuse_filter.contains(data, keys).all()
    assert fuse_filter.contains(data, np.arange(10_000, dtype=np.uint64)).mean() < 0.01


def test_mix_reaches_its_targets(docs):
    got = mixing.plan_mix(docs.withColumn("size", F.lit("clash"))).collect()
    assert len(got) == len(_rows())
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= max(r["size"] for r in got)
    assert sum(r.target for r in {r.source: r for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))
    assert mixing.mix(docs).columns == docs.columns


def test_shards_are_even_and_the_curve_is_connected(docs):
    points = np.stack([a.ravel() for a in np.meshgrid(*[np.arange(8)] * 3, indexing="ij")])
    place = sharding.hilbert(list(points), 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(points[:, np.argsort(place)], axis=1)).sum(axis=0) == 1).all()
    got = sharding.assign_shards(docs.select("doc_id", "source", "lang"), ["source", "lang"], 4).collect()
    slots = [sorted(r.slot for r in got if r.shard == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_packed_blocks_round_trip():
    ids = np.random.default_rng(2).integers(0, 300, 4 * 1024).astype(np.uint32)
    ids[::100] = 4_000_000_000
    ids[1024:2048] = 7
    packed, index = token_blocks.pack(ids)
    assert index["width"][1] == 0 and index["exceptions"][0] > 0
    assert sum(map(len, packed)) < ids.nbytes / 2


def test_token_files_hold_the_ids_of_whole_texts(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    want = []
    for i, t, *_ in _rows():
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    got = token_blocks.token_file_digest(docs, TOKENIZER).orderBy("start").collect()
    assert sorted(_key((r.doc_id, r.n_tokens, r.ids_crc32)) for r in got) == sorted(map(_key, want))
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: -1 if i is None else i)


def test_replaced_words_do_not_hide_a_passage(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "short one"), (4, "")], "item_id long, text string")
    got = benchmark_overlap.find_overlaps(docs, items).collect()
    assert [(r.item_id, r.place, r.n_equal) for r in got] == [(1, 1, len(ITEM.split()) - 1)]
    assert benchmark_overlap.without_overlaps(docs, items).count() == len(_rows()) - 1


def test_every_choice_of_replaced_words_is_found(spark):
    # Invented words; "x" stands for a replaced one.
    words, items, texts = [f"w{k}" for k in range(12)], [], []
    for size, replaced in ((12, 2), (11, 2), (10, 2), (9, 1), (8, 1), (5, 1), (4, 0), (1, 0)):
        own = [f"{w}of{size}" for w in words[:size]]
        items.append((size, " ".join(own)))
        texts += [(size, " ".join(["before", *("x" if k in out else w for k, w in enumerate(own)), "after"])) for out in itertools.combinations(range(size), replaced)]
    texts += [(10, " ".join(f"w{k}of10" for k in range(2, 10))), (5, "w0of5 w1of5 w2of5 w3of5")]
    rows = [(k, text) for k, (_, text) in enumerate(texts)]
    found = benchmark_overlap.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, size) for k, (size, _) in enumerate(texts)]


def test_languages_from_text_markup_and_host(spark):
    english, french = "the house of the king and the river that they were in", "la maison du roi et la rivière qui est dans les jardins"
    rows = [(k, (english, french)[k % 2], ("en", "fr")[k % 2], ("x.uk", "y.fr")[k % 2]) for k in range(40)]
    rows += [(90, "1234 !!", "en", "x.uk"), (91, None, None, None), (92, french, None, None), (93, french, "en-GB", "y.fr")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.language for r in language.identify_documents(pages).collect()}
    assert got == {k: ("en", "fr")[k % 2] for k in range(40)} | {90: None, 91: None, 92: "fr", 93: "fr"}


def test_urls_are_judged_by_the_entries_of_their_day(spark):
    day = lambda d: dt.datetime(2024, d, 1)
    entries = [("bad.example", "block", day(2)), ("bad.example", "remove", day(4)), ("ok.bad.example", "allow", day(1)), ("h.example/a", "block", day(1)), (None, "block", day(1))]
    listed = spark.createDataFrame(entries, "rule string, action string, listed_at timestamp")
    urls = [("http://www.bad.example/x", 1), ("http://www.bad.example/x", 3), ("http://www.bad.example/x", 5), ("https://ok.bad.example:80/", 3), ("http://h.example/a/b?q", 3), ("http://h.example/ab", 3), (None, 3), ("nonsense", 3)]
    captures = spark.createDataFrame([(k, u, day(d)) for k, (u, d) in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    got = url_lists.judge(captures, listed).orderBy("page_id").collect()
    assert [r.blocked for r in got] == [False, True, False, False, True, False, False, False]


def test_documents_across_blocks(spark, scratch_dir):
    files = {"a": [1, 2, 9, 9, 3, 4, 5, 6, 7, 8, 1, 9, 2], "b": [9], "c": [], "d": [4] * 10}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{scratch_dir}/{name}.bin")
    got = separators.document_lengths(spark, scratch_dir, 9, block_tokens=3).collect()
    assert sorted((r.path[-5], r.document, r.start, r.n_tokens, r.closed) for r in got) == [
        ("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 7, True), ("a", 3, 12, 1, False), ("b", 0, 0, 0, True), ("d", 0, 0, 10, False),
    ]


def test_text_scores_have_the_right_base(docs):
    held_out = F.col("doc_id") % 5 == 1
    got = text_model.score_texts(docs, held_out).collect()
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    rows = [(i, i is not None and i % 5 == 1, [*_words(lower(t)), "\n"]) for i, t, *_ in _rows()]
    counts = {}
    for word in (w for _, out, words in rows if not out for w in words):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    base = lambda words: sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
    want = [(i, out, len(words), sum(w in counts for w in words), total, round(base(words), 3)) for i, out, words in rows]
    assert sorted(_key((*r[:5], round(r.base_score, 3))) for r in got) == sorted(map(_key, want))
    assert all(r.score < 0 for r in got)


def test_text_scores_depend_on_the_order_of_words(spark):
    # Made-up sentences in which each word fixes the next one.
    dice, chain = random.Random(4), [f"word{k}" for k in range(40)]
    fluent = lambda: " ".join((chain * 2)[(a := dice.randrange(40)) : a + 30])
    shuffled = lambda text: " ".join(dice.sample(text.split(), 30))
    held = [fluent() for _ in range(20)]
    rows = [(k, t, "en") for k, t in enumerate([*held, *map(shuffled, held), *(fluent() for _ in range(400))])]
    got = {r.doc_id: r.score for r in text_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 40).collect()}
    assert all(got[k] > got[k + 20] + 5 for k in range(20))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_copies.near_copies(none).count() == 0
    assert exact_copies.exact_copies([none, none]).count() == 0
    assert mixing.mix(none).count() == 0
    assert sharding.assign_shards(none.select("doc_id", "source"), ["source"], 3).count() == 0
    assert token_blocks.token_file_digest(none, TOKENIZER).count() == 0
    assert language.identify_documents(none).count() == 0
    assert benchmark_overlap.find_overlaps(none, spark.createDataFrame([(1, ITEM)], "item_id long, text string")).count() == 0
    assert text_model.score_texts(none, F.lit(False)).count() == 0


def test_dotted_capitals_before_marks_keep_their_ids(spark):
    texts = ["BELEDİYESİ. TARİHİ: İ", "İ! İi? Iİ;x", "i̇. Beledi̇yesi̇,"]
    plain, _ = tokens.load(TOKENIZER)
    got = tokens.encode(pa.array(texts), TOKENIZER, 2)
    assert got[1].tolist() == [k for t in texts for k in [*plain.encode(t, add_special_tokens=False).ids, 2]]


def test_path_rules_keep_their_capitals(spark):
    day = dt.datetime(2023, 1, 1)
    captures = spark.createDataFrame([(k, f"http://H.example/{p}", day) for k, p in enumerate(("Ads/1", "ads/1", ""))], "page_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame([("H.Example/Ads/", "block", day)], "rule string, action string, listed_at timestamp")
    assert [r.blocked for r in url_lists.judge(captures, listed).orderBy("page_id").collect()] == [True, False, False]


def test_copies_across_batches_are_found_through_the_filters(docs, monkeypatch):
    late = F.coalesce(F.col("doc_id") % 2 == 1, F.lit(False))
    batches = [docs.where(~late), docs.where(late)]
    whole = exact_copies.exact_copies([docs]).select("text_sha256", "group_size").distinct().count()
    assert exact_copies.exact_copies(batches).select("text_sha256", "group_size").distinct().count() == whole
    monkeypatch.setattr(exact_copies, "screen", lambda texts, filters, buckets: texts.select("text_sha256").limit(0))
    assert exact_copies.exact_copies(batches).groupBy("text_sha256").agg(F.count_distinct("keep_id").alias("n")).where("n > 1").count() > 0


def test_text_scores_do_not_depend_on_partitions(docs):
    held_out = F.col("doc_id") % 5 == 1
    one, many = ({(r.doc_id, r.n_tokens, r.base_score): r.score for r in text_model.score_texts(docs.repartition(n), held_out).collect()} for n in (1, 6))
    assert one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) <= 1e-3 * abs(one[k]) for k in one)


def test_mixed_predictions_are_probabilities():
    shares = np.array([[0.5, 0.2, 0.2, 0.05, 0.05], [0.1, 0.1, 0.1, 0.6, 0.1], [0.3, 0.2, 0.1, 0.3, 0.1]])
    model = word_mixing.untrained(shares)
    model.counts = np.random.default_rng(1).integers(0, 9, (1 << word_mixing.SLOT_BITS, 2)).astype(np.float32)
    every, same = np.arange(5), np.full(5, 7, np.uint64)
    for kind in (0, 1, 2):
        assert (10 ** model.score(every, np.full(5, kind), [same, same])).sum() <= 1 + 1e-6
    model.counts[:] = 0
    assert (10 ** model.score(every, np.full(5, 1), [same, same])).argmax() == 3


def test_many_texts_at_once_take_little_memory():
    texts = pa.ListArray.from_arrays(pa.array(np.arange(0, 2_000_001, 1_000, dtype=np.int32)), pa.array(np.arange(2_000_000, dtype=np.int32) % 1_000))
    tracemalloc.start()
    try:
        seen = sum(len(symbols) for _, symbols, _, _ in word_mixing.pieces(texts, 1_000))
        assert seen == 2_000_000 and tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_runs_of_symbols_are_short_enough_for_a_cache():
    texts = pa.ListArray.from_arrays(pa.array([0, 2_500, 2_500, 6_000], pa.int32()), pa.array(np.arange(6_000, dtype=np.int32)))
    runs = [symbols for _, symbols, _, _ in word_mixing.pieces(texts, 6_000)]
    assert np.array_equal(np.concatenate(runs), np.arange(6_000))
    assert max(map(len, runs)) <= 1_000
