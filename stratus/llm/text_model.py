"""Log probabilities of texts under a language model learned from the corpus.

The words of all training documents are counted in each class (the declared
language), and a spelling model (``bit_mixing``) adds what new words are worth.
These counts are one input of a mixture of bit predictors that reads the
running text and also knows the words before (``word_mixing``); its output is
the score.  Rare words are one symbol there; which rare word it is, the counts
and the spelling tell, in the classes that the text's other words fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import word_mixing
from .arrays import summed
from .bit_mixing import GATES, ORDERS, SLOT_BITS, STEPS, Model, huffman
from .words import chunks, coded, words_of

END = "\n"
SPELLED = 0.1
FREQUENT = 1 << 18
FREQUENT_BYTES = 64
# Few words at a time are fast to spell; the weights are refined once for every so many.
WORDS_AT_ONCE = 2_000
WORDS_LEARNED = 20_000


def _vocabulary(docs: DataFrame, classes: int) -> DataFrame:
    """Every word of the corpus with its count in each class of the training documents; 0 for words of others."""

    def count(batches):
        for batch in chunks(batches, "text"):
            bounds, words = words_of(pc.ascii_lower(batch.column("text")))
            codes, distinct = coded(words)
            kind = batch.column("class").to_numpy()
            keys, n = np.unique(codes * (classes + 1) + np.repeat(kind, np.diff(bounds)), return_counts=True)
            ends = np.bincount(kind, minlength=classes + 1)
            tokens = pa.concat_arrays([distinct.take(pa.array(keys // (classes + 1))), pa.array([END] * (classes + 1))])
            yield pa.RecordBatch.from_arrays([tokens, pa.array(np.concatenate([keys % (classes + 1), np.arange(classes + 1)])), pa.array(np.concatenate([n, ends]))], names=["token", "class", "n"])

    counted = docs.select("text", "class").mapInArrow(count, "token string, class long, n long")
    return materialize(counted.groupBy("token").agg(*[F.sum(F.when(F.col("class") == k, F.col("n")).otherwise(0)).alias(f"n_{k}") for k in range(classes)]), "text-model-words")


def _batches(batches, at_once: int = WORDS_AT_ONCE):
    for batch in batches:
        for a in range(0, batch.num_rows, at_once):
            yield batch.slice(a, at_once).column("token")


def fit_spelling(words: DataFrame) -> Model:
    """Learn to spell from all distinct words (column ``token``); the model has a fixed size."""
    context = words.sparkSession.sparkContext

    def letters(batches):
        return sum((np.bincount(np.frombuffer(b" ".join([*w.cast(pa.binary()).to_pylist(), b""]), np.uint8), minlength=256) for w in _batches(batches)), np.zeros(256, np.int64))

    def sightings(batches):
        total = np.zeros(2 << SLOT_BITS, np.int32)
        for w in _batches(batches):
            model.add_sightings(w, total)
        return total

    def weights(batches):
        own, mass = Model(*shared.value), 0
        for w in _batches(batches, WORDS_LEARNED):
            own.learn(w)
            mass += len(w)
        return np.append(own.weights.ravel() * mass, mass).astype(np.float64)

    def outcomes(batches):
        own = Model(*shared.value)
        return sum((own.outcomes(w) for w in _batches(batches)), np.zeros(GATES * STEPS * 2, np.int64))

    model = Model(huffman(summed(words, letters, 256)), np.zeros(0, np.float32))
    model.counts = summed(words, sightings, 2 << SLOT_BITS, kind="f4")
    shared = context.broadcast((model.code, model.counts))
    learned = summed(words, weights, GATES * len(ORDERS) + 1)
    shared.destroy()
    if learned[-1]:
        model.weights = (learned[:-1] / learned[-1]).reshape(GATES, -1).astype(np.float32)
    shared = context.broadcast((model.code, model.counts, model.weights))
    model.correct(summed(words, outcomes, GATES * STEPS * 2))
    shared.destroy()
    return model


def _scored(words: DataFrame, model: Model, totals: np.ndarray, distinct: int) -> DataFrame:
    """The log10 probability of each word: by its count alone, and in each class."""
    classes = len(totals)
    shared = words.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in (b.slice(a, WORDS_AT_ONCE) for b in batches for a in range(0, b.num_rows, WORDS_AT_ONCE)):
            counts = np.stack([batch.column(f"n_{k}").to_numpy() for k in range(classes)])
            total = counts.sum(axis=0)
            base = np.log10((total + 0.5) / (totals.sum() + 0.5 * (distinct + 1)))
            spelled = 10 ** shared.value.score(batch.column("token"))
            size = np.maximum(totals, 1)[:, None]
            by_class = np.log10((counts + SPELLED * size * spelled) / (size * (1 + SPELLED)))
            yield pa.RecordBatch.from_arrays([batch.column("token"), pa.array(total), pa.array((total > 0).astype(np.float64)), pa.array(base), *map(pa.array, by_class)], names=names)

    names = ["token", "n", *_values(classes)]
    scored = materialize(words.mapInArrow(score, "token string, n long, " + ", ".join(f"{c} double" for c in _values(classes))), "text-model-scores")
    shared.destroy()
    return scored


def _values(classes: int) -> list[str]:
    return ["known", "base", *[f"class_{k}" for k in range(classes)]]


def _total(logs: list[Column]) -> Column:
    """log10 of the sum of probabilities given as log10."""
    best = F.greatest(*logs)
    return best + F.log10(sum(F.pow(F.lit(10.0), c - best) for c in logs))


def _texts(docs: DataFrame, scored: DataFrame, shares: np.ndarray) -> DataFrame:
    """Sums of the words' values for each text, and its ``score``; ``shares`` are the classes' log10 shares.

    Frequent words (a table of bounded size) are looked up where the text is
    read; the others are joined.  Words seen once count as rare, so that the
    model learns how often new words come.
    """
    classes = len(shares)
    names = _values(classes)
    often = scored.where((F.octet_length("token") <= FREQUENT_BYTES) & (F.col("n") > 1) & (F.col("token") != END)).orderBy(F.col("n").desc(), "token").limit(FREQUENT).toArrow().combine_chunks()
    end = scored.where(F.col("token") == END).select(*names).first()
    ends = np.array(end if end else [0.0] * len(names))
    table = np.stack([np.append(often[c].to_numpy(), 0.0) for c in names])
    rare, last = often.num_rows, often.num_rows + 1
    chances = np.column_stack([10 ** table[2:], 10 ** ends[2:]])
    chances[:, rare] = np.maximum(1 - chances[:, :rare].sum(axis=1) - chances[:, last], 1e-9)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((often["token"].combine_chunks() if often.num_rows else pa.array([], pa.string()), table))

    def kinds(doc: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The class that the words before each word fit with 90 % certainty, or ``classes``."""
        sums = np.cumsum(values, axis=1) - values
        sums += shares[:, None] - sums[:, np.minimum(starts, values.shape[1] - 1)][:, doc]
        best = sums.max(axis=0)
        return np.where(np.exp((sums - best) * np.log(10)).sum(axis=0) < 1 / 0.9, sums.argmax(axis=0), classes)

    def add_up(batches):
        row = TaskContext.get().partitionId() << 33
        tokens, values = shared.value
        for batch in chunks(batches, "text"):
            bounds, words = words_of(pc.ascii_lower(batch.column("text")))
            bounds = bounds - bounds[0]
            codes, distinct = coded(words)
            place = pc.fill_null(pc.index_in(distinct, value_set=tokens), rare).to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            sums = [np.bincount(doc, v[place][codes], batch.num_rows) + e for v, e in zip(values, ends, strict=True)]
            # Every text's words, then its end.
            symbols = np.insert(place[codes].astype(np.int64), bounds[1:], last)
            whole, starts = np.repeat(np.arange(batch.num_rows), np.diff(bounds) + 1), bounds + np.arange(batch.num_rows + 1)
            kind = kinds(whole, starts[:-1], values[2:, np.minimum(symbols, rare)])
            symbols = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array((kind << word_mixing.SYMBOL_BITS | symbols).astype(np.int32)))
            unknown = place[codes] == rare
            keys, n = np.unique(doc[unknown] * max(1, len(distinct)) + codes[unknown], return_counts=True)
            where, which = np.divmod(keys, max(1, len(distinct)))
            offsets = np.searchsorted(where, np.arange(batch.num_rows + 1)).astype(np.int32)
            rest = pa.StructArray.from_arrays([distinct.take(pa.array(which)), pa.array(n)], names=["token", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + batch.num_rows)), batch.column("doc_id"), batch.column("held_out"), batch.column("n_bytes"), pa.array(np.diff(bounds) + 1), *map(pa.array, sums), symbols, pa.ListArray.from_arrays(pa.array(offsets), rest)],
                names=["row", "doc_id", "held_out", "n_bytes", "n_tokens", *names, "symbols", "rest"],
            )
            row += batch.num_rows

    plain = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_bytes long, n_tokens long, {', '.join(f'{c} double' for c in names)}"
    rows = materialize(docs.select("doc_id", "text", "held_out", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")).mapInArrow(add_up, f"{plain}, symbols array<int>, rest array<struct<token: string, n: long>>"), "text-model-texts")
    shared.destroy()
    overall = 10**shares @ chances
    fitted, parts = word_mixing.fit(rows.where("NOT held_out").select("symbols"), word_mixing.untrained(np.vstack([chances, overall])))

    def read(batches):
        model = fitted()
        odds = model.seen(0)
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for text, symbols, kind, contexts in word_mixing.pieces(batch.column("symbols"), last):
                total += np.bincount(text, model.score(symbols, kind, contexts, odds), batch.num_rows)
            yield batch.drop_columns(["symbols"]).append_column("running", pa.array(total))

    running = materialize(rows.drop("rest").mapInArrow(read, f"{plain}, running double"), "text-model-running")
    for part in parts:
        part.destroy()
    more = [F.sum(F.col("times") * F.col(c)).alias(f"more_{c}") for c in names]
    rest = rows.select("row", F.inline("rest").alias("token", "times")).join(scored, "token").groupBy("row").agg(F.sum("times").alias("n_rare"), *more)
    joined = running.join(rest, "row", "left").fillna(0, ["n_rare", *[f"more_{c}" for c in names]])
    fits = [F.col(f"class_{k}") + float(s) for k, s in enumerate(shares)]
    named = [fit + F.col(f"more_class_{k}") - F.col("n_rare") * float(np.log10(chances[k, rare])) for k, fit in enumerate(fits)]
    return joined.select("doc_id", "held_out", "n_bytes", "n_tokens", *[(F.col(c) + F.col(f"more_{c}")).alias(c) for c in ("known", "base")], (F.col("running") + _total(named) - _total(fits)).alias("score"))


def score_texts(docs: DataFrame, held_out: Column, classes: tuple[str, ...] = ("de", "en", "es", "fr")) -> DataFrame:
    """Score every text by a model of the texts that are not held out.

    Returns for each row ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts alone), ``score`` (by the
    model) and ``bits_per_byte``.  A-Z count as a-z.  Null texts are empty,
    and a null ``held_out`` counts as training.  Documents whose ``lang`` is
    null or none of ``classes`` form a class of their own.  Other columns are
    not read.
    """
    n = len(classes) + 1
    kind = F.coalesce(F.array_position(F.array(*map(F.lit, classes)), F.col("lang")), F.lit(0))
    marked = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))).withColumn("class", F.when(F.col("held_out"), n).otherwise(kind).cast("long"))
    words = _vocabulary(marked, n)
    known = words.where(" + ".join(f"n_{k}" for k in range(n)) + " > 0")
    sums = known.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(f"n_{k}"), F.lit(0)) for k in range(n)]).first()
    totals = np.array(sums[1:], np.int64)
    shares = np.log10((totals + 1) / (totals.sum() + n))
    texts = _texts(marked, _scored(words, fit_spelling(known.select("token")), totals, sums[0]), shares)
    score = F.col("score")
    return texts.select("doc_id", "held_out", "n_tokens", F.round("known").cast("long").alias("n_known"), F.lit(int(totals.sum())).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), score, (-score / np.log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def run_text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a fifth of them is held out by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), held_out)
