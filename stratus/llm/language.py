"""Languages of documents from several kinds of evidence, combined by Bayes' rule.

The text's letter triples are compared with those of all texts that declare a
language.  The declared language itself counts as a witness that is mostly
right.  Every host has a prior over languages: the share of each language
among its pages, smoothed by the shares of its address suffix, which are
smoothed by those of the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..session import materialize
from .arrays import summed
from .words import chunks

LANGUAGES = ("de", "en", "es", "fr")
SLOTS = 1 << 15
# Neighbouring triples repeat each other's evidence, so each counts for a third.
TRIPLE_WEIGHT = 1 / 3
# Triples take about 50 bytes of memory for each byte of text.
CHUNK_BYTES = 1 << 20
DECLARED_RIGHT = 0.9
SMOOTHING = 20.0


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each run of three bytes with a letter at its start: the number of its text, and its slot."""
    data = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.binary()).to_pylist()
    text = np.frombuffer(b"".join([*data, b"\0\0"]), np.uint8)
    sizes = np.array([len(d) for d in data], np.int64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    letter = (text >= 128) | ((text >= 97) & (text <= 122))
    start = np.flatnonzero(letter[:-2] & (np.arange(len(text) - 2) + 2 < ends))
    wide = text.astype(np.uint32)
    slot = (wide[start] * 961 + wide[start + 1] * 31 * 7 + wide[start + 2] * 5003) * np.uint32(2654435761) >> np.uint32(17)
    return np.repeat(np.arange(len(data)), sizes)[start], slot.astype(np.int64)


def _likelihoods(docs: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log probability of each slot in each language, from all texts with a declared language."""

    def count(batches):
        total = np.zeros(len(languages) * SLOTS, np.int64)
        for batch in chunks(batches, "_text", CHUNK_BYTES):
            kind = pc.fill_null(pc.index_in(batch.column("_declared"), value_set=pa.array(languages)), -1).to_numpy(zero_copy_only=False)
            text, slot = _triples(batch.column("_text"))
            known = kind[text] >= 0
            total += np.bincount(kind[text][known] * SLOTS + slot[known], minlength=len(total))
        return total

    counts = summed(docs.select("_text", "_declared"), count, len(languages) * SLOTS).reshape(len(languages), SLOTS) + 0.5
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def identify(docs: DataFrame, text: Column, declared: Column, host: Column, languages: tuple[str, ...] = LANGUAGES, least: float = 0.5) -> DataFrame:
    """Add ``language`` and ``language_probability`` to each row of ``docs``.

    ``declared`` is the language that the page's markup or metadata names (a
    region after ``-`` or ``_`` is ignored) and ``host`` its host name or source.  A null one
    is no evidence.  ``language`` is null when no language reaches the
    probability ``least``, or when the text has no letters (null and empty
    texts included).  Rows stay as they are otherwise, repeated ones too;
    columns of the two names are replaced.
    """
    docs = docs.drop("language", "language_probability")
    short = F.lower(F.substring_index(F.substring_index(F.trim(declared), "-", 1), "_", 1))
    suffix = F.when(host.contains("."), F.substring_index(host, ".", -1))
    seen = docs.withColumns({"_text": text, "_declared": short, "_host": F.lower(host), "_suffix": F.lower(suffix)})
    table = docs.sparkSession.sparkContext.broadcast(_likelihoods(seen, languages))

    @F.arrow_udf(ArrayType(DoubleType()))
    def weigh(texts: pa.Array) -> pa.Array:
        sums = []
        for batch in chunks([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", CHUNK_BYTES):
            owner, slot = _triples(batch.column("text"))
            by_language = np.stack([np.bincount(owner, row[slot], batch.num_rows) for row in table.value], axis=1) * TRIPLE_WEIGHT
            by_language[np.bincount(owner, minlength=batch.num_rows) == 0] = np.nan
            sums.append(by_language)
        flat = np.concatenate([np.zeros((0, len(languages))), *sums])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * len(languages), pa.int32()), pa.array(flat.ravel()))

    weighed = seen.withColumn("_evidence", weigh("_text"))
    hosts = _host_priors(weighed, languages)
    joined = weighed.join(hosts, F.col("_host").eqNullSafe(F.col("_named")), "left")
    right = np.log(DECLARED_RIGHT), np.log((1 - DECLARED_RIGHT) / max(1, len(languages) - 1))
    witness = lambda name: F.when(F.col("_declared") == name, float(right[0])).when(F.col("_declared").isin(*languages), float(right[1])).otherwise(0.0)
    joined = joined.withColumns({f"_score_{k}": F.get("_evidence", F.lit(k)) + witness(name) + F.log(F.get("_prior", F.lit(k))) for k, name in enumerate(languages)})
    scores = [F.col(f"_score_{k}") for k in range(len(languages))]
    best = F.greatest(*scores)
    probability = 1 / sum(F.exp(s - best) for s in scores)
    name = F.coalesce(*[F.when(s == best, F.lit(n)) for s, n in zip(scores, languages, strict=True)])
    sure = ~F.isnan(best) & (probability >= least)
    return joined.select(*[F.col(c) for c in docs.columns], F.when(sure, name).alias("language"), F.when(~F.isnan(best), probability).alias("language_probability"))


def _host_priors(weighed: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Each host's prior over the languages, by the languages that its texts alone suggest."""
    likely = F.when(~F.isnan(F.get("_evidence", F.lit(0))), F.array_position("_evidence", F.array_max("_evidence")))
    counts = [F.count_if(F.col("likely") == k + 1).alias(f"n_{k}") for k in range(len(languages))]
    hosts = materialize(weighed.select("_host", "_suffix", likely.alias("likely")).groupBy("_host", "_suffix").agg(*counts), "language-hosts")
    names = [f"n_{k}" for k in range(len(languages))]
    suffixes = hosts.groupBy("_suffix").agg(*[F.sum(n).alias(f"s_{n}") for n in names]).withColumnRenamed("_suffix", "_of")
    everywhere = hosts.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in names]).first()
    total = sum(everywhere) + len(languages)
    of_suffix = [(F.col(f"s_{n}") + SMOOTHING * (w + 1) / total) / (sum(F.col(f"s_{m}") for m in names) + SMOOTHING) for n, w in zip(names, everywhere, strict=True)]
    suffixes = suffixes.select("_of", *[p.alias(f"p_{n}") for n, p in zip(names, of_suffix, strict=True)])
    own = [(F.col(n) + SMOOTHING * F.col(f"p_{n}")) / (sum(F.col(m) for m in names) + SMOOTHING) for n in names]
    return hosts.join(suffixes, F.col("_suffix").eqNullSafe(F.col("_of"))).select(F.col("_host").alias("_named"), F.array(*own).alias("_prior"))


def identify_documents(docs: DataFrame) -> DataFrame:
    """Languages of extracted documents: ``lang`` is what they declare, and ``source`` stands for the host."""
    return identify(docs, F.col("text"), F.col("lang"), F.col("source"))


def run_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; null where the evidence doesn't suffice."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", "source")
    return identify_documents(docs).select("doc_id", "language", "language_probability")


def run_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, from its text, its markup's ``lang`` attribute and its address."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    html = F.coalesce("html", F.lit(""))
    declared = F.nullif(F.regexp_extract(html, r"(?i)<html[^>]*\blang=[\"']?([A-Za-z_-]+)", 1), F.lit(""))
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    host = F.nullif(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    return identify(pages, text, declared, host).select("page_id", "language", "language_probability")
