"""Dated URL lists applied to captures of web pages.

Entries of a list are added and removed over time.  They become intervals in
which a rule holds, and every capture is judged by the rules that held when it
was fetched.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ..session import materialize

ADDRESS = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)", re.I)
PERIOD_SECONDS = 30 * 86_400


def rule_names(url: str | None, depth: int) -> list[str]:
    """All rules that can match an address: its host and parent domains, and its host with up to ``depth`` path segments."""
    found = ADDRESS.match(url or "")
    host = found[1].lower().strip(".") if found else ""
    if not host:
        return []
    labels = host.split(".")
    names = [".".join(labels[k:]) for k in range(len(labels))]
    segments = [s for s in found[2].split("/", depth + 1)[1 : depth + 1] if s]
    return names + [f"{host}/{'/'.join(segments[: k + 1])}" for k in range(len(segments))]


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (``rule``, ``action``, ``valid_from``, ``valid_to``) from dated entries.

    ``entries`` has ``rule`` (a domain, or a host and path), ``action``
    (``block``, ``allow`` or ``remove``) and ``listed_at``.  An entry holds
    until the rule's next one; an open end is null.  Of several at one time,
    ``block`` wins over ``allow`` and ``allow`` over ``remove``.  Entries with
    a null in any of the three are ignored.
    """
    rank = F.array_position(F.array(*map(F.lit, ("remove", "allow", "block"))), F.col("action"))
    bare = F.regexp_replace(F.trim("rule"), r"^\.+|/+$", "")
    # Hosts are written in small letters, paths as they are.
    rule = F.concat(F.lower(F.substring_index(bare, "/", 1)), F.regexp_extract(bare, "/.*", 0))
    dated = entries.select(rule.alias("rule"), "listed_at", rank.alias("rank")).where("rule != '' AND listed_at IS NOT NULL AND rank > 0")
    single = dated.groupBy("rule", "listed_at").agg(F.max("rank").alias("rank"))
    after = Window.partitionBy("rule").orderBy("listed_at")
    ended = single.withColumn("valid_to", F.lead("listed_at").over(after)).where("rank > 1")
    return ended.select("rule", F.when(F.col("rank") == 3, "block").otherwise("allow").alias("action"), F.col("listed_at").alias("valid_from"), "valid_to")


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked``, and the ``rule`` that decided it, to each capture (``url``, ``fetched_at``, ...).

    The longest rule that held at ``fetched_at`` decides.  A capture that no
    rule matches, or with a null or unreadable address or no time, isn't
    blocked.  Repeated rows stay; columns of the two names are replaced.
    """
    captures = captures.drop("blocked", "rule")
    intervals = materialize(validity(entries), "url-lists-intervals")
    depth = intervals.agg(F.max(F.size(F.split("rule", "/")) - 1)).first()[0] or 0
    names = F.arrow_udf(lambda urls: pa.array([rule_names(u, depth) for u in urls.to_pylist()], pa.list_(pa.string())), ArrayType(StringType()))
    period = lambda time: F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / PERIOD_SECONDS)
    fetched = captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    last = captures.agg(F.max("fetched_at")).first()[0]
    asked = fetched.withColumn("name", F.explode(names("url"))).withColumn("period", period("fetched_at"))
    # A rule meets only the captures of the periods in which it held, however often it changed.
    held = intervals.where(F.col("valid_from") <= F.lit(last)).withColumn("until", F.least("valid_to", F.lit(last)))
    held = held.withColumn("period", F.explode(F.sequence(period("valid_from"), period("until"))))
    active = asked.join(held, (F.col("name") == F.col("rule")) & (asked.period == held.period) & (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    decided = active.groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_time")).agg(F.max_by(F.struct("rule", "action"), F.struct(F.length("rule"), "rule")).alias("_verdict"))
    judged = captures.join(decided, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_time")), "left")
    return judged.select(*[F.col(c) for c in captures.columns], F.coalesce(F.col("_verdict.action") == "block", F.lit(False)).alias("blocked"), F.col("_verdict.rule").alias("rule"))
