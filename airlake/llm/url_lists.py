"""URL filters with a history: each capture is held against the list entries in force when it was fetched.

List changes are dated. Per pattern, a change is in force until the next one, which gives intervals that
don't overlap. Intervals are cut at month ends, so that a capture meets only those of its month, by equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPEN_END = "9999-12-31 00:00:00"


_RESULTS = ("blocked", "pattern", "reason", "valid_from")


def _host(name: Column) -> Column:
    """A host in lower case, without the dot that may end it."""
    return F.regexp_replace(F.lower(name), r"\.$", "")


def url_keys(url: Column) -> Column:
    """The patterns that may cover an address, the widest first: domains, then the host's paths.

    ``https://a.b.org/x/y?q`` has ``org``, ``b.org``, ``a.b.org``, ``a.b.org/x`` and ``a.b.org/x/y``. Scheme, port, user, query
    and letter case of the host don't count. Without a host there are none.
    """
    host = _host(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.size(labels), F.lit(1), F.lit(-1)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    path = F.filter(F.split(F.regexp_extract(url, r"^[^:]*://[^/?#]*([^?#]*)", 1), "/"), lambda p: p != "")
    paths = F.transform(F.sequence(F.lit(1), F.greatest(F.size(path), F.lit(1))), lambda k: F.concat_ws("/", host, F.array_join(F.slice(path, 1, k), "/")))
    return F.when(host == "", F.array().cast("array<string>")).when(F.size(path) == 0, domains).otherwise(F.concat(domains, paths))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``pattern, action, reason, valid_from, valid_to`` of dated list changes.

    ``entries`` holds ``pattern, action, reason, changed_at``. Letter case of a pattern's host doesn't count. A change is in force from its time until just before
    the pattern's next one. Of changes at one time, the greatest action, then reason, holds. Changes without a
    pattern or a time are none.
    """
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(_host(host), F.substring(F.col("pattern"), F.length(host) + 1, F.length("pattern")))
    known = entries.where("pattern is not null and changed_at is not null")
    dated = known.select(pattern.alias("pattern"), "action", "reason", "changed_at").groupBy("pattern", "changed_at")
    single = dated.agg(F.max(F.struct("action", "reason")).alias("x")).select("pattern", "changed_at", "x.*")
    following = F.lead("changed_at").over(Window.partitionBy("pattern").orderBy("changed_at"))
    end = F.lit(_OPEN_END).cast(entries.schema["changed_at"].dataType)
    return single.select("pattern", "action", "reason", F.col("changed_at").alias("valid_from"), F.coalesce(following, end).alias("valid_to"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture (``url, fetched_at``) by the list as it stood at its fetch.

    Returns the columns of ``captures`` and ``blocked, pattern, reason, valid_from``, which replace columns of those names. The entry of the longest pattern that is
    in force decides: ``block`` or ``allow``; ``remove`` only ends an entry. A capture that no entry covers, or without
    address or time, isn't blocked and has nulls in the last three. Rows that repeat are judged each.
    """
    asked = captures.select(F.col("url").alias("__url"), F.col("fetched_at").alias("__at")).where("__url is not null and __at is not null").distinct()
    month = F.trunc(F.col("__at").cast("date"), "month")
    keyed = asked.select("__url", "__at", month.alias("month"), F.posexplode(url_keys(F.col("__url"))).alias("rank", "pattern"))
    last = asked.agg(F.max("__at")).first()[0]
    kept = validity(entries).where(F.col("action").isin("block", "allow"))
    if last is not None:
        kept = kept.where(F.col("valid_from") <= F.lit(last)).withColumn("until", F.least("valid_to", F.lit(last)))
    else:
        kept = kept.withColumn("until", F.col("valid_from"))
    months = F.sequence(F.trunc(F.col("valid_from").cast("date"), "month"), F.trunc(F.col("until").cast("date"), "month"), F.expr("interval 1 month"))
    intervals = kept.select("*", F.explode(months).alias("month"))
    met = keyed.join(intervals, ["pattern", "month"]).where("valid_from <= __at and __at < valid_to")
    decided = met.groupBy("__url", "__at").agg(F.max(F.struct("rank", "pattern", "action", "reason", "valid_from")).alias("__x"))
    joined = captures.join(decided, (captures["url"] == F.col("__url")) & (captures["fetched_at"] == F.col("__at")), "left")
    return joined.select(
        *(captures[c] for c in captures.columns if c not in _RESULTS),
        F.coalesce(F.col("__x.action") == "block", F.lit(False)).alias("blocked"),
        F.col("__x.pattern").alias("pattern"),
        F.col("__x.reason").alias("reason"),
        F.col("__x.valid_from").alias("valid_from"),
    )
