"""URL lists with a history: every capture is judged by the entries active when it was fetched.

A list is a log of dated additions and removals. Each addition becomes a validity
interval that ends at the entry's next event. A capture looks up its host, the
host's parent domains and its path prefixes, and an as-of join keeps the entries
whose interval holds its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(events: DataFrame) -> DataFrame:
    """Turn events (scope, pattern, action, at) into intervals from valid_from up to before valid_to (null: still valid).

    scope is domain (the host and all below it), host (it alone) or prefix (host
    and path segments); action is add or remove. Of events at one time a removal
    wins. Repeated additions don't overlap. Rows with a null or an unknown action
    don't count.
    """
    key = [F.lower("scope").alias("scope"), F.lower(F.trim(F.rtrim("pattern"), F.lit("/"))).alias("pattern")]
    known = events.where("scope IS NOT NULL AND pattern IS NOT NULL AND at IS NOT NULL AND action IN ('add', 'remove')")
    moments = known.select(*key, "at", "action").groupBy("scope", "pattern", "at").agg(F.max("action").alias("action"))
    following = F.lead("at").over(Window.partitionBy("scope", "pattern").orderBy("at"))
    return moments.select("scope", "pattern", "action", F.col("at").alias("valid_from"), following.alias("valid_to")).where("action = 'add'").drop("action")


def lookup_keys(url: Column) -> Column:
    """All scopes and patterns that can cover a URL; none for null or a URL without a host."""
    rest = F.regexp_extract(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^?#]*)", 1)
    host = F.lower(F.regexp_replace(F.substring_index(rest, "/", 1), r"\.?(:\d*)?$", ""))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.struct(F.lit("domain").alias("scope"), F.array_join(F.slice(labels, k, F.size(labels)), ".").alias("pattern")))
    steps = F.filter(F.split(F.lower(rest), "/"), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1))), lambda k: F.struct(F.lit("prefix").alias("scope"), F.concat_ws("/", host, F.array_join(F.slice(steps, 2, k - 1), "/")).alias("pattern")))
    paths = F.transform(paths, lambda p: F.struct(p["scope"].alias("scope"), F.rtrim(p["pattern"], F.lit("/")).alias("pattern")))
    own = F.array(F.struct(F.lit("host").alias("scope"), host.alias("pattern")))
    return F.when(host != "", F.array_distinct(F.concat(own, domains, paths)))


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Add blocked and entry to every capture (capture_id, url, fetched_at).

    entry names the most specific active entry, the longest pattern, and is null
    for a capture that none covers. Captures without URL, host or fetch time are not
    blocked. Columns of `captures` named blocked or entry are replaced.
    """
    intervals = validity_intervals(events)
    keys = captures.select("capture_id", "fetched_at", F.explode(lookup_keys(F.col("url"))).alias("key")).select("capture_id", "fetched_at", "key.*")
    active = keys.join(intervals, ["scope", "pattern"]).where("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
    best = F.max(F.struct(F.length("pattern").alias("size"), F.concat_ws(":", "scope", "pattern").alias("entry")))["entry"]
    found = active.groupBy("capture_id").agg(best.alias("entry"))
    return captures.drop("blocked", "entry").join(found, "capture_id", "left").withColumn("blocked", F.col("entry").isNotNull())
