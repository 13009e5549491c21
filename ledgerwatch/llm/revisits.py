"""Not-modified captures resolved to the response that they refer to.

A crawler that gets "not modified" stores headers only. The content is that of
the latest earlier full response for the same canonical URL, if the validators
of the two agree. The search is an as-of join in two steps, so that a URL with
very many captures spreads over tasks: within each hour of a URL, then over one
row for each of its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .urls import canonical_url

#: Headers that describe the stored body or one connection; those of a not-modified answer don't replace them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def _lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; of several with one name the last."""
    empty = F.create_map().cast("map<string,string>")
    entries = F.transform(F.map_entries(F.coalesce(headers, empty)), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda o: o["key"] == e["key"]))
    return F.map_from_entries(last)


def _validators_agree(new: Column, stored: Column) -> Column:
    """Entity tags decide, weakly compared; without one in the answer, the modification date."""
    tag = lambda headers: F.regexp_replace(F.trim(headers["etag"]), "^W/", "")
    date = lambda headers: F.trim(headers["last-modified"])
    return F.coalesce(F.when(new["etag"].isNotNull(), tag(new) == tag(stored)).otherwise(date(new) == date(stored)), F.lit(False))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per not-modified capture: what it refers to, and its headers.

    ``captures`` has record_id, url, captured_at (timestamp), status (int: 200 is
    a full response, 304 not modified, others are ignored) and headers (map).
    Returns record_id, canonical_url, captured_at, refers_to (record_id of the
    response), outcome and headers. Outcome is ``resolved``, ``changed`` (the
    validators of the latest earlier response differ or are missing) or
    ``no_response``; refers_to is set only if resolved. Headers are then those of
    the response, updated by the permitted ones of the capture, otherwise the
    capture's own. Of responses at the same time, the one with the largest id
    counts; one at the time of the capture itself is not earlier. Captures
    without a URL or time have no response. Repeated rows give repeated results.
    """
    rows = captures.where("status in (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("canonical_url"), "captured_at", (F.col("status") == 200).alias("full"), _lower_keys(F.col("headers")).alias("headers")
    )
    known = F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    rows = rows.withColumn("hour", F.date_trunc("hour", "captured_at"))
    response = F.struct("captured_at", "record_id", "headers")
    timed = rows.where(known)

    within = Window.partitionBy("canonical_url", "hour").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max_by(F.when(F.col("full"), response), F.when(F.col("full"), F.struct("captured_at", "record_id"))).over(within)
    same_hour = timed.withColumn("found", latest).where("not full")

    hours = timed.groupBy("canonical_url", "hour").agg(F.max_by(F.when(F.col("full"), response), F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("own"))
    before = Window.partitionBy("canonical_url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("canonical_url", "hour", F.last("own", ignorenulls=True).over(before).alias("earlier"))
    found = same_hour.join(hours, ["canonical_url", "hour"], "left").withColumn("found", F.coalesce("found", "earlier"))
    columns = ["record_id", "canonical_url", "captured_at", "headers", "found"]
    lost = rows.where(~known & ~F.col("full")).withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    found = found.select(columns).union(lost.select(columns))

    agree = _validators_agree(F.col("headers"), F.col("found.headers"))
    outcome = F.when(F.col("found").isNull(), "no_response").when(agree, "resolved").otherwise("changed")
    permitted = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    rest = F.map_filter("found.headers", lambda name, _: ~F.array_contains(F.map_keys(permitted), name))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "canonical_url", "captured_at",
        F.when(resolved, F.col("found.record_id")).alias("refers_to"),
        "outcome",
        F.when(resolved, F.map_concat(rest, permitted)).otherwise(F.col("headers")).alias("headers"),
    )
