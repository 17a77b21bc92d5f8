"""Check page captures against dated block lists, as the lists stood when each page was fetched.

List changes (`add` or `remove` of a pattern at a time) become validity intervals. An as-of join
then finds, for every capture, the entries that were active at its fetch time. Captures and
intervals meet on (pattern, period of time), so a site with very many captures or a pattern with
a long history is spread over its periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_SECONDS = 7 * 24 * 3600

# Scheme, optional user part, then the host up to a port, path, query or fragment.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"

# The same decision in SQL over views `captures` (url, fetched_at) and `changes` (list_name,
# pattern, action, changed_at) where patterns are domains only.
DOMAIN_LISTS_AT_FETCH_TIME_SQL = """
WITH hosts AS (
  SELECT DISTINCT url, fetched_at,
         lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)', 1)) AS host
  FROM captures),
latest AS (
  SELECT h.url, h.fetched_at, c.list_name, c.pattern,
         arg_max(c.action, (c.changed_at, c.action)) AS action
  FROM hosts h JOIN changes c
    ON (h.host = c.pattern OR ends_with(h.host, '.' || c.pattern)) AND c.changed_at <= h.fetched_at
  GROUP BY ALL)
SELECT url, fetched_at, count(*) AS active_entries, string_agg(DISTINCT list_name, ',' ORDER BY list_name) AS lists
FROM latest WHERE action = 'add' GROUP BY url, fetched_at
"""


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without a final dot; null if there is none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit("."))
    return F.when(host != "", host)


def url_address(url: Column) -> Column:
    """Host and path without the query, the fragment and final slashes; null without a host."""
    path = F.rtrim(F.regexp_extract(url, PATH_PATTERN, 1), F.lit("/"))
    return F.concat(url_host(url), path)


def url_patterns(url: Column) -> Column:
    """Every list pattern that covers a URL: its host, the parent domains and its own address."""
    labels = F.split(url_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.array_append(domains, url_address(url)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated changes into intervals: list_name, pattern, valid_from, valid_to (exclusive).

    An `add` holds until the next change of the same pattern on the same list; without one
    `valid_to` is null. Of changes at one moment `remove` wins. Changes with a null pattern,
    action or time are ignored, and patterns are compared in lower case.
    """
    known = changes.select("list_name", F.lower("pattern").alias("pattern"), "changed_at",
                           F.lower("action").alias("action")).dropna(
        subset=["pattern", "changed_at", "action"]) \
        .groupBy("list_name", "pattern", "changed_at").agg(F.max("action").alias("action"))
    later = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return known.withColumn("valid_to", F.lead("changed_at").over(later)) \
        .where(F.col("action") == "add") \
        .select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def active_entries(captures: DataFrame, changes: DataFrame,
                   period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per distinct (url, fetched_at) with a match: active_entries and lists (sorted array)."""
    def period(time: Column) -> Column:
        return F.floor(F.unix_timestamp(time) / period_seconds)

    wanted = captures.select("url", "fetched_at").dropna().distinct().select(
        "url", "fetched_at", period(F.col("fetched_at")).alias("period"),
        F.explode(url_patterns(F.col("url"))).alias("pattern"))
    intervals = validity_intervals(changes)
    overlapping = wanted.select("pattern", "period").distinct().join(intervals, "pattern").where(
        (period(F.col("valid_from")) <= F.col("period"))
        & (F.col("valid_to").isNull() | (period(F.col("valid_to")) >= F.col("period"))))
    return wanted.join(overlapping, ["pattern", "period"]).where(
        (F.col("valid_from") <= F.col("fetched_at"))
        & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))) \
        .groupBy("url", "fetched_at") \
        .agg(F.count(F.lit(1)).alias("active_entries"),
             F.sort_array(F.collect_set("list_name")).alias("lists"))


def check_captures(captures: DataFrame, changes: DataFrame,
                   period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Every capture with `blocked`, `active_entries` and `lists` as of its `fetched_at`.

    All rows and columns of `captures` are kept (columns with those three names are replaced).
    A capture without a URL, host or fetch time matches nothing and is not blocked.
    """
    found = active_entries(captures, changes, period_seconds).select(
        F.struct("url", "fetched_at").alias("capture"), F.struct("active_entries", "lists")
        .alias("found"))
    added = ("blocked", "active_entries", "lists")
    rows = captures.select(F.struct("url", "fetched_at").alias("capture"),
                           F.struct("*").alias("row"))
    return rows.join(found, "capture", "left").select(
        *[F.col(f"row.`{c}`") for c in captures.columns if c not in added],
        F.col("found").isNotNull().alias("blocked"),
        F.coalesce("found.active_entries", F.lit(0)).alias("active_entries"),
        F.coalesce("found.lists", F.array().cast("array<string>")).alias("lists"))
