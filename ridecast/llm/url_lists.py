"""Captured pages against dated URL lists, as the lists stood when each page was fetched.

A list says on which dates a domain was added and removed. Each entry becomes the time from one date to
the next, and every capture is held against the entries in force at its fetch time, for its own host and all
domains above it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The lower-cased host of a URL without credentials, port or final dot; null if it has none."""
    found = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?::\d*)?(?:[/?#]|$)", 1)
    return F.when(found != "", found)


def validity(changes: DataFrame) -> DataFrame:
    """``category, domain, valid_from, valid_to`` from dated ``changes`` (``category, domain, changed_on,
    listed``): an entry holds from the date it is listed until, but not on, the date it is unlisted.

    Repeats change nothing; if one date both lists and unlists an entry, it is listed. ``valid_to`` is null
    while an entry holds. Changes with a null in any column are left out."""
    key = Window.partitionBy("category", "domain").orderBy("changed_on")
    days = (
        changes.select("category", F.lower(F.trim("domain")).alias("domain"), "changed_on", "listed")
        .dropna()
        .groupBy("category", "domain", "changed_on")
        .agg(F.max("listed").alias("listed"))
        .withColumn("before", F.lag("listed", 1, False).over(key))
        .where("listed <> before")  # only real changes stay, so that each listing is followed by its end
    )
    return (
        days.withColumn("valid_to", F.lead("changed_on").over(key))
        .where("listed")
        .select("category", "domain", F.col("changed_on").alias("valid_from"), "valid_to")
    )


def _months(first: Column, last: Column) -> Column:
    return F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))


def match_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (``url``, ``fetched_on``) with ``categories``: the sorted categories under which the
    page's host, or a domain above it, was listed on the day it was fetched; an empty array if none.

    All rows and columns stay, repeats included; a column called ``categories`` is replaced. A null or
    malformed URL or a null date matches nothing.

    Captures are first reduced to distinct hosts and days, so a host with a large share of all pages costs a
    row for each day. Entries are joined by domain and month, in which one changes at most once a day."""
    captures = captures.drop("categories")
    visits = captures.select(host(F.col("url")).alias("host"), F.col("fetched_on").alias("day")).dropna().distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    visits = visits.withColumn("domain", F.explode(above)).withColumn("month", F.trunc("day", "month"))
    span = captures.agg(F.max("fetched_on").alias("last_day"))
    entries = (
        validity(changes)
        .join(F.broadcast(span), F.col("valid_from") <= F.col("last_day"))  # one row
        .withColumn("month", F.explode(_months(F.col("valid_from"), F.least("last_day", F.coalesce("valid_to", "last_day")))))
    )
    matched = (
        visits.join(entries, ["domain", "month"])
        .where("day >= valid_from and (valid_to is null or day < valid_to)")
        .groupBy(F.col("host").alias("listed_host"), F.col("day").alias("listed_day"))
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
    )
    at = (host(captures.url) == matched["listed_host"]) & (captures.fetched_on == matched["listed_day"])
    found = F.coalesce(matched["categories"], F.array().cast("array<string>")).alias("categories")
    return captures.join(matched, at, "left").select(*[captures[c] for c in captures.columns], found)
