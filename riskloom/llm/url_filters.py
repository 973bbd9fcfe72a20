"""Filter captured URLs by lists whose entries changed over time.

List entries are dated changes: a value was added to a list or removed from it.
They become validity intervals, and each capture is judged by the entries that were
active when it was fetched. A capture is looked up by its host, its parent domains
and the beginnings of its path. Keys are paired with the month, which deals a host
with very many captures over many join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from riskloom.llm.tables import stored


def normalised_host(url: Column) -> Column:
    """Host in lower case without user, port and trailing dot; null if the URL has none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def url_keys(url: Column, max_depth: int) -> Column:
    """Values that a list may hold for this URL: host, parent domains, host with leading path parts."""
    host = normalised_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(F.trim(url), r"^[^/]*//[^/?#]*/([^?#]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    paths = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(max_depth))),
                        lambda i: F.concat_ws("/", host, F.slice(parts, 1, i)))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, paths)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn changes (list_name, value, changed_at, active) into (list_name, value, valid_from, valid_to).

    The end is exclusive, and null while the entry is still active. Of changes at the
    same moment an addition counts. Rows with a null in any of the columns are ignored.
    """
    moments = (changes.select("list_name", F.lower("value").alias("value"), "changed_at", "active").dropna()
               .groupBy("list_name", "value", "changed_at").agg(F.max("active").alias("active")))
    history = Window.partitionBy("list_name", "value").orderBy("changed_at")
    return (moments.withColumn("valid_to", F.lead("changed_at").over(history)).where("active")
            .select("list_name", "value", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, changes: DataFrame, *, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at", allow_lists: tuple[str, ...] = ()) -> DataFrame:
    """Judge every capture by the list entries that were active when it was fetched.

    Result, one row per capture id: the id as ``page_id``, ``host``, ``matched_lists``
    (sorted) and ``blocked``: on some list that is not an allow list, and on no
    allow list. A null URL, a URL without a host, or a null fetch time matches nothing.
    Captures that share an id are judged together. Other columns are ignored.
    """
    intervals = stored(validity_intervals(changes), "list_intervals")
    depth = F.size(F.split("value", "/")) - 1
    deepest, = intervals.agg(F.coalesce(F.max(depth), F.lit(0))).first()
    rows = captures.select(captures[id_col].alias("page_id"), captures[url_col].alias("url"),
                           captures[time_col].cast("timestamp").alias("fetched_at"))
    first, last = rows.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    month = lambda at: F.trunc(at, "month")
    by_month = (intervals
                .withColumn("from", F.greatest("valid_from", F.lit(first).cast("timestamp")))
                .withColumn("to", F.least("valid_to", F.lit(last).cast("timestamp")))
                .where(F.col("from") <= F.col("to"))
                .withColumn("month", F.explode(F.sequence(month("from"), month("to"), F.expr("interval 1 month")))))
    keyed = (rows.where("fetched_at is not null")
             .select("page_id", "fetched_at", month(F.col("fetched_at")).alias("month"),
                     F.explode(url_keys(F.col("url"), deepest)).alias("value"))
             .withColumn("value", F.lower("value")))
    matches = (keyed.join(by_month, ["value", "month"])
               .where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
               .groupBy("page_id").agg(F.array_sort(F.collect_set("list_name")).alias("matched_lists")))
    allowed = F.array(*map(F.lit, allow_lists)).cast("array<string>")
    lists = F.coalesce("matched_lists", F.array().cast("array<string>"))
    return (rows.groupBy("page_id").agg(F.min(normalised_host(F.col("url"))).alias("host"))
            .join(matches, "page_id", "left")
            .select("page_id", "host", lists.alias("matched_lists"),
                    ((F.size(lists) > 0) & ~F.arrays_overlap(lists, allowed)).alias("blocked")))
