"""Filter captured pages by dated URL lists.

A list is a history of dated entries: on a day, a pattern is added to a list or removed from it.
The history of each pattern becomes validity intervals, and every capture is judged by the
entries that were active when it was fetched: an as-of join on the pattern.

A pattern is a host with an optional path prefix, such as ``example.org`` or
``example.org/forum``. It covers the host's subdomains and everything below the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.expressions import let


def url_key(url: Column) -> Column:
    """``host/path`` of a URL: host in lower case without port, user or ``www.``; no query or fragment."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.lower(F.split_part(bare, F.lit("/"), F.lit(1))), r"^.*@|^www\.|:[0-9]*$|\.$", "")
    host = F.regexp_replace(host, r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/]*(/.*)$", 1), "/+", "/")
    return F.concat(host, F.regexp_replace(path, "/$", ""))


def candidate_patterns(url: Column) -> Column:
    """All patterns that cover a URL: each parent domain, with each path prefix."""

    def of_parts(p: Column) -> Column:
        labels = F.split(F.get(p, 0), r"\.")
        hosts = F.transform(
            F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
        )
        paths = F.transform(
            F.sequence(F.lit(1), F.size(p)),
            lambda n: F.array_join(F.slice(p, 2, n - 1), "/"),
        )
        return F.flatten(
            F.transform(hosts, lambda h: F.transform(paths, lambda x: F.when(x == "", h).otherwise(F.concat_ws("/", h, x))))
        )

    return F.array_distinct(let(F.split(url_key(url), "/"), of_parts))


def active_intervals(entries: DataFrame) -> DataFrame:
    """One row per pattern: ``pattern`` and ``intervals``, the days on which each list held it.

    ``entries`` has list_name, pattern, day (date) and active (true: added, false: removed). An
    interval runs from ``since`` up to, not including, ``until`` (NULL: still active). Of several
    entries for one day an addition wins. Entries without list, pattern or day are left out.
    As entries are dated by day, a pattern's history is bounded by the days a list has existed.
    """
    daily = (
        entries.where("list_name IS NOT NULL AND pattern IS NOT NULL AND day IS NOT NULL")
        .groupBy(url_key(F.col("pattern")).alias("pattern"), "list_name", "day")
        .agg(F.max(F.coalesce("active", F.lit(False))).alias("active"))
    )
    history = F.sort_array(F.collect_list(F.struct("day", "active")))
    intervals = let(
        history,
        lambda h: F.transform(
            F.filter(F.transform(h, lambda e, i: F.struct(e.alias("e"), F.get(h, i + 1)["day"].alias("next"))), lambda x: x["e"]["active"]),
            lambda x: F.struct(x["e"]["day"].alias("since"), x["next"].alias("until")),
        ),
    )
    per_list = daily.groupBy("pattern", "list_name").agg(intervals.alias("spans"))
    return (
        per_list.select("pattern", "list_name", F.inline("spans"))
        .groupBy("pattern")
        .agg(F.sort_array(F.collect_list(F.struct("list_name", "since", "until"))).alias("intervals"))
    )


def filter_urls(captures: DataFrame, entries: DataFrame, url_col: str = "url", fetched_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``matches`` and ``blocked``.

    ``matches`` lists (list_name, pattern) of the entries active at fetch time that cover the URL,
    sorted; ``blocked`` says whether there are any. Captures without URL or fetch time match
    nothing and pass. Repeated captures each keep their row; columns of these names are replaced.

    URLs are matched by distinct URL and fetch day, so a host with many captures of the same pages
    is judged once for each, and each pattern has one row on the list side: no row multiplies.
    """
    day = F.to_date(fetched_col)
    keyed = captures.drop("matches", "blocked").withColumns({"_url": F.col(url_col), "_day": day})
    asked = keyed.select("_url", "_day").where("_url IS NOT NULL AND _day IS NOT NULL").distinct()
    active = F.filter(
        "intervals", lambda x: (x["since"] <= F.col("_day")) & (x["until"].isNull() | (F.col("_day") < x["until"]))
    )
    found = (
        asked.withColumn("pattern", F.explode(candidate_patterns(F.col("_url"))))
        .join(active_intervals(entries), "pattern")
        .select("_url", "_day", "pattern", F.explode(active).alias("entry"))
        .groupBy("_url", "_day")
        .agg(F.array_sort(F.collect_set(F.struct("entry.list_name", "pattern"))).alias("matches"))
    )
    none = F.array().cast("array<struct<list_name:string,pattern:string>>")
    return (
        keyed.join(found, ["_url", "_day"], "left")
        .drop("_url", "_day")
        .withColumn("matches", F.coalesce("matches", none))
        .withColumn("blocked", F.size("matches") > 0)
    )
