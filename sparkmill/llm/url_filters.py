"""URL lists as they stood when each page was fetched.

List entries are dated: a domain is added on one day and may be removed on
another.  They become validity intervals, and every capture is joined with
the entries for its host and the domains above it that were valid at that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.store import saved


def validity(changes: DataFrame) -> DataFrame:
    """``domain, since, until`` from dated changes ``domain, at, listed`` (boolean).

    An entry holds from its addition up to, not including, the next removal;
    ``until`` is null while it holds.  Of changes of one domain at one time,
    an addition wins.  Changes without domain, time or kind are ignored.
    """
    usable = changes.filter("domain is not null and at is not null and listed is not null")
    each = usable.groupBy(F.lower("domain").alias("domain"), "at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("domain").orderBy("at")
    turns = (each.withColumn("was", F.coalesce(F.lag("listed").over(order), F.lit(False)))
             .filter(F.col("listed") != F.col("was")))
    return turns.withColumn("until", F.lead("at").over(order)).filter("listed").select(
        "domain", F.col("at").alias("since"), "until")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id, fetched_at, blocked, domain``: each capture under the list of its time.

    ``captures`` has ``page_id, url, fetched_at``.  A listed domain covers its
    subdomains; ``domain`` is the widest listed one.  URLs without host, null
    URLs and null times are not blocked.  Repeated rows give one row.
    """
    entries = saved(validity(changes), "list-entries")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    labels = F.split(F.rtrim(host, F.lit(".")), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    pages = captures.select("page_id", "url", "fetched_at").distinct()
    asked = pages.select("page_id", "url", "fetched_at", F.explode(above).alias("domain"))
    valid = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = (asked.join(entries, "domain").filter(valid).groupBy("page_id", "url", "fetched_at")
            .agg(F.min_by("domain", F.length("domain")).alias("domain")))
    p, h = pages.alias("p"), hits.alias("h")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ("page_id", "url", "fetched_at")]
    return p.join(h, same, "left").select(
        "p.page_id", "p.fetched_at", F.col("h.domain").isNotNull().alias("blocked"), "h.domain")
