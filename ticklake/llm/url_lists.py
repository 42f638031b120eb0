"""Filtering captures by URL lists that change over time, with built-in functions only.

A list is a log of `pattern, action, category, listed_on`. A pattern is a domain, which covers its subdomains,
optionally with a path, which covers what lies beneath it: `example.com` or `example.com/forum`. The action
`block` or `allow` holds from the start of its day in UTC until the pattern's next entry, and `remove` ends it.
A capture is judged by the entries that were active when it was fetched, and the most specific one decides.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    max_by,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    trim,
    try_url_decode,
    when,
)

from ticklake.folders import materialize
from ticklake.functions.barrier import pushdown_barrier
from ticklake.functions.clock import utc_day
from ticklake.llm.columns import unpack_row
from ticklake.operators.lookup import join_lookup

# Of a pattern's entries on one day, the action that stands last here wins.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_NUM_SALTS = 256


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """The list as `pattern, action, category, valid_from, valid_to`. The end is excluded, and null if still open.

    Entries without a host, a date or a known action are ignored. An entry that repeats the one before it
    extends that interval. A pattern's entries are first reduced to one a day, so the calendar bounds its window.
    """
    action = lower(trim("action"))
    rank = array_position(lit(list(ACTIONS)), action)
    by_day = Window.partitionBy("pattern").orderBy("valid_from")
    return (
        entries.select(
            _build_pattern(
                _host_labels(col("pattern")), _path_segments(col("pattern"))
            ).alias("pattern"),
            col("listed_on").try_cast("date").alias("valid_from"),
            struct(rank.alias("rank"), action.alias("action"), "category").alias(
                "state"
            ),
        )
        .filter("state.rank > 0 AND valid_from IS NOT NULL AND pattern RLIKE '^[^/]'")
        .groupBy("pattern", "valid_from")
        .agg(F.max("state").alias("state"))
        .withColumn("is_change", ~col("state").eqNullSafe(lag("state").over(by_day)))
        .filter("is_change")
        .withColumn("valid_to", lead("valid_from").over(by_day))
        .filter("state.action != 'remove'")
        .select("pattern", "state.action", "state.category", "valid_from", "valid_to")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """To `page_id, url, fetched_at`, add `blocked` and the deciding interval's columns, which are null without one.

    The longer domain is the more specific, then the longer path. Scheme, user, port, query and the case of the
    host don't matter. A capture with a null time or without a host matches nothing, and is not blocked.
    Nor does an empty list block anything. Every row comes back, repeated or not, with its other columns.

    Each capture is looked up under every pattern that could cover it, by an equi-join that is salted unless the
    list is small, and meets at most one interval of each.
    """
    intervals = materialize(build_validity_intervals(entries))
    salt = pmod(F.hash("page_id"), lit(_NUM_SALTS))
    capture = struct(
        "url",
        utc_day(col("fetched_at").cast("timestamp")).alias("day"),
        salt.alias("salt"),
    )
    boxed = captures.select(capture.alias("capture"), struct("*").alias("given"))
    day = col("capture.day")
    is_active = (col("valid_from") <= day) & (
        col("valid_to").isNull() | (day < col("valid_to"))
    )
    verdicts = materialize(
        join_lookup(
            _generate_candidate_patterns(boxed, intervals), intervals, ["pattern"]
        )
        .filter(is_active)
        .groupBy("capture")
        .agg(
            max_by(struct(*intervals.columns), struct("n_labels", "n_segments")).alias(
                "entry"
            )
        )
    )
    decided = {name: col("entry")[name] for name in intervals.columns}
    return unpack_row(
        boxed.join(verdicts, "capture", "left"),
        blocked=decided["action"].eqNullSafe("block"),
        **decided
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures that `judge_captures` does not block, unchanged."""
    boxed = captures.select("page_id", "url", "fetched_at", struct("*").alias("given"))
    return unpack_row(flag_blocked_captures(boxed, entries).filter("NOT blocked"))


def _generate_candidate_patterns(boxed: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every suffix of a capture's host with every prefix of its path, as far as the list has patterns that deep."""
    listed = col("pattern")
    depths = intervals.agg(
        F.max(size(_host_labels(listed))), F.max(regexp_count(listed, lit("/")))
    ).first()
    most_labels, most_segments = (lit(depth or 0) for depth in depths)
    url = col("capture.url")
    n_labels = col("n_labels")
    n_segments = col("n_segments")
    return (
        boxed.select(
            "capture",
            pushdown_barrier(labels=_host_labels(url), segments=_path_segments(url)),
        )
        .filter(least(size("labels"), most_labels) > 0)
        .withColumn(
            "n_labels", explode(sequence(lit(1), least(size("labels"), most_labels)))
        )
        .withColumn(
            "n_segments",
            explode(sequence(lit(0), least(size("segments"), most_segments))),
        )
        .withColumn(
            "pattern",
            _build_pattern(
                F.slice("labels", -n_labels, n_labels),
                F.slice("segments", 1, n_segments),
            ),
        )
        .drop("labels", "segments")
    )


def _host_labels(url: Column) -> Column:
    host = lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))
    return array_remove(array_remove(split(host, r"\."), ""), "*")


def _path_segments(url: Column) -> Column:
    path = rtrim(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    named = array_remove(array_remove(split(decoded, "/"), ""), ".")

    def step(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, greatest(size(kept) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(kept, segment))

    return when(
        decoded.contains("/.."), aggregate(named, array().cast("array<string>"), step)
    ).otherwise(named)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)
