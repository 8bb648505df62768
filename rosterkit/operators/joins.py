"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.session import remove_staged, stage

# Largest side, in rows, that is shipped to every executor. Small aggregate
# tables (one row per department, per partition, ...) stay far below it.
MAX_BROADCAST_ROWS = 200_000


_scopes = threading.local()


@contextmanager
def cache_scope() -> Iterator[None]:
    """Release, when the block ends, the tables cached or staged inside it for
    size-checked joins. Use it around work whose results are written
    out, such as one run of a job inside a long-lived stream."""
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    held: list[DataFrame] = []
    stack.append(held)
    try:
        yield
    finally:
        stack.pop()
        for df in held:
            if hasattr(df, "_staged_path"):
                remove_staged(df)
            else:
                df.unpersist()


def _held(df: DataFrame) -> DataFrame:
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(df)
    return df


def _cached(df: DataFrame) -> DataFrame:
    return _held(df.cache())


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df`` once and mark it for broadcast if it has at most
    ``max_rows`` rows; otherwise return it unmarked for a shuffle join.

    The table is cached so the count and the join share one computation.
    """
    cached = _cached(df)
    rows = cached.count()
    if rows <= max_rows:
        return F.broadcast(cached)
    cached.unpersist()
    return df


def join_by_key(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    key_counts: str | None = None,
    then: Callable[[DataFrame], DataFrame] = lambda joined: joined,
) -> DataFrame:
    """Join ``rows`` with ``facts`` (at most one row per key) without letting a
    hot key land whole in one task.

    Small ``facts`` are broadcast. Otherwise the keys holding more than
    ``total / max_broadcast_rows`` rows, of which there can be at most
    ``max_broadcast_rows``, are joined by broadcast and the remaining keys by a
    shuffle join that no longer has a hot key. Large ``facts`` are staged, so they
    are computed once for all of this. ``key_counts`` may name a column of
    ``facts``, not part of the result, that holds the rows per key; otherwise they
    are counted from ``rows``, combining map-side.

    ``then`` is applied to each part before the parts are put together. Rows of a
    key are all in one part, and grouping them by the key and more columns needs no
    shuffle after the shuffle join.
    """
    cached = _cached(facts)
    known = [key_counts] if key_counts else []
    if cached.count() <= max_broadcast_rows:
        return then(rows.join(F.broadcast(cached.drop(*known)), key, how))
    # Facts over the limit can be as many as the rows: they don't stay cached.
    facts = _held(stage(cached, "key-facts"))
    cached.unpersist()
    if key_counts:
        counts = facts.select(key, F.col(key_counts).alias("__n"))
    else:
        counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.where(F.col(key).isNotNull())
    facts = facts.drop(*known)
    total = counts.agg(F.sum("__n")).first()[0] or 0
    threshold = max(1, -(-total // max_broadcast_rows))
    hot_keys = F.broadcast(_cached(counts.where(F.col("__n") > threshold).select(key)))
    hot_facts = F.broadcast(facts.join(hot_keys, key, "left_semi"))
    cold_facts = facts.join(hot_keys, key, "left_anti")
    hot = rows.join(hot_keys, key, "left_semi").join(hot_facts, key, how)
    cold = rows.join(hot_keys, key, "left_anti").join(cold_facts, key, how)
    return then(hot).unionByName(then(cold))
