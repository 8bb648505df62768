"""Duplicate rows and duplicate keys.

Everything here is set-based. Per-key facts come from ``groupBy(key)``
aggregates, which combine map-side, so a placeholder key that covers a large
share of all rows never lands whole in one task. Per-row decisions come from
joining rows with the facts of repeated keys only: broadcast when that table
is small enough (checked), so the rows are not shuffled at all, otherwise a
shuffle join whose skewed key partition adaptive execution splits. No window
is partitioned by the key over row-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.joins import MAX_BROADCAST_ROWS, join_by_key
from rosterkit.operators.sequence import number_rows

SAME_PERSON = "same_person"
COLLISION = "collision"

# Decision for each row of a key after exact copies are gone.
KEEP = "keep"  # key held once, the chosen row of a re-entered person, or the first row of a shared key
DROP = "drop"  # a less complete re-entry of the same person
REKEY = "rekey"  # a later row of a key shared by different people


def drop_exact_duplicates(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    """Keep one row per distinct value of ``cols`` (null equal to null), the one
    with the smallest ``order``. Returns ``order`` followed by ``cols``.

    The grouping combines copies map-side, so even a group of copies holding a
    large share of all rows shrinks to one row per partition before the shuffle.
    """
    cols = list(cols)
    return df.groupBy(*cols).agg(F.min(order).alias(order)).select(order, *cols)


def duplicate_keys(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keys held by two or more rows: ``row_count`` and the first ``order``."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"), F.min(order).alias(f"first_{order}"))
        .where(F.col("row_count") > 1)
    )


def classify_key_conflicts(df: DataFrame, key: str, identity: str, order: str) -> DataFrame:
    """Per repeated key: distinct non-null identities and the kind of conflict.

    Exactly one distinct identity means the same person entered again (an
    identity of {A, null} included); any other count is a collision.
    """
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(identity)).alias("distinct_names"),
    )
    kind = F.when(F.col("distinct_names") == 1, F.lit(SAME_PERSON)).otherwise(F.lit(COLLISION))
    return stats.where(F.col("row_count") > 1).select(key, "row_count", "distinct_names", kind.alias("kind"))


def key_suffix(key: Column, prefix: str) -> Column:
    """The number after ``prefix`` for keys of the form prefix + ASCII digits.

    Leading zeros don't count. A number that no bigint can hold fails the job and
    names the key, since new keys couldn't be numbered above it.
    """
    digits = F.substr(key, F.lit(len(prefix) + 1))
    plain = key.startswith(F.lit(prefix)) & digits.rlike("^[0-9]+$")
    number = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    fits = (F.length(number) < 19) | ((F.length(number) == 19) & (number <= F.lit(str(2**63 - 1))))
    too_large = F.raise_error(F.concat(F.lit("the number of this ID is too large: "), key)).cast("bigint")
    return F.when(plain & fits, number.try_cast("bigint")).when(plain, too_large)


def max_key_suffix(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """One row, ``max_suffix``: the largest number used after ``prefix``."""
    return df.agg(F.max(key_suffix(F.col(key), prefix)).cast("bigint").alias("max_suffix"))


# Completeness counts occupy the bits above this many; the order value below.
_PACK_BITS = 56


def order_fits_packing(order_type: str, low, high, worst) -> bool:
    """Whether (completeness, order) fits one bigint, given the order's type,
    its smallest and largest value and the largest completeness count:
    integral, non-negative orders below 2^56 and small counts."""
    if order_type not in ("bigint", "int", "smallint", "tinyint"):
        return False
    if low is None:
        return True
    return low >= 0 and high < (1 << _PACK_BITS) and (worst or 0) < (1 << (62 - _PACK_BITS))


def packing_bounds(order: str, completeness: str) -> list[Column]:
    """The aggregates :func:`order_fits_packing` needs, to fold into another pass."""
    return [F.min(order).alias("__low"), F.max(order).alias("__high"), F.max(completeness).alias("__worst")]


def _packable_order(df: DataFrame, order: str, completeness: str) -> bool:
    if dict(df.dtypes).get(order) not in ("bigint", "int", "smallint", "tinyint"):
        return False
    bounds = df.agg(*packing_bounds(order, completeness)).first()
    return order_fits_packing(dict(df.dtypes)[order], bounds["__low"], bounds["__high"], bounds["__worst"])


def key_profile(
    df: DataFrame, key: str, identity: str, order: str, completeness: str, packable: bool | None = None
) -> DataFrame:
    """One row per repeated key with what resolution needs, in one aggregate.

    ``same_person`` holds when the key has exactly one distinct non-null
    identity; ``keep_order`` is the row with the fewest nulls, the earliest
    among equals. When the order is a small non-negative integer the pair
    (nulls, order) is packed into one bigint so the whole aggregate runs as a
    hash aggregate; otherwise it is taken as the smallest struct. ``packable``
    may pass that decision in when it was made in an earlier pass.
    """
    if packable is None:
        packable = _packable_order(df, order, completeness)
    if packable:
        packed = F.shiftleft(F.col(completeness).cast("bigint"), _PACK_BITS) + F.col(order).cast("bigint")
        best = F.min(packed)
        keep = F.col("__best").bitwiseAND(F.lit((1 << _PACK_BITS) - 1))
    else:
        best = F.min(F.struct(F.col(completeness).alias("c"), F.col(order).alias("o")))
        keep = F.col("__best.o")
    profile = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min(order).alias("__first"),
        F.count_distinct(F.col(identity)).alias("__names"),
        best.alias("__best"),
    )
    return profile.where(F.col("__rows") > 1).select(
        key,
        F.col("__first").alias("first_order"),
        (F.col("__names") == 1).alias("same_person"),
        keep.cast(df.schema[order].dataType).alias("keep_order"),
        F.col("__rows").alias("key_rows"),
    )


def classify_rows(
    df: DataFrame,
    key: str,
    identity: str,
    order: str,
    completeness: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    packable: bool | None = None,
    copies_by: Sequence[str] | None = None,
) -> DataFrame:
    """Attach to each row its ``action`` (keep, drop or rekey), the first ``order`` of
    its key (``first_order``) and that of the key's most complete row (``keep_order``).

    With ``copies_by``, ``df`` may hold copies: rows equal in these columns, which
    include the key. Only the earliest of them is returned. Copies change none of the
    facts of a key, so they are dropped in the shuffle that brings rows and facts
    together."""
    profile = key_profile(df, key, identity, order, completeness, packable)

    def without_copies(joined: DataFrame) -> DataFrame:
        if copies_by is None:
            return joined
        return drop_exact_duplicates(joined, [*copies_by, "first_order", "same_person", "keep_order"], order)

    joined = join_by_key(df, profile, key, "left", max_broadcast_rows, "key_rows", without_copies)
    action = (
        F.when(F.col("first_order").isNull(), F.lit(KEEP))
        .when(F.col("same_person"), F.when(F.col(order) == F.col("keep_order"), F.lit(KEEP)).otherwise(F.lit(DROP)))
        .when(F.col(order) == F.col("first_order"), F.lit(KEEP))
        .otherwise(F.lit(REKEY))
    )
    return joined.withColumn("action", action).drop("same_person")


def keep_most_complete(df: DataFrame, key: str, identity: str, order: str, completeness: str) -> DataFrame:
    """Per key of one re-entered person: the ``order`` of the row kept."""
    profile = key_profile(df, key, identity, order, completeness)
    return profile.where("same_person").select(key, F.col("keep_order").alias(order))


def assign_new_keys(
    rows: DataFrame, key: str, order: str, first_order: str, prefix: str, max_suffix: int | None
) -> DataFrame:
    """Give each row a new key ``prefix + (max_suffix + k)``, where ``k`` counts
    the rows from 1 by the first order of their old key, then their own order.

    Adds ``old_key`` with the previous key and replaces ``key``.
    """
    base = int(max_suffix or 0)
    numbered = number_rows(rows, [first_order, order], "__k")
    new_key = F.concat(F.lit(prefix), (F.lit(base).cast("bigint") + F.col("__k")).cast("string"))
    return numbered.withColumn("old_key", F.col(key)).withColumn(key, new_key).drop("__k")


def resolve_keys(
    classified: DataFrame,
    key: str,
    order: str,
    prefix: str,
    max_suffix: int | None,
    rekeyed: DataFrame | None = None,
) -> DataFrame:
    """Rows after resolution: kept rows as they are, re-keyed rows with new
    keys, less complete re-entries dropped. Same columns as ``classified``.
    ``rekeyed`` may hold what :func:`assign_new_keys` made of the rows to re-key."""
    kept = classified.where(F.col("action") == KEEP)
    if rekeyed is None:
        rekeyed = assign_new_keys(
            classified.where(F.col("action") == REKEY), key, order, "first_order", prefix, max_suffix
        )
    return kept.unionByName(rekeyed.drop("old_key"))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """One row of counts: rows, distinct non-null keys, keys held more than
    once and rows with a null key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    present = F.col(key).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count_if(present).cast("bigint").alias("distinct_ids"),
        F.count_if(present & (F.col("__n") > 1)).cast("bigint").alias("repeated_ids"),
        F.coalesce(F.sum(F.when(~present, F.col("__n"))), F.lit(0)).cast("bigint").alias("null_ids"),
    )


class DuplicateKeyError(ValueError):
    """A table meant to hold one row per key does not."""


def raise_unless_unique(counts_row, key: str) -> None:
    """Raise :class:`DuplicateKeyError` naming the problem in a counts row."""
    problems = []
    if counts_row["repeated_ids"]:
        problems.append(f"{counts_row['repeated_ids']} {key} values occur more than once")
    if counts_row["null_ids"]:
        problems.append(f"{counts_row['null_ids']} rows have a null {key}")
    if problems:
        raise DuplicateKeyError("; ".join(problems))
