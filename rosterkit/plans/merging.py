"""Merge a new export into the cleaned table already published, and trace raw lines.

Employee IDs that were published once are in use elsewhere, so a merge never changes
or reuses them. The new export is cleaned with its own department medians; rows that
the published table already holds are dropped; and IDs are resolved over both tables
together with every published row counting as the earlier one. A published row gives
way only to a more complete one of the same person.

Only the new export is shuffled by value. Known rows are recognised by a hash of their
values, so that no whole rows of the published table are shuffled for it. A decision is
needed only on new rows and on published rows that share their ID with a new one; all
other published rows are written as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit import schema as S
from rosterkit.operators.identity import (
    DROP,
    KEEP,
    REKEY,
    check_unique,
    classify_rows,
    drop_exact_duplicates,
    key_suffix,
    order_fits_packing,
    raise_unless_unique,
    resolve_keys,
)
from rosterkit.operators.joins import cache_scope, join_by_key
from rosterkit.plans import cleaning
from rosterkit.session import remove_staged, stage
from rosterkit.sources.csv_io import write_table

ORDER = S.ORDER

# A published row may have got another ID and other medians than the new export gives.
RECOGNISED_BY = [c for c in S.RECORD_COLUMNS if c != S.KEY and c not in S.IMPUTED_COLUMNS]


def fingerprint(cols: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of several columns, ``hash_1`` and ``hash_2``: rows
    have both in common if they are equal, null equal to null."""
    # A null leaves a hash as it is, so the places of nulls are hashed as well.
    nulls = [F.col(c).isNull() for c in cols]
    return [F.xxhash64(F.lit(i), *nulls, *cols).alias(f"hash_{i}") for i in (1, 2)]


def known_rows(
    published: DataFrame, new: DataFrame, key: str, order: str, same: list[str], shared: DataFrame | None = None
) -> DataFrame:
    """``order`` of the rows of ``new`` whose key is published and whose ``same`` columns
    equal those of any published row, null equal to null. ``shared`` may hold the keys
    that are in both tables, if they are known."""
    candidates = join_by_key(new, published.select(key) if shared is None else shared, key, "left_semi")
    candidates = stage(candidates.select(order, *fingerprint(same)), "candidates")
    hashes = ["hash_1", "hash_2"]
    # As a rule few new rows are candidates. They then go to the published rows, not these to them.
    seen = published.select(*fingerprint(same)).join(candidates, hashes, "left_semi")
    return candidates.join(seen, hashes, "left_semi").select(order)


def merged_rows(published: DataFrame, new_export: DataFrame) -> DataFrame:
    """The published table with a new raw export merged in: the 19 record columns.

    The rows that need a decision are staged with it; the result reads that copy."""
    run = cleaning.CleaningRun(new_export)
    run.stage_standardized()
    new = stage(drop_exact_duplicates(run.imputed, S.RECORD_COLUMNS, ORDER), "new-rows")
    run.remove_staged()
    # Each ID is published once, so neither side of this join has a hot key.
    shared = stage(published.select(S.KEY).join(new.select(S.KEY).distinct(), S.KEY, "left_semi"), "shared-ids")
    fresh = new.join(known_rows(published, new, S.KEY, ORDER, RECOGNISED_BY, shared), ORDER, "left_anti")
    # Published rows come before all new ones. An ID has at most one, so they can share a place.
    first, last = new.agg(F.min(ORDER), F.max(ORDER)).first()
    first, last = first or 0, last or 0
    rows = published.join(shared, S.KEY, "left_semi").select(F.lit(0).cast("bigint").alias(ORDER), *S.RECORD_COLUMNS)
    rows = rows.unionByName(fresh.withColumn(ORDER, F.col(ORDER) - first + 1))
    packable = order_fits_packing(dict(rows.dtypes)[ORDER], 0, last - first + 1, len(S.RECORD_COLUMNS))
    rows = stage(cleaning.with_null_count(rows), "merged-rows")
    remove_staged(new)
    ids = published.select(S.KEY).unionByName(rows.select(S.KEY))
    largest = ids.agg(F.max(key_suffix(F.col(S.KEY), S.KEY_PREFIX))).first()[0]
    classified = classify_rows(rows, S.KEY, S.IDENTITY, ORDER, "null_count", packable=packable)
    # New IDs follow the lines of the export alone, whichever ID they had before.
    classified = classified.withColumn("first_order", F.lit(0))
    resolved = resolve_keys(classified, S.KEY, ORDER, S.KEY_PREFIX, largest).select(*S.RECORD_COLUMNS)
    return published.join(shared, S.KEY, "left_anti").select(*S.RECORD_COLUMNS).unionByName(resolved)


def merge_new_export(spark: SparkSession, published_path: str, new_export: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Merge raw rows (missing values as null) into the cleaned table published at a
    path, and return it as published then.

    Fails on a bad date or if an ID would repeat, and leaves the table as it was."""
    with cache_scope():
        merged = merged_rows(cleaning.read_cleaned(spark, published_path, fmt), new_export)
        raise_unless_unique(check_unique(merged, S.KEY).first(), S.KEY)
        write_table(merged, published_path, fmt)
    return cleaning.read_cleaned(spark, published_path, fmt)


def trace_raw_rows(raw: DataFrame) -> DataFrame:
    """Which cleaned record stands for each line of a raw export: ``line_no``;
    ``original_id``; its ``fate``; ``kept_line_no``, the line that stands for it; and
    that line's ``final_id``.

    A line is ``kept`` with its own ID, ``rekeyed``, a ``copy`` of another line, or a
    ``reentry`` of a person whose more complete row was chosen. A copy has whatever
    stands for the line it copies. Lines delivered twice are one line.

    Copies find the line they copy by a hash of the values, so that no whole rows are
    shuffled for it.
    """
    run = cleaning.CleaningRun(raw)
    cleaning.checked_rows(run)
    new_ids = stage(run.rekeyed().select(F.col(ORDER).alias("decided"), "new_id"), "new-ids")
    decided = run.classified.withColumnRenamed(ORDER, "decided")

    def traced(lines: DataFrame, fate: Column) -> DataFrame:
        return lines.join(new_ids, "decided", "left").select(
            ORDER,
            F.col(S.KEY).alias("original_id"),
            fate.alias("fate"),
            F.when(F.col("action") == DROP, F.col("keep_order")).otherwise(F.col("decided")).alias("kept_line_no"),
            F.coalesce("new_id", S.KEY).alias("final_id"),
        )

    facts = ["decided", S.KEY, "action", "keep_order"]
    fate = F.when(F.col("action") == KEEP, "kept").when(F.col("action") == REKEY, "rekeyed").otherwise("reentry")
    own = traced(decided.select(*facts, F.col("decided").alias(ORDER)), fate)

    lines = run.imputed.select(ORDER, *fingerprint(S.RECORD_COLUMNS))
    removed = lines.join(run.classified.select(ORDER), ORDER, "left_anti").dropDuplicates([ORDER])
    removed = stage(removed, "removed-lines")
    copied = removed.join(decided.select(*facts, *fingerprint(S.RECORD_COLUMNS)), ["hash_1", "hash_2"])
    return own.unionByName(stage(traced(copied, F.lit("copy")), "copied-lines"))
