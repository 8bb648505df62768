"""Published tables that stay readable while they are replaced.

A table's folder has two places for data, ``_a`` and ``_b``, and a folder ``_current``
of empty files named ``<number>-<place>``. The file with the highest number says where
the table is. A new version is written to the other place; only when all of it is there
does one new file make it current. Creating an empty file either happens or doesn't, on
object stores too, so a crash at any moment leaves the earlier table in use.

The version before the current one stays until the next write, so jobs that still read
it can finish, and a job can write what it computes from the table it replaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rosterkit.session import hadoop_path

PLACES = ("_a", "_b")


class ConcurrentWriteError(RuntimeError):
    """Another job published the table while this one was writing it."""


def _latest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and place of the current version; 0 and None if there is none."""
    fs, folder = hadoop_path(spark, path.rstrip("/") + "/_current")
    if not fs.exists(folder):
        return 0, None
    names = [status.getPath().getName().split("-") for status in fs.listStatus(folder)]
    return max(((int(number), place) for number, place in names), default=(0, None))


def version_number(spark: SparkSession, path: str) -> int:
    """How often a table was published at ``path``."""
    return _latest(spark, path)[0]


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder with the files of the table published at ``path``, if one is."""
    place = _latest(spark, path)[1]
    return f"{path.rstrip('/')}/{place}" if place else None


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder to write the next version of a table to, replacing what is in it. It
    becomes the current one if the block ends without an error."""
    number, place = _latest(spark, path)
    target = PLACES[place == PLACES[0]]
    yield f"{path.rstrip('/')}/{target}"
    if _latest(spark, path)[0] != number:
        raise ConcurrentWriteError(f"{path} was published by another job in the meantime")
    fs, marker = hadoop_path(spark, f"{path.rstrip('/')}/_current/{number + 1:012d}-{target}")
    fs.create(marker, False).close()
