"""Tables that change all at once: folders of rows, and a log of which count.

Each write puts its rows into a new folder ``<table>/data/<id>``.  Only once it has
ended does a file ``<table>/_versions/<number>`` name the folders that make up the
table from then on.  A write that fails halfway leaves the version before it as it
was, and readers of that version keep their files.

The number can be taken once: of two writers that start from the same version, one
commits and the other gets a ``ConcurrentWriteError``.  That needs a file system
whose rename is atomic and refuses an existing target (HDFS, ABFS) or a local one;
on stores without it, a table needs one writer at a time.

Folders that no version in use names stay until someone deletes them
(``unused_folders`` lists them).
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postlake.session import located, path_exists


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table since it was read."""


@dataclass(frozen=True)
class Version:
    """A table's state: its number, 0 before the first write, and its folders."""

    number: int = 0
    folders: tuple[str, ...] = ()


def _names(spark: SparkSession, path: str) -> list[str]:
    filesystem, folder = located(spark, path)
    return [s.getPath().getName() for s in filesystem.listStatus(folder)] if filesystem.exists(folder) else []


def latest_version(spark: SparkSession, path: str) -> Version:
    """The newest committed version of the table at ``path``."""
    numbers = [int(name) for name in _names(spark, f"{path}/_versions") if name.isdigit()]
    if not numbers:
        return Version()
    filesystem, file = located(spark, f"{path}/_versions/{max(numbers):012d}")
    stream = filesystem.open(file)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(max(numbers), tuple(json.loads(text)))


def read_version(spark: SparkSession, path: str, version: Version | None = None) -> DataFrame:
    """The rows of the table at ``path``, by default of its newest version.

    A folder of Parquet files without a log, as other tools write it, is read as it is.
    """
    version = version or latest_version(spark, path)
    return spark.read.parquet(*(f"{path}/{folder}" for folder in version.folders) if version.number else [path])


def has_rows_stored(spark: SparkSession, path: str) -> bool:
    """Whether anything readable is stored at ``path``."""
    return latest_version(spark, path).number > 0 or any(
        not name.startswith(("_", ".")) and name != "data" for name in _names(spark, path)
    )


def write_rows(df: DataFrame, path: str, label: str = "") -> str:
    """Write ``df`` to a new folder of the table, which no version names yet.

    The folder's name starts with ``label``.
    """
    folder = f"data/{label}{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    return folder


def commit(spark: SparkSession, path: str, folders: tuple[str, ...], after: Version) -> Version:
    """Make ``folders`` the table's rows, unless it changed since version ``after``."""
    number = after.number + 1
    target = f"{path}/_versions/{number:012d}"
    filesystem, draft = located(spark, f"{target}.{uuid.uuid4().hex}.draft")
    stream = filesystem.create(draft)
    stream.write(json.dumps(folders).encode())
    stream.close()
    try:
        if filesystem.getUri().getScheme() == "file":  # whose rename replaces its target
            os.link(draft.toUri().getPath(), located(spark, target)[1].toUri().getPath())
        elif path_exists(spark, target) or not filesystem.rename(draft, located(spark, target)[1]):
            raise FileExistsError(target)
    except FileExistsError:
        raise ConcurrentWriteError(f"{path} changed since version {after.number}") from None
    finally:
        filesystem.delete(draft, False)
    return Version(number, folders)


def replace_rows(df: DataFrame, path: str) -> str:
    """Make ``df`` the table's only rows and return the folder that holds them.

    ``df`` may read the table itself.
    """
    spark = df.sparkSession
    before = latest_version(spark, path)
    folder = write_rows(df, path)
    commit(spark, path, (folder,), before)
    return f"{path}/{folder}"


def append_rows(df: DataFrame, path: str) -> None:
    """Add ``df`` to the table's rows, whatever other writers add meanwhile."""
    spark, folder = df.sparkSession, write_rows(df, path)
    while True:
        before = latest_version(spark, path)
        try:
            commit(spark, path, (*before.folders, folder), before)
            return
        except ConcurrentWriteError:
            continue


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table that its newest version doesn't name.

    They hold replaced rows, or belong to writes that failed or still run.
    """
    used = latest_version(spark, path).folders
    return [f"{path}/data/{name}" for name in _names(spark, f"{path}/data") if f"data/{name}" not in used]
