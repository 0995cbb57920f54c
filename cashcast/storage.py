"""Where jobs keep the tables, checkpoints and models they write.

Jobs write under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach. When the
setting is missing on a local-mode session (tests, a laptop) a private
temporary folder is created; on a cluster a missing setting is an error,
never a silent machine-local path.

Results that are rebuilt again and again in one place are kept as versions:
each run writes a folder of its own, and an empty marker file, created last,
makes it the current one. Readers follow the newest marker, so they see the
old tables or the new ones, never a part, and a run that breaks off changes
nothing for them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write to on a cluster"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="cashcast-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key] + "/rdd-checkpoints")
    return _LOCAL_FALLBACK[key]


def _path(spark: SparkSession, path: str):
    """The Hadoop path and its file system, in whatever store the scheme names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    found, store = _path(spark, path)
    return store.exists(found) and store.getFileStatus(found).isDirectory()


def _names(spark: SparkSession, folder: str) -> list[str]:
    if not is_folder(spark, folder):
        return []
    found, store = _path(spark, folder)
    return sorted(entry.getPath().getName() for entry in store.listStatus(found))


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared root."""
    return f"{shared_root(spark)}/cashcast/{name}-{uuid.uuid4().hex[:12]}"


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table under ``folder`` by its name."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")


#: Folder of the marker files, each named like the version it makes current.
MARKERS = "_current"


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Folder of the newest complete version under ``folder``, or None if there is none."""
    marked = _names(spark, f"{folder}/{MARKERS}")
    return f"{folder}/{marked[-1]}" if marked else None


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """A folder to write the next version's tables to; it becomes the current one when the block ends without an error."""
    marked = _names(spark, f"{folder}/{MARKERS}")
    number = int(marked[-1][1:9]) + 1 if marked else 1
    name = f"v{number:08d}-{uuid.uuid4().hex[:12]}"
    yield f"{folder}/{name}"
    marker, store = _path(spark, f"{folder}/{MARKERS}/{name}")
    store.createNewFile(marker)


def old_versions(spark: SparkSession, folder: str) -> list[str]:
    """Folders of versions that are no longer current, and of runs that broke off before the current one.

    Nothing here deletes them: remove them once no reader that started before the current version still runs.
    """
    marked = _names(spark, f"{folder}/{MARKERS}")
    versions = [name for name in _names(spark, folder) if name.startswith("v")]
    return [f"{folder}/{name}" for name in versions if marked and name[:9] <= marked[-1][:9] and name != marked[-1]]


_INTERMEDIATE: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`cut_lineage` writes within the block when it ends.

    For jobs that store their results, and return nothing that still reads those tables.
    """
    written: list[str] = []
    token = _INTERMEDIATE.set(written)
    try:
        yield
    finally:
        _INTERMEDIATE.reset(token)
        for path in written:
            found, store = _path(spark, path)
            store.delete(found, True)


def store_tables(spark: SparkSession, name: str, tables: dict[str, DataFrame], out_dir: str | None = None) -> str:
    """Write the tables as the next version under ``out_dir``, by default a fresh folder; returns the version's folder."""
    with new_version(spark, (out_dir or new_output_dir(spark, name)).rstrip("/")) as version:
        write_tables(tables, version)
    return version


def read_stored(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A table of the current version under ``out_dir``."""
    version = current_version(spark, out_dir.rstrip("/"))
    if version is None:
        raise FileNotFoundError(f"no complete tables under {out_dir}")
    return spark.read.parquet(f"{version}/{table}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table under the shared root and read it back.

    The result survives executor loss (it no longer depends on shuffle files
    or the upstream lineage), is computed exactly once, and later reads get
    column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    written = _INTERMEDIATE.get()
    if written is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
