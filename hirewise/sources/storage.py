"""Looking at and publishing folders through Spark's own file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession

RELEASES, PUBLISHED = "_releases", "_PUBLISHED"


def _open(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _open(spark, path)
    return bool(fs.exists(hpath))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, hpath = _open(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def file_sizes(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and length in bytes of the file at ``path``, or of each file in that folder, empty ones included."""
    fs, hpath = _open(spark, path)
    return sorted((s.getPath().getName(), s.getLen()) for s in fs.listStatus(hpath) if s.isFile())


def new_release(spark: SparkSession, root: str) -> str:
    """Folder for the next release: new versions of tables that will replace the old ones at once.

    Write each table to ``<folder>/<name>.parquet``, then call :func:`publish`.
    Until then readers see the earlier versions; what a stopped job has left
    there is never read. One job at a time may write to ``root``.
    """
    taken = [int(name) for name in children(spark, f"{root.rstrip('/')}/{RELEASES}") if name.isdigit()]
    return f"{root.rstrip('/')}/{RELEASES}/{max(taken, default=0) + 1:08d}"


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, and its folder where absent."""
    fs, hpath = _open(spark, path)
    fs.create(hpath).close()


def publish(spark: SparkSession, release: str) -> None:
    """Make all tables of a release current, by creating one empty file."""
    create_empty(spark, f"{release}/{PUBLISHED}")


def released_path(spark: SparkSession, root: str, table_file: str) -> str | None:
    """Where the last published release that holds ``table_file`` has it."""
    base = f"{root.rstrip('/')}/{RELEASES}"
    for name in reversed(children(spark, base)):
        if {PUBLISHED, table_file} <= set(children(spark, f"{base}/{name}")):
            return f"{base}/{name}/{table_file}"
    return None
