"""Where jobs write, and how a table is replaced only after a complete write.

Parquet has no transaction log, so a table that is rewritten by every load is
kept as numbered versions under one root: ``<root>/v=<n>``.  A version counts
only once Spark's ``_SUCCESS`` marker is in it, so a reader never sees a
half-written table, and a crash leaves the previous version in force.

Scratch output goes under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a local master without one, a fresh local folder is set, as in tests;
    on a cluster a shared folder must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierflow-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work root."""
    return f"{work_root(spark)}/tierflow/{label}-{uuid.uuid4().hex[:12]}"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    versions = []
    for name in list_dir(spark, root):
        m = _VERSION.match(name)
        if m and exists(spark, f"{root}/{name}/_SUCCESS"):
            versions.append(int(m.group(1)))
    return sorted(versions)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def _without_copies(df: DataFrame, place: Sequence[str], key: str) -> DataFrame:
    """``df`` with one of each row that repeats.  Copies agree in ``place`` and ``key``,
    and come to stand side by side in the order in which the table is written."""
    side_by_side = df.withColumn("_row", F.xxhash64(*df.columns))
    number = F.row_number().over(Window.partitionBy(*place, key, "_row").orderBy(key))
    return side_by_side.withColumn("_copy", number).where("_copy = 1").drop("_row", "_copy")


def by_partition(
    df: DataFrame, partitions: Sequence[str], rows_per_file: int = 2_000_000, distinct_by: str | None = None
) -> DataFrame:
    """``df`` with the rows of each storage partition in one task, or in several if they
    are more than ``rows_per_file``.

    Rows are hash-partitioned over as many tasks as the row count asks for, so a task
    writes many small storage partitions and each of them gets one file.  There are at
    most as many large ones as tasks, so their list is broadcast.  ``df`` is read twice,
    the first time for its partition columns only.

    With ``distinct_by``, rows that repeat are written once.  They must agree in this
    column, which few other rows share.  They meet where they are written, so long
    values are shuffled once and not held in a hash table.
    """
    sizes = df.groupBy(*[F.col(c).alias(f"_size_{c}") for c in partitions]).agg(F.count(F.lit(1)).alias("_rows"))
    total, largest = sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-(total or 0) // rows_per_file))
    if (largest or 0) <= rows_per_file:
        dealt = df.repartition(tasks, *partitions)
        return _without_copies(dealt, partitions, distinct_by) if distinct_by else dealt
    large = sizes.where(F.col("_rows") > rows_per_file)
    same = F.lit(True)
    for c in partitions:
        same = same & F.col(c).eqNullSafe(F.col(f"_size_{c}"))
    files = F.coalesce(F.ceil(F.col("_rows") / rows_per_file), F.lit(1))
    salted = df.join(F.broadcast(large), same, "left").select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), files).alias("_salt")
    )
    dealt = salted.repartition(tasks, *partitions, "_salt")
    return (_without_copies(dealt, [*partitions, "_salt"], distinct_by) if distinct_by else dealt).drop("_salt")


def write_version(
    df: DataFrame,
    root: str,
    version: int,
    partitions: tuple[str, ...] = (),
    rows_per_file: int = 2_000_000,
    distinct_by: str | None = None,
) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``, with partition
    columns one file per storage partition (see ``by_partition``).  Writing the same
    version again (a replay) overwrites that version only.
    """
    path = version_path(root, version)
    if partitions:
        by_partition(df, partitions, rows_per_file, distinct_by).write.mode("overwrite").partitionBy(*partitions).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def read_version(
    spark: SparkSession, root: str, schema: StructType, version: int | None = None
) -> DataFrame | None:
    """Read a complete version (the latest by default) with its declared schema,
    restoring the declared column order; ``None`` when there is none."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        return None
    df = spark.read.schema(schema).parquet(version_path(root, version))
    return df.select(*[f.name for f in schema.fields])


def local_path(path: str) -> str:
    """Filesystem path for a ``file:`` URI (used only by local helpers)."""
    parsed = urlparse(path)
    return parsed.path if parsed.scheme in ("file", "") else path


def is_local(path: str) -> bool:
    return urlparse(path).scheme in ("file", "") and os.path.isabs(local_path(path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its folders)."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.create(jpath, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the target must not exist yet."""
    fs, jpath = _hadoop_fs(spark, source)
    _, jtarget = _hadoop_fs(spark, target)
    if fs.exists(jtarget):
        raise FileExistsError(target)
    fs.mkdirs(jtarget.getParent())
    if not fs.rename(jpath, jtarget):
        raise OSError(f"could not move {source} to {target}")


def move_all(spark: SparkSession, folder: str, pattern: str, target: str) -> int:
    """Rename the entries directly under ``folder`` that match ``pattern`` into the folder
    ``target``; returns how many there were.  The file system does so in one call, since
    a call for each of many small files takes longer than the renames."""
    escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, found = _hadoop_fs(spark, f"{escaped}/{pattern}")
    count = len(fs.globStatus(found) or ())
    if count:
        _, jtarget = _hadoop_fs(spark, target)
        fs.mkdirs(jtarget)
        sc = spark.sparkContext
        words = sc._gateway.new_array(sc._jvm.java.lang.String, 3)
        words[0], words[1], words[2] = "-mv", str(found), re.sub(r"/*$", "/", target)
        shell = sc._jvm.org.apache.hadoop.fs.FsShell(sc._jsc.hadoopConfiguration())
        if shell.run(words):
            raise OSError(f"could not move all of {folder}/{pattern} to {target}")
    return count
