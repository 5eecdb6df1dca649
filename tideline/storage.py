"""Where jobs keep their tables, and how tables are published and versioned.

All tables live under the shared work folder the cluster names in ``spark.checkpoint.dir``; each job run
takes a fresh sub-folder, so concurrent or repeated runs never write over each other. Parquet has no
MERGE, so a table that is rewritten from itself is either staged first (partition replacement) or kept
as numbered versions (landing tables and marts kept current by streams).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Only a local session without either setting gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tideline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{work_root(spark)}/tideline/{job}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (progress, version commits)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_tables(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read several Parquet tables of one schema as one."""
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def partition_folder(column: str, value: str) -> str:
    """The folder of one partition of a table, named as Spark names it."""
    return f"{column}=" + re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{}\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value)


def move_partitions(spark: SparkSession, source: str, target: str) -> None:
    """Move the partitions of table ``source`` that ``target`` doesn't have into it, without writing their rows again."""
    fs, folder = _fs_path(spark, target)
    present = set(list_children(spark, target))
    fs.mkdirs(folder)
    for name in list_children(spark, source):
        if "=" in name and name not in present:
            if not fs.rename(_fs_path(spark, f"{source}/{name}")[1], _fs_path(spark, f"{target}/{name}")[1]):
                raise OSError(f"could not move {source}/{name} to {target}")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new table (the folder must not exist yet)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def publish_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: str) -> None:
    """Publish ``df`` into a date-partitioned table: create it on first use; afterwards replace only the
    partitions that ``df`` holds rows for, leaving every other partition untouched."""
    # One writer task per partition value: the mart's date partitions then hold one file each,
    # instead of one file per (shuffle task, date).
    df = df.repartition(partition_by)
    if not path_exists(spark, path):
        write_table(df, path, partition_by)
        return
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def checkpoint_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                     partition_by: str | None = None) -> DataFrame:
    """Materialise ``df`` at ``path`` and read it back: cuts lineage and survives executor loss."""
    write_table(df, path, partition_by)
    return read_table(spark, path, schema)


class VersionedTable:
    """A table kept as numbered, immutable versions ``v=<n>`` under one folder.

    A version becomes visible only once its commit marker is written, so a crash mid-write leaves the
    previous version current, and re-running the same version number rewrites it idempotently.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: str | None = None):
        self.spark, self.path, self.schema, self.partition_by = spark, path, schema, partition_by

    def _dir(self, version: int) -> str:
        return f"{self.path}/v={version:09d}"

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            if name.startswith("v=") and path_exists(self.spark, f"{self.path}/{name}/_COMMITTED"):
                out.append(int(name[2:]))
        return sorted(out)

    def read_all(self) -> DataFrame:
        """The rows of all committed versions together."""
        return read_tables(self.spark, [self._dir(v) for v in self.versions()], self.schema)

    def write_all(self, df: DataFrame, version: Column | str) -> None:
        """Write the rows of several versions in one pass; each becomes visible by a ``commit`` of its own."""
        name = F.format_string("%09d", version)
        (df.select(*self.schema.fieldNames(), name.alias("v")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(self.path))

    def commit(self, version: int) -> None:
        write_text(self.spark, f"{self._dir(version)}/_COMMITTED", str(version))

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest() if version is None else version
        if v is None:
            return empty(self.spark, self.schema)
        return read_table(self.spark, self._dir(v), self.schema)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        d = self._dir(version)
        w = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if self.partition_by:
            w = w.partitionBy(self.partition_by)
        w.parquet(d)
        self.commit(version)
        return read_table(self.spark, d, self.schema)
