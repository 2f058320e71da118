"""Tables that are replaced as a whole, in one atomic step.

A table keeps two folders and a small file that names the one in use. A new
version is written to the other folder, and only once it is complete does the
name change, by an atomic rename. A job that stops at any point leaves the last
complete version in use, and running it again gives the same table. As a new
version never overwrites what is being read, it may be computed from the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SLOTS = ("a", "b")


def _file(spark: SparkSession, path: str, name: str):
    """A file of the table and the file system that holds it."""
    file = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}")
    return file, file.getFileSystem(spark._jsc.hadoopConfiguration())


def in_use(spark: SparkSession, path: str) -> str | None:
    """Name of the folder below ``path`` that is in use, if one was ever chosen."""
    file, store = _file(spark, path, "_current")
    if not store.exists(file):
        return None
    stream = store.open(file)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_table(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the content of the table at ``path``."""
    spark = rows.sparkSession
    slot = _SLOTS[in_use(spark, path) == _SLOTS[0]]
    rows.hint("rebalance").write.mode("overwrite").parquet(f"{path.rstrip('/')}/{slot}")
    use_folder(spark, path, slot)


def use_folder(spark: SparkSession, path: str, folder: str) -> None:
    """Put a folder below ``path`` into use, in one atomic step."""
    new, store = _file(spark, path, "_next")
    stream = store.create(new, True)
    stream.write(bytearray(folder.encode()))
    stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    current, _ = _file(spark, path, "_current")
    hadoop.FileContext.getFileContext(store.getUri(), spark._jsc.hadoopConfiguration()).rename(
        store.makeQualified(new), store.makeQualified(current), how)


def create_table(spark: SparkSession, path: str, schema: T.StructType | str) -> None:
    """Create an empty table at ``path`` unless there is one."""
    if in_use(spark, path) is None:
        replace_table(spark.createDataFrame([], schema), path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The version in use. Read it before the table is replaced twice more."""
    slot = in_use(spark, path)
    if slot is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{slot}")
