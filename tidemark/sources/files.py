"""Whole-file sources: one record per file, holding its path and exact text.

Files are read as bytes (``binaryFile``) and taken as UTF-8, so line breaks,
CRLF, a leading byte-order mark and trailing newlines are kept exactly. Spark's
file index skips names starting with '_' or '.', and the visibility rule is
applied again explicitly so the result never depends on that. A file whose bytes
are not UTF-8 has a null text, which every parse rejects.

Spark's file sources never produce rows for zero-length files, so the batch
scan adds them from the file index's listing with ``value = ''``.
"""

from __future__ import annotations

from contextlib import contextmanager
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.files import is_visible

ANY_AGE = "36500d"
OPEN_COST = 64 << 10  # bytes that opening a small file counts as
FILES_PER_TASK = 1000  # of a large directory


@contextmanager
def many_small_files(spark: SparkSession):
    """Let one task read many small files, in streams started and queries run within this context.

    By default opening a file counts as 4 MB, so a task would take about 30 files however
    small they are, and a large directory would run and write as many thousand parts. The
    files of a micro-batch would also be looked up by a task each, up to 10,000 of them.
    """
    wanted = {"spark.sql.files.openCostInBytes": OPEN_COST,
              "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4 * spark.sparkContext.defaultParallelism}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _relative(path_col, directory: str):
    """Path of a listed file relative to ``directory``, whatever the URI scheme."""
    root = (urlparse(directory).path or directory).rstrip("/") + "/"
    start = F.instr(path_col, F.lit(root)) + F.lit(len(root))
    return F.substring(path_col, start, F.lit(1 << 30))


def _binary_reader(spark: SparkSession, stream: bool = False):
    reader = spark.readStream if stream else spark.read
    # A file is new until it was read, however old it is.
    return reader.format("binaryFile").option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)


def _text(content):
    """The file's text, or null when its bytes are not UTF-8."""
    return F.try_validate_utf8(content.cast("string"))


def _in_few_parts(files: DataFrame, n_files: int) -> DataFrame:
    """``files`` with so many partitions that a task reads many small files, whenever the query runs."""
    return files.coalesce(max(4 * files.sparkSession.sparkContext.defaultParallelism, n_files // FILES_PER_TASK))


def _listed_files(files: DataFrame) -> list[str]:
    """``files.inputFiles()`` of a large directory: fetched as one text, as a call for each path takes long."""
    join = files.sparkSession.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join
    return [path for path in join("\n", files._jdf.inputFiles()).split("\n") if path]


def empty_files(spark: SparkSession, directory: str, raw: DataFrame | None = None, paths: list[str] | None = None) -> DataFrame:
    """Visible zero-length files under ``directory`` (``path`` relative).

    Spark's file index lists every file, empty ones included, but its scans
    skip empty files; the difference is found with an anti-join on paths that
    reads no file contents.
    """
    raw = raw if raw is not None else _binary_reader(spark).load(directory)
    paths = _listed_files(raw) if paths is None else paths
    # The index gives percent-encoded URIs, the scan plain paths.
    listed = spark.createDataFrame(pa.table({"abs_path": pa.array(map(unquote, paths), pa.string())}))
    listed = listed.select(_relative(F.col("abs_path"), directory).alias("path"))
    scanned = _in_few_parts(raw, len(paths)).select(_relative(F.col("path"), directory).alias("path"))
    return listed.join(scanned, "path", "left_anti")


def modification_times(spark: SparkSession, directory: str, paths: list[str]) -> list[tuple[str, int]]:
    """``(path, modification time in ms)`` of the given files under ``directory`` (a short list)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for rel in paths:
        p = jvm.org.apache.hadoop.fs.Path(f"{directory.rstrip('/')}/{rel}")
        out.append((rel, p.getFileSystem(conf).getFileStatus(p).getModificationTime()))
    return out


def scan_whole_files(spark: SparkSession, directory: str, with_meta: bool = False) -> DataFrame:
    """One row per visible file under ``directory``: ``path`` (relative) and ``value`` (whole text).

    With ``with_meta`` the rows also carry ``length`` (bytes) and ``modified_at``
    (null for empty files).
    Works for any Hadoop file system URI (``file://``, object stores).
    """
    raw = _binary_reader(spark).load(directory)
    paths = _listed_files(raw)
    files = _in_few_parts(raw, len(paths)).select(
        _relative(F.col("path"), directory).alias("path"), _text(F.col("content")).alias("value"),
        F.col("length"), F.col("modificationTime").alias("modified_at"))
    empties = empty_files(spark, directory, raw, paths).select(
        "path", F.lit("").alias("value"), F.lit(0).cast("bigint").alias("length"),
        F.lit(None).cast("timestamp").alias("modified_at"))
    out = files.unionByName(empties).where(is_visible(F.col("path")))
    return out if with_meta else out.select("path", "value")


def stream_whole_files(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None):
    """A stream of the non-empty visible files arriving under ``directory``: ``path``, ``value``, ``modified_at``.

    Each file is delivered once; progress is kept in the query's checkpoint.
    """
    reader = _binary_reader(spark, stream=True).schema(
        "path string, modificationTime timestamp, length bigint, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(directory)
    return raw.select(_relative(F.col("path"), directory).alias("path"),
                      _text(F.col("content")).alias("value"),
                      F.col("modificationTime").alias("modified_at")).where(is_visible(F.col("path")))
