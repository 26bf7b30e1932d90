"""Sinks and file sources: Parquet tables, headered CSV in any Java charset (GBK included),
saved tables reused across runs, and the submission file.

Every writer targets a path that does not exist yet; nothing here deletes or overwrites a folder.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new folder and return the path."""
    writer = df.write.mode("errorifexists")
    if partition_by:  # rebalanced first, so that files per folder follow its size, not the tasks
        writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)
    return path


def written(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back, which cuts the lineage. An empty
    table reads back empty: its columns come from ``df``, not from the files."""
    write_parquet(df, path, partition_by)
    out = spark.read.schema(df.schema).parquet(path)
    if partition_by:
        out = out.select(*df.columns)
    return out


def _enable_java_charsets(spark: SparkSession, encoding: str) -> None:
    if encoding.replace("-", "").upper() not in ("UTF8", "USASCII", "ISO88591", "UTF16", "UTF16BE", "UTF16LE", "UTF32"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def write_csv(
    df: DataFrame,
    path: str,
    encoding: str = "UTF-8",
    header: bool = True,
    single_file: bool = False,
    null_token: str = "",
) -> str:
    """Write ``df`` as CSV in ``encoding``. Null is written as ``null_token`` (an empty field by
    default) and the empty string as a quoted empty field; with a non-empty token both read
    back exactly as they were."""
    _enable_java_charsets(df.sparkSession, encoding)
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", str(header).lower())
        .option("encoding", encoding)
        .option("charset", encoding)
        .option("nullValue", null_token)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    encoding: str = "UTF-8",
    header: bool = True,
    null_token: str = "",
    multi_line: bool = False,
) -> DataFrame:
    """Read headered CSV in ``encoding`` with a declared schema; a field equal to ``null_token``
    (by default an empty field) is null. ``multi_line`` reads fields that hold line breaks, with one
    task for each file."""
    _enable_java_charsets(spark, encoding)
    return (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("encoding", encoding)
        .option("charset", encoding)
        .option("mode", "FAILFAST")
        .option("multiLine", str(multi_line).lower())
        .option("nullValue", null_token)
        .option("emptyValue", "")
        .csv(path)
    )


def cache_key(**parts) -> str:
    """A stable digest of the parameters and input version that identify a saved table."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:32]


def input_version(df: DataFrame) -> str:
    """A digest of the path, size and modification time of every file a DataFrame reads: the version
    of its input. A file rewritten in place changes the version, so nothing saved from the old content
    is reused. Only the file listing is read, never the file contents, and one row comes back."""
    files = df.inputFiles()
    if not files:
        return "no files"
    listing = df.sparkSession.read.format("binaryFile").load(files)
    each = F.xxhash64("path", "length", "modificationTime")
    found = listing.agg(F.count("*"), F.sum("length"), F.bit_xor(each), F.sum(each % (1 << 30))).first()
    return "-".join(map(str, found))


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The data path of the first committed attempt saved under ``base``, or None."""
    try:
        marks = spark.read.schema("attempt STRING").json(f"{base}/commits/*").collect()
    except AnalysisException:
        return None
    if not marks:
        return None
    return f"{base}/data/{sorted(m.attempt for m in marks)[0]}"


def saved_path(
    spark: SparkSession, root: str, key: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None
) -> str:
    """The data path of the table saved under ``root/key``, building and saving it first when
    no complete one exists.

    Each attempt writes its own data folder and only then a commit marker, so an attempt that
    stopped half way is never read, and a restart simply writes a new attempt."""
    return saved_attempt(spark, root, key, lambda path: write_parquet(build(), path, partition_by))


def saved_attempt(spark: SparkSession, root: str, key: str, save: Callable[[str], object]) -> str:
    """The path of the first committed attempt under ``root/key``; when there is none, ``save``
    writes a new attempt (a table, a model, any folder) to the path it is given, which is then
    committed and returned."""
    base = f"{root.rstrip('/')}/{key}"
    found = committed_attempt(spark, base)
    if found:
        return found
    attempt = uuid.uuid4().hex
    save(f"{base}/data/{attempt}")
    spark.createDataFrame([(attempt,)], "attempt STRING").coalesce(1).write.mode("errorifexists").json(
        f"{base}/commits/{attempt}"
    )
    return f"{base}/data/{attempt}"


def committed_paths(spark: SparkSession, bases: str) -> list[str]:
    """Data paths of every committed saved table whose folder matches the glob ``bases``, found in one read."""
    try:
        marks = spark.read.schema("attempt STRING").json(f"{bases}/commits/*")
    except AnalysisException:
        return []
    base = F.substring_index(F.input_file_name(), "/commits/", 1)
    firsts = marks.select(base.alias("base"), "attempt").groupBy("base").agg(F.min("attempt").alias("attempt"))
    return sorted(f"{r.base}/data/{r.attempt}" for r in firsts.collect())


def saved_table(spark: SparkSession, root: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table saved under ``root/key`` if a complete one exists, else ``build()`` saved there."""
    return spark.read.parquet(saved_path(spark, root, key, build))


SUBMISSION_SCHEMA = T.StructType([T.StructField("test_id", T.LongType()), T.StructField("count", T.DoubleType())])


def submission(pred: DataFrame, id_col: str = "test_id", value_col: str = "count") -> DataFrame:
    """Submission rows: integer request id and forecast, a missing (null or NaN) forecast set to 1."""
    v = F.col(value_col).cast("double")
    return pred.select(
        F.col(id_col).cast("long").alias("test_id"),
        F.when(v.isNull() | F.isnan(v), F.lit(1.0)).otherwise(v).alias("count"),
    )


def write_submission(pred: DataFrame, path: str, single_file: bool = False) -> str:
    """Write the submission CSV with header ``test_id,count``."""
    return write_csv(submission(pred), path, header=True, single_file=single_file)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SUBMISSION_SCHEMA)
