"""Reading access logs: raw log files on any Hadoop-compatible file system, or tables.

Files are read line by line, so memory doesn't depend on their size and plain
files are split among tasks. Gzip can't be split: each file is one task, so a
large input should arrive as many files, as rotated logs do. The codec follows
the file extension, also before a number as in `access.log.gz.1`.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, functions as F

from loglens.schema import LINES_SCHEMA

#: Gzip files that Spark's reader takes for plain text, as their name goes on after `.gz`.
_NUMBERED_GZIP = r"\.gz\.[0-9]+$"
_LINES_PER_BATCH = 10_000
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _path_part(uri: Column) -> Column:
    """The path of a file URI, without scheme and authority, percent-decoded."""
    path = F.regexp_replace(uri, _SCHEME, "")
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _root_path(root: str) -> str:
    path = re.sub(_SCHEME, "", root)
    return path.rstrip("/") if path != "/" else path


def _relative_to(path: Column, roots: list[str]) -> Column:
    """`path` relative to the longest of `roots` it lies under.

    A root that is the file itself gives the file's name; a path under no
    root is kept whole.
    """
    rel = path
    for root in sorted((_root_path(r) for r in roots), key=len):
        prefix = root if root.endswith("/") else root + "/"
        rel = (
            F.when(path == F.lit(root), F.substring_index(path, "/", -1))
            .when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))
            .otherwise(rel)
        )
    return rel


def _numbered_gzip_lines(files: DataFrame) -> DataFrame:
    """`uri` and `value` of every line of gzip files read as binary files, split as Spark's text reader does."""

    def unpacked(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for uri, content in zip(batch["uri"], batch["content"]):
                packed = io.BytesIO(memoryview(content.as_buffer()))
                # One character for each byte; the reader ends lines at \r\n, \n and \r.
                text = io.TextIOWrapper(gzip.GzipFile(fileobj=packed), encoding="latin-1", newline=None)
                lines = (line.removesuffix("\n").encode("latin-1") for line in text)
                mark = b"\xef\xbb\xbf"  # dropped where it opens the file
                while part := list(islice(lines, _LINES_PER_BATCH)):
                    part[0], mark = part[0].removeprefix(mark), b""
                    yield pa.record_batch({"uri": [uri.as_py()] * len(part), "value": pa.array(part, pa.binary())})

    content = files.select(F.col("_metadata.file_path").alias("uri"), "content")
    lines = content.mapInArrow(unpacked, "uri string, value binary")
    return lines.select("uri", F.col("value").cast("string").alias("value"))


def read_logs(
    spark: SparkSession,
    paths: str | Iterable[str],
    recursive: bool = True,
    repair_utf8: bool = True,
    glob: str | None = None,
) -> DataFrame:
    """One row per line of every plain or gzip log file under `paths`.

    Returns `source_file` (the file's path relative to the given folder it
    lies under) and `value` (the line without its line break: `\\r\\n`, `\\n` or
    `\\r`). A UTF-8 byte-order mark at the very start of a file is dropped;
    nothing else is trimmed, and empty files give no rows. With `repair_utf8`
    an invalid UTF-8 byte sequence becomes U+FFFD, as a JVM string reader would
    decode it. `glob` keeps only files whose name matches it, such as
    `access*.log*`.
    """
    roots = [paths] if isinstance(paths, str) else list(paths)

    def reader(kind: str) -> DataFrameReader:
        options = {"recursiveFileLookup": "true"} if recursive else {}
        return spark.read.format(kind).options(**options, **({"pathGlobFilter": glob} if glob else {}))

    numbered = F.col("_metadata.file_name").rlike(_NUMBERED_GZIP)
    text = _with_uri(reader("text").load(roots).filter(~numbered))
    packed = reader("binaryFile").load(roots).filter(numbered)
    if packed.select("_metadata.file_name").isEmpty():
        return _named_lines(text, roots, repair_utf8)
    return _named_lines(text.union(_numbered_gzip_lines(packed)), roots, repair_utf8)


def read_log_stream(
    spark: SparkSession,
    folder: str,
    files_per_trigger: int | None = None,
    repair_utf8: bool = True,
    glob: str | None = None,
) -> DataFrame:
    """The lines of plain or gzip log files as they arrive under `folder`, as `read_logs` gives them.

    A file should appear in the folder whole, by a move: lines added to it later aren't read.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _named_lines(_with_uri(reader.text(folder)), [folder], repair_utf8)


def empty_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """`source_file` of every file under `folder` that has no bytes; Spark's readers skip those.

    The names of all files pass through the driver, as in any listing of a folder.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    listed = spark.createDataFrame([(uri,) for uri in files.inputFiles()], "uri string")

    def names(uris: DataFrame, uri: str) -> DataFrame:
        return uris.select(_relative_to(_path_part(F.col(uri)), [folder]).alias("source_file"))

    return names(listed, "uri").join(names(files, "_metadata.file_path"), "source_file", "left_anti")


def read_arriving_files(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Log files as they arrive under `folder`, unless they have no bytes: `path`, and `source_file` relative to the folder.

    Contents aren't read; `read_log_files` does that for chosen paths.
    """
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    name = _relative_to(_path_part(F.col("_metadata.file_path")), [folder])
    return reader.load(folder).select("path", name.alias("source_file"))


def read_log_files(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """The lines of some files under `folder`, as `read_logs` gives them."""
    read = []
    numbered = [path for path in paths if re.search(_NUMBERED_GZIP, path)]
    if others := sorted(set(paths) - set(numbered)):
        read.append(_with_uri(spark.read.text(_exactly(others))))
    if numbered:
        read.append(_numbered_gzip_lines(spark.read.format("binaryFile").load(_exactly(numbered))))
    return _named_lines(reduce(DataFrame.union, read), [folder], repair_utf8=True)


def _exactly(paths: list[str]) -> list[str]:
    return [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]  # file names aren't patterns


def _with_uri(text: DataFrame) -> DataFrame:
    return text.select(F.col("_metadata.file_path").alias("uri"), "value")


def _named_lines(lines: DataFrame, roots: list[str], repair_utf8: bool) -> DataFrame:
    value = F.make_valid_utf8("value") if repair_utf8 else F.col("value")
    return lines.select(_relative_to(_path_part(F.col("uri")), roots).alias("source_file"), value.alias("value"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Log lines kept as a Parquet table of `source_file`, `line_no`, `value`."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def without_opening_marks(lines: DataFrame) -> DataFrame:
    """Log lines of a table (line_no, value, ...) as the file reader gives them.

    It drops one byte-order mark that opens a file's first line.
    """
    value = F.col("value")
    marked = (F.col("line_no") == 1) & value.startswith("\ufeff")
    return lines.withColumn("value", F.when(marked, F.substr(value, F.lit(2))).otherwise(value))
