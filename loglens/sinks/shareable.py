"""A copy of a log folder that can be handed to others.

Visitors become pseudonyms, and identity and user names are left out. Lines that
can't be parsed are left out too, since a visitor can stand anywhere in them.
Everything else stays, so the daily reports work on the copy.

A pseudonym is the HMAC-SHA256 of the visitor's exact text. The same key gives
the same pseudonyms in every run, and without the key they can't be worked out
by trying names. The key travels to the tasks inside the function that they run;
it stands in no query plan, event log or output.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.functions import arrow_udf

from loglens.functions import token
from loglens.operators.parsing import classify_lines
from loglens.schema import PARSED
from loglens.workdir import file_system

#: Shorter keys could be found by trying them all.
LEAST_KEY_BYTES = 16


def pseudonym(name: Column, key: bytes) -> Column:
    """64 hexadecimal digits for each name; equal names, and no others, share theirs."""
    if len(key) < LEAST_KEY_BYTES:
        raise ValueError(f"the key needs at least {LEAST_KEY_BYTES} bytes")

    def replace(names: pa.Array) -> pa.Array:
        # Busy visitors fill much of a batch, so each name is replaced once.
        found = pc.dictionary_encode(names)
        new = [hmac.new(key, n.encode(), hashlib.sha256).hexdigest() for n in found.dictionary.to_pylist()]
        return pa.array(new, pa.string()).take(found.indices)

    return arrow_udf(replace, "string")(name)


def shareable_lines(lines: DataFrame, key: bytes) -> DataFrame:
    """The parsed lines of `lines` (source_file, line_no, value) without their visitors' names."""
    parsed = classify_lines(lines).filter(F.col("line_class") == PARSED)
    names = [token("tokens", i) for i in range(3)]
    rest = F.substr("value", F.length(names[0]) + F.length(names[1]) + F.length(names[2]) + F.lit(3))
    return parsed.select(
        "source_file", "line_no", F.concat(pseudonym(names[0], key), F.lit(" - -"), rest).alias("value")
    )


def write_log_folder(files: DataFrame, lines: DataFrame, folder: str) -> None:
    """Write every file of `files` (source_file, compression) under `folder`, with its `lines` in line order.

    Files are gzip where `compression` says so. A file without lines is empty, and
    lines of files that aren't listed are left out. One task writes a file, line by line.
    It appears under its name once it is whole, so a task that is run again does no harm.
    """
    listed = files.select(
        "source_file", F.lit(None).cast("bigint").alias("line_no"), F.col("compression").alias("value")
    )
    # Nulls come first, so each file opens with what the list says about it.
    rows = (
        listed.union(lines.select("source_file", "line_no", "value"))
        .repartition("source_file").sortWithinPartitions("source_file", "line_no")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        written, out, name = 0, None, None
        for batch in batches:
            runs = pc.run_end_encode(batch["source_file"])
            start = 0
            for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                values = batch["value"].slice(start, end - start).to_pylist()
                if not batch["line_no"][start].is_valid:
                    if out:
                        out.close()
                    out, name = _NewFile(system, f"{base}/{file}", values.pop(0) == "gzip"), file
                    written += 1
                if file == name:
                    out.write(values)
                start = end
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([written])], names=["files"])

    rows.mapInArrow(write, "files bigint").write.format("noop").mode("overwrite").save()


class _NewFile:
    """A text file that gets its name when it is closed."""

    def __init__(self, system: fs.FileSystem, path: str, gzip: bool):
        parent, _, name = path.rpartition("/")
        system.create_dir(parent, recursive=True)
        self._system, self._path = system, path
        self._unfinished = f"{parent}/_{name}.{uuid4().hex}"  # readers skip names like this
        self._out = system.open_output_stream(self._unfinished, compression="gzip" if gzip else None)

    def write(self, lines: list[str]) -> None:
        self._out.write("".join(f"{line}\n" for line in lines).encode())

    def close(self) -> None:
        self._out.close()
        self._system.move(self._unfinished, self._path)


def share_logs(files: DataFrame, lines: DataFrame, key: bytes, folder: str) -> DataFrame:
    """Write the shareable copy of all listed files, and return its lines with their numbers in the originals."""
    shared = shareable_lines(lines, key)
    write_log_folder(files, shared, folder)
    return shared.join(files.select("source_file"), "source_file", "left_semi")
