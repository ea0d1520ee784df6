"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections apart gives other tokens than encoding the document, since
tokens may cross a boundary. So the document is encoded once, each token is
mapped to the bytes it stands for, and these spans are joined with those of the
sections. A token that crosses a boundary belongs to the section that holds most
of its bytes, and to the first of them if several hold as many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loglens.llm.tokens import default_folder, token_lengths

#: Name, first byte and end of a section, in the text's UTF-8 bytes.
Section = tuple[str, int, int]


def paragraphs(text: bytes) -> list[Section]:
    """The lines of a text, each with its line break: the first as title, the others as body."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    bounds = np.unique(np.concatenate([[0], breaks, [len(text)]])).tolist()
    return [("body" if start else "title", start, end) for start, end in zip(bounds, bounds[1:])]


def attribute(token_bytes: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens of each section, for sections in order that don't overlap.

    `token_bytes` has the length of each token. Tokens outside all sections
    don't count; sections without bytes have no tokens.
    """
    token_ends = np.cumsum(np.frombuffer(token_bytes, np.uint8), dtype=np.int64)
    token_starts = np.append(0, token_ends)[:-1]
    first = np.searchsorted(ends, token_starts, side="right")
    meets = np.maximum(np.searchsorted(starts, token_ends, side="left") - first, 0)
    token = np.repeat(np.arange(len(meets)), meets)
    section = first[token] + np.arange(len(token)) - np.repeat(np.cumsum(meets) - meets, meets)
    shared = np.minimum(token_ends[token], ends[section]) - np.maximum(token_starts[token], starts[section])
    token, section, shared = token[shared > 0], section[shared > 0], shared[shared > 0]
    best = np.lexsort((section, -shared, token))
    best = best[np.append(True, token[best][1:] != token[best][:-1])] if len(best) else best
    return np.bincount(section[best], minlength=len(starts))


def section_tokens(
    docs: DataFrame, sections: Callable[[bytes], list[Section]] = paragraphs, folder: str | None = None
) -> DataFrame:
    """`doc_id`, `section` (from 0), `name`, `start`, `end` (bytes) and `n_tokens` of every section.

    `docs` has doc_id and text. Sections are listed in order and don't overlap.
    Null and empty texts have no sections and give no rows; repeated rows are
    counted each.
    """
    folder = folder or default_folder()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = token_lengths(folder).of
        for batch in batches:
            ids, numbers, names, starts, ends, counts = [], [], [], [], [], []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                found = sections(text.encode())
                if not found:
                    continue
                name, start, end = zip(*found)
                ids += [doc_id] * len(found)
                numbers += range(len(found))
                names += name
                starts += start
                ends += end
                counts.append(attribute(of(text), np.array(start), np.array(end)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(names, pa.string()),
                    pa.array(starts, pa.int64()), pa.array(ends, pa.int64()),
                    pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                ],
                names=["doc_id", "section", "name", "start", "end", "n_tokens"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").filter("text != ''")
    schema = "doc_id bigint, section int, name string, start bigint, end bigint, n_tokens bigint"
    return rows.mapInArrow(count, schema)
