"""Packing documents into training sequences of several permitted lengths.

Documents are packed longest first into the open sequence that they fill best.
When none has room, a new one is opened: of the permitted lengths, the one that
costs least for each token expected to go into it. A sequence costs a fixed
overhead, its length, and attention, which grows with the square of the length.
Longer sequences lose less to padding, which is about half a document of those
left, and to overhead; shorter ones save attention. At last, each sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.functions import arrow_udf

from loglens.llm.store import Scratch
from loglens.llm.tokens import default_folder, token_lengths

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
#: What opening a sequence costs besides its length, in tokens.
SEQUENCE_OVERHEAD = 32
#: Length at which attention costs as much as all other work on a sequence.
ATTENTION_LENGTH = 16_384
#: Documents packed together by one task; more would hardly fill sequences better.
DOCUMENTS_PER_TASK = 200_000

_SCHEMA = (
    "sequence_id bigint, sequence_length int, n_tokens int, doc_ids array<bigint>, "
    "starts array<bigint>, lengths array<int>"
)


def count_tokens(text: Column, folder: str | None = None) -> Column:
    """Tokens of each text and one that ends it; a null text has only that one."""
    folder = folder or default_folder()

    def count(texts: pa.Array) -> pa.Array:
        of = token_lengths(folder).of
        return pa.array([len(of(t)) + 1 if t else 1 for t in texts.to_pylist()], pa.int64())

    return arrow_udf(count, "bigint")(text)


def sequence_cost(length: int, overhead: int = SEQUENCE_OVERHEAD) -> float:
    """What training on one sequence costs, in tokens of a short one."""
    return overhead + length + length * length / ATTENTION_LENGTH


def best_fit(
    lengths: Sequence[int], permitted: Sequence[int], overhead: int = SEQUENCE_OVERHEAD
) -> tuple[list[list[int]], list[int]]:
    """Pack pieces, each no longer than the longest permitted length.

    Returns the pieces' indexes in each sequence, and each sequence's length.
    """
    permitted = sorted(permitted)
    order = np.argsort(-np.asarray(lengths, dtype=np.int64), kind="stable").tolist()
    left = int(np.sum(lengths))
    costs = {c: sequence_cost(c, overhead) for c in permitted}
    sequences: list[list[int]] = []
    used: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(permitted[-1] + 1)]
    rooms = 0  # bit n is set when some open sequence has room for exactly n tokens
    for done, piece in enumerate(order):
        length = lengths[piece]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            sequences[at].append(piece)
            used[at] += length
        else:
            padding = left / (len(order) - done) / 2
            room = min(
                (c for c in permitted if c >= length),
                key=lambda c: (costs[c] / min(max(c - padding, length), left), c),
            )
            at = len(sequences)
            sequences.append([piece])
            used.append(length)
        left -= length
        if room > length:
            with_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return sequences, [next(c for c in permitted if c >= n) for n in used]


def pack(
    sizes: DataFrame,
    permitted: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: int = SEQUENCE_OVERHEAD,
    documents_per_task: int = DOCUMENTS_PER_TASK,
) -> DataFrame:
    """One row per sequence for documents given as (doc_id, n_tokens), one row each.

    `doc_ids`, `starts` and `lengths` say which tokens of which document lie in
    the sequence, in order. A document longer than the longest permitted length
    is cut into pieces of that length and a rest. Documents are dealt evenly to
    tasks that pack on their own; repeated rows are packed each. Documents
    without tokens take no room and appear in no sequence; nor do those whose
    size is null.
    """
    longest = max(permitted)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        ids = table["doc_id"].to_pylist()
        size = table["n_tokens"].to_numpy()
        pieces = -(-size // longest)
        owner = np.repeat(np.arange(len(size)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = nth * longest
        length = np.minimum(size[owner] - start, longest)
        owner, start, length = owner.tolist(), start.tolist(), length.tolist()
        sequences, capacity = best_fit(length, permitted, overhead)
        first = TaskContext.get().partitionId() << 32
        for at in range(0, len(sequences), 10_000):
            some = sequences[at : at + 10_000]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(first + at, first + at + len(some)), pa.int64()),
                    pa.array(capacity[at : at + len(some)], pa.int32()),
                    pa.array([sum(length[i] for i in s) for s in some], pa.int32()),
                    pa.array([[ids[owner[i]] for i in s] for s in some], pa.list_(pa.int64())),
                    pa.array([[start[i] for i in s] for s in some], pa.list_(pa.int64())),
                    pa.array([[length[i] for i in s] for s in some], pa.list_(pa.int32())),
                ],
                names=["sequence_id", "sequence_length", "n_tokens", "doc_ids", "starts", "lengths"],
            )

    filled = sizes.filter("n_tokens > 0").select(
        F.col("doc_id").cast("bigint"), F.col("n_tokens").cast("bigint")
    )
    tasks = max(1, -(-filled.count() // documents_per_task))
    return filled.repartition(tasks).mapInArrow(pack_task, _SCHEMA)


def pack_documents(
    docs: DataFrame, permitted: Sequence[int] = SEQUENCE_LENGTHS, folder: str | None = None
) -> DataFrame:
    """Count the tokens of every text of `docs` (doc_id, text) and pack the documents.

    Every document ends with one end token, so empty and null texts get a place too.
    """
    sizes = docs.select("doc_id", count_tokens(docs["text"], folder).alias("n_tokens"))
    return pack(Scratch(docs.sparkSession, "packing").keep(sizes, "sizes"), permitted)


def pack_texts(
    docs: DataFrame, permitted: Sequence[int] = SEQUENCE_LENGTHS, folder: str | None = None
) -> DataFrame:
    """Like `pack_documents`, with the contents of each sequence: `pieces` has the UTF-8 bytes of every part.

    A piece that holds a document's end has one token more than its bytes: the end token.
    """
    folder = folder or default_folder()
    longest = max(permitted)

    def cut(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            raw, pieces = (text or "").encode(), []
            if len(raw) >= longest:  # else it has fewer tokens than fit in a piece
                ends = np.cumsum(np.frombuffer(token_lengths(folder).of(text), np.uint8), dtype=np.int64)
                bounds = [0, *ends[longest - 1 :: longest].tolist()]
                pieces = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
                raw = raw[bounds[-1] :]
            found.append([*pieces, raw])
        return pa.array(found, pa.list_(pa.binary()))

    # Documents of the same number may differ in text, so rows are told apart by both.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    sequences = pack_documents(rows.select(F.col("row").alias("doc_id"), "text"), permitted, folder)
    parts = sequences.select(
        "sequence_id", "sequence_length", "n_tokens",
        F.posexplode(F.arrays_zip("doc_ids", "starts", "lengths")).alias("at", "part"),
    ).select("*", F.col("part.doc_ids").alias("row"), F.col("part.starts").alias("start"))
    # Each text is cut once, wherever packing cuts it: after every `longest` tokens.
    pieces = rows.select("row", "doc_id", F.posexplode(arrow_udf(cut, "array<binary>")("text")).alias("nth", "piece"))
    pieces = pieces.select("row", "doc_id", (F.col("nth") * F.lit(longest)).cast("bigint").alias("start"), "piece")
    placed = parts.join(pieces.dropDuplicates(["row", "start"]), ["row", "start"]).select(
        "sequence_id", "sequence_length", "n_tokens",
        F.struct("at", "doc_id", "part.starts", "part.lengths", "piece").alias("part"),
    )
    return (
        placed.groupBy("sequence_id", "sequence_length", "n_tokens")
        .agg(F.array_sort(F.collect_list("part")).alias("parts"))
        .select(
            "sequence_id", "sequence_length", "n_tokens", F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.starts").alias("starts"), F.col("parts.lengths").alias("lengths"),
            F.col("parts.piece").alias("pieces"),
        )
    )
