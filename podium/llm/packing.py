"""Best-fit packing of tokenized documents into sequences of fixed length.

Each partition packs its pieces by best-fit decreasing and proves how good the
result is: dual feasible functions give a lower bound on the sequences any
packing needs. Where a partition uses more than its bound, the pieces of its
unfilled sequences are dealt out again together with those of the other such
partitions, and packed anew.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.texts import byte_slices, text_batches, tidy
from podium.llm.tokens import PieceEncoder
from podium.session import materialize


def token_pieces(
    docs: DataFrame, tokenizer: str | Path, capacity: int = 2048, end_id: int = 0, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize every document and cut those longer than ``capacity``.

    A document is its text's ids followed by ``end_id``; a null text is empty,
    so every row has at least one token. All pieces of a longer document hold
    ``capacity`` tokens except the first, which takes the remainder. Returns
    ``id, piece, start, length, ids_crc32`` (of the little-endian unsigned
    32-bit ids).
    """
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField("id", rows.schema["id"].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_json)
        for batch in batches:
            for part in byte_slices(batch, "text", 1_000_000):
                out = []
                ids, lengths = encoder.ids(part.column("text"))
                ends = np.cumsum(lengths)
                for row, (a, b) in enumerate(zip((ends - lengths).tolist(), ends.tolist())):
                    own = ids[a:b].tobytes() + end
                    n = b - a + 1
                    start, stop = 0, n % capacity or min(n, capacity)
                    piece = 0
                    while start < n:
                        out.append((row, piece, start, stop - start, zlib.crc32(own[4 * start : 4 * stop])))
                        start, stop, piece = stop, stop + capacity, piece + 1
                row, piece, start, length, crc = np.array(out, np.int64).reshape(-1, 5).T
                arrays = [part.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(start), pa.array(length), pa.array(crc)], schema.names)

    return rows.mapInArrow(tidy(cut), schema).withColumnRenamed("id", id)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins of ``capacity`` that hold ``lengths``.

    Takes the best of two families of dual feasible functions. The first, for a
    threshold t, rounds items above capacity - t up to a whole bin and drops
    those below t. The second, for k, rounds each item down to a multiple of
    1/k of a bin unless (k + 1) times its length is a multiple of the capacity.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    items, tokens = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(0, capacity // 2 + 1)
    large = items[-1] - items[capacity - t]
    middle = tokens[capacity - t] - np.where(t > 0, tokens[t - 1], 0)
    best = int(np.max(large + -(-middle // capacity)))
    for k in range(1, 101):
        whole = (k + 1) * size % capacity == 0
        scaled = np.where(whole, size * k, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int(np.sum(count * scaled)) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each item, longest first, into the fullest bin that still has room.

    Returns each item's bin and offset, and each bin's free room.
    """
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r free places
    free: list[int] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[item], offsets[item] = b, capacity - room
        free[b] = room - length
        if room > length:
            if not with_room[room - length]:
                rooms ^= 1 << (room - length)
            with_room[room - length].append(b)
    return bins, offsets, np.array(free, np.int64)


def packing_tasks(bins: float, rows: int, usual: int, bins_per_task: int, rows_per_task: int) -> int:
    """How many tasks share the packing.

    Small tables get a task for every ``bins_per_task`` sequences, up to the
    ``usual`` number of tasks. Beyond it tasks grow instead, until each holds
    ``rows_per_task`` rows, which is what bounds its memory.
    """
    return max(1, min(round(bins / bins_per_task), usual), -(-rows // rows_per_task))


def pack(
    pieces: DataFrame, capacity: int = 2048, bins_per_partition: int = 4096, rows_per_partition: int = 500_000, exchanges: int = 3
) -> DataFrame:
    """Assign every row of ``pieces`` a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` has a ``length`` column (1 to ``capacity``); its other columns
    are returned as they are, except earlier ``sequence_id``, ``offset`` and
    ``settled`` columns, which are replaced. A task holds the pieces of about
    ``bins_per_partition`` sequences, in large tables those of more, but about
    ``rows_per_partition`` pieces at most. Up to ``exchanges`` times, partitions that miss their lower bound exchange the pieces of their
    unfilled sequences.
    """
    with text_batches(pieces.sparkSession):  # the pieces may be yet to be cut from whole texts
        pieces = materialize(pieces.drop("sequence_id", "offset", "settled"), "packing")
    names = pieces.columns
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("settled", T.BooleanType())]
    )

    def packer(turn: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            received = [b for b in batches if b.num_rows]
            if not received:
                return
            table = pa.Table.from_batches(received)
            lengths = table.column("length").to_numpy().astype(np.int64)
            bins, offsets, free = best_fit_decreasing(lengths, capacity)
            proven = last or len(free) == fewest_bins(lengths, capacity)
            settled = np.full(len(bins), True) if proven else free[bins] == 0
            first_id = (turn << 56) + (TaskContext.get().partitionId() << 32)
            table = table.append_column("sequence_id", pa.array(first_id + bins))
            table = table.append_column("offset", pa.array(offsets)).append_column("settled", pa.array(settled))
            yield from table.to_batches(max_chunksize=50_000)

        return tidy(run)

    usual = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    done, left = None, pieces
    for turn in range(exchanges + 1):
        tokens, rows = left.agg(F.sum("length"), F.count("*")).first()
        if tokens is None:
            break
        parts = packing_tasks(tokens / capacity, rows, usual, bins_per_partition, rows_per_partition)
        # Any deterministic spread will do; another one each turn mixes the partitions.
        spread = F.xxhash64(F.lit(turn), *[F.col(c) for c in names])
        packed = materialize(
            left.repartition(parts, spread).mapInArrow(packer(turn, turn == exchanges), schema), "packing"
        )
        kept = packed.filter("settled").drop("settled")
        done = kept if done is None else done.unionByName(kept)
        left = packed.filter("NOT settled").select(names)
    if done is None:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return done
