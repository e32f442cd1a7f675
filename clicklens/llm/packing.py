"""Pack token sequences of at most `capacity` tokens out of whole documents.

Which lengths share a sequence depends only on how many pieces there are of
each length, a table of at most `capacity` rows.  It is planned once on these
counts; every piece then finds its place by its rank among pieces of its length.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.llm.tokens import byte_level_encoder, with_end
from clicklens.llm.words import runs, slices

RANK_GROUP_ROWS = 50_000
RANK_SPAN = 1 << 48
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length.

    A place (length, low, high, sequence, offset) puts the pieces of one length
    with ranks low to high - 1 into as many successive sequences, at `offset`.
    Pieces over a third of the capacity fit at most twice into a sequence: the
    longest takes the longest partner that fits.  Shorter pieces then go, the
    longest first, where they leave the smallest gap.  The number of places
    depends on the number of lengths, not of pieces.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    bins: list[tuple[int, int, int]] = []  # gap, first sequence, number of sequences; ascending
    places = []
    opened = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        places.append((length, ranks[length], ranks[length] + n, sequence, offset))
        ranks[length] += n
        left[length] -= n

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        partner = next((x for x in reversed(large) if left[x] > (x == length) and x + length <= capacity), None)
        n = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
        put(length, n, opened, 0)
        if partner is not None:
            put(partner, n, opened, length)
        insort(bins, (capacity - length - (partner or 0), opened, n))
        opened += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = next((k for k, (gap, _, _) in enumerate(bins) if gap >= length), None)
            if at is None:
                n = -(-left[length] // (capacity // length))
                insort(bins, (capacity, opened, n))
                opened += n
                continue
            gap, sequence, n = bins.pop(at)
            used = min(n, left[length])
            put(length, used, sequence, capacity - gap)
            if used < n:
                insort(bins, (gap, sequence + used, n - used))
            if gap > length:
                insort(bins, (gap - length, sequence, used))
    return places


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole documents and cut those over `capacity` ids; returns PIECES_SCHEMA.

    Each document ends with `end_id`; a null text is encoded as an empty one.
    Of a longer document, the first piece takes what is left over by full ones.
    `start` counts the ids of the document before the piece, and `ids` holds
    little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer)
        for batch in slices(batches):
            ids, begins = with_end(*encode(batch.column("text")), end_id)
            n = np.diff(begins)
            pieces = -(-n // capacity)
            row = np.repeat(np.arange(len(n)), pieces)
            piece = runs(pieces)
            first = (n - (pieces - 1) * capacity)[row]
            start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
            length = np.where(piece == 0, first, capacity)
            whole = ids.astype("<u4").tobytes()
            at = 4 * (begins[row] + start)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start),
                    pa.array(length),
                    pa.array([whole[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist())], pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES_SCHEMA)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to the pieces (doc_id, piece, length from 1 to `capacity`); other columns stay.

    `pieces` is read three times, so pass a written or checkpointed table.
    Ranks are counted in groups of about RANK_GROUP_ROWS rows, so that pieces of
    one common length don't meet in one task.
    """
    sizes = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most `capacity` rows
    places = plan({row["length"]: row["n"] for row in sizes}, capacity)
    groups = max(1, -(-sum(row["n"] for row in sizes) // RANK_GROUP_ROWS))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    begins = begins.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_begin"))
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    ranked = grouped.withColumn("_rank", rank).join(begins, ["length", "_group"])
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_begin")).alias("_rank"))
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    keys = table[:, 0] * RANK_SPAN + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(x).to_numpy().astype(np.int64) for x in ("length", "_rank"))
            at = np.searchsorted(keys, length * RANK_SPAN + rank, "right") - 1
            new = [pa.array(table[at, 3] + rank - table[at, 1]), pa.array(table[at, 4])]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + new, batch.schema.names[:-1] + ["sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema)
