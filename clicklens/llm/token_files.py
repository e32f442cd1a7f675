"""Token ids of a corpus as compressed files in document order.

A file row holds a run of whole documents: their doc_ids, how many ids each
has, and the ids as range-coded blocks with checksums (see range_coder).  Spark's
Parquet writer commits the rows, so a lost executor leaves no partial file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from clicklens.llm.tokens import byte_level_encoder, with_end
from clicklens.llm.words import slices

ROWS_SCHEMA = "part int, start long, n_ids long, doc_ids array<long>, counts array<long>, blocks array<binary>"
IDS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, limit: int) -> None:
    """Encode whole documents, each followed by `end_id`, and write their ids in ascending doc_id order.

    A null text is encoded as an empty one; documents without doc_id come
    first.  `limit` is above every id.  `folder` must not exist yet.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = byte_level_encoder(tokenizer), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def row() -> pa.RecordBatch:
            ids = np.concatenate([x[0] for x in held])
            blocks = np.array_split(ids, -(-len(ids) // BLOCK_IDS))
            values = {
                "part": part,
                "start": start,
                "n_ids": len(ids),
                "doc_ids": [doc_id for x in held for doc_id in x[2].to_pylist()],
                "counts": np.concatenate([x[1] for x in held]).tolist(),
                "blocks": [encode_block(block, limit) for block in blocks],
            }
            held.clear()
            return pa.RecordBatch.from_pylist([values], ROWS_ARROW)

        waiting = 0
        for batch in slices(batches):
            ids, begins = with_end(*encode(batch.column("text")), end_id)
            held.append((ids, np.diff(begins), batch.column("doc_id")))
            waiting += len(ids)
            if waiting >= BLOCK_IDS:
                yield row()
                start, waiting = start + waiting, 0
        if held:
            yield row()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encoded, ROWS_SCHEMA).write.parquet(folder)


ROWS_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.binary())),
    ]
)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each document of files from write_token_files.

    `start` counts the ids of all documents before it; `ids` holds
    little-endian unsigned 32-bit integers.  A damaged block fails the read.
    """
    rows = spark.read.schema(ROWS_SCHEMA).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each writing task
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, doc_ids, counts, blocks = (column[row] for column in batch.columns)
                ids = np.concatenate([decode_block(x.as_py()) for x in blocks]).astype("<u4").tobytes()
                n = counts.values.to_numpy()
                ends = np.cumsum(n)
                own = [ids[4 * a : 4 * b] for a, b in zip((ends - n).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.values,
                        pa.array(start.as_py() + ends - n),
                        pa.array(n),
                        pa.array(own, pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = rows.join(F.broadcast(offsets), "part")
    placed = placed.select((F.col("start") + F.col("offset")).alias("start"), "doc_ids", "counts", "blocks")
    return placed.mapInArrow(decoded, IDS_SCHEMA)
