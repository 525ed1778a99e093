"""Packing of tokenized documents into training sequences of a fixed length with little padding.

Each partition keeps a fixed number of open windows and places every piece where it fits best.
When it fits nowhere, the fullest window is closed. The windows left open at a partition's end
are unpacked and merged with those of its neighbours.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from talentlake.llm.tables import documents, stored

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that the vocabulary knows as one token outside its merges; its id follows the last rank.
WHOLE_TOKEN = "<|endoftext|>"
END_ID = 1
NEIGHBOURS = 16
#: Closed windows that a task gathers before it hands them on.
HELD_WINDOWS = 256


@lru_cache(maxsize=1)
def encoding(ranks: bytes):
    """The byte-level BPE encoding of a file of ranks. A process keeps the last one, for its later tasks."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges,
                             special_tokens={WHOLE_TOKEN: max(merges.values()) + 1})


class Windows:
    """Open windows of ``size`` tokens in order of their free space, at most ``limit`` of them.

    A piece is a tuple whose third value is its length; closed windows gather in ``closed``.
    """

    def __init__(self, size: int, limit: int) -> None:
        self.size, self.limit, self.opened = size, limit, 0
        self.open: list[tuple[int, int, list[tuple]]] = []
        self.closed: list[list[tuple]] = []

    def place(self, piece: tuple) -> None:
        """Put the piece where it leaves the least space; if it fits nowhere, close the fullest window."""
        at = bisect_left(self.open, (piece[2],))
        if at < len(self.open):
            free, number, pieces = self.open.pop(at)
        else:
            if len(self.open) >= self.limit:
                self.closed.append(self.open.pop(0)[2])
            self.opened += 1
            free, number, pieces = self.size, self.opened, []
        pieces.append(piece)
        if free > piece[2]:
            insort(self.open, (free - piece[2], number, pieces))
        else:
            self.closed.append(pieces)


def rows_of(windows: list[list[tuple]], first_id: int | None) -> list[tuple]:
    """Pieces with their sequence and offset; without ``first_id``, as pieces yet to be merged."""
    rows = []
    for i, pieces in enumerate(windows):
        offset = 0
        for piece in pieces:
            rows.append((*piece, None if first_id is None else first_id + i, offset))
            offset += piece[2]
    return rows


def pack(docs: DataFrame, ranks: bytes, size: int = 2048, open_windows: int = 128, with_ids: bool = False) -> DataFrame:
    """Pack the token ids of all documents, each followed by the end id, into sequences of ``size`` tokens.

    One row per piece: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset), and the
    piece's ``ids`` if asked for. A document is cut only where it fills whole sequences by itself.
    Null and empty texts have the end id alone. Repeated and null ids are packed like any others.
    ``ranks`` is the content of the vocabulary's rank file. Other columns are not read.

    The first placement is stored, so a lost executor cannot pack a document twice or never.
    """
    fields = [StructField("doc_id", docs.schema["doc_id"].dataType)] + [
        StructField(c, LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")]
    fields += [StructField("ids", ArrayType(IntegerType()))] * with_ids
    schema = StructType([*fields, StructField("sequence_id", LongType()), StructField("offset", LongType()),
                         StructField("neighbours", LongType())])
    names = schema.names
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, windows, partition = encoding(shipped.value), Windows(size, open_windows), TaskContext.get().partitionId()
        done = 0

        def batch_of(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * (len(names) - 1)
            arrays = [pa.array(c, t) for c, t in zip(columns, types.types)]
            return pa.RecordBatch.from_arrays([*arrays, pa.array([partition // NEIGHBOURS] * len(rows), pa.int64())], names)

        def closed(types: pa.Schema) -> pa.RecordBatch:
            nonlocal done
            rows = rows_of(windows.closed, (partition << 32) + done)
            done += len(windows.closed)
            windows.closed = []
            return batch_of(rows, types)

        types = None
        for batch in batches:
            types = pa.schema([("doc_id", batch.schema.field(0).type)] + [(c, pa.int64()) for c in names[1:5]]
                              + [("ids", pa.list_(pa.int32()))] * with_ids
                              + [("sequence_id", pa.int64()), ("offset", pa.int64())])
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(coder.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    windows.place((doc_id.as_py(), start, len(part), zlib.crc32(part.tobytes()), len(ids))
                                  + (part.astype(np.int32),) * with_ids)
                    if len(windows.closed) == HELD_WINDOWS:
                        yield closed(types)
        if types is not None:
            yield closed(types)
            yield batch_of(rows_of([w[2] for w in windows.open], None), types)

    def merged(left: pa.Table) -> pa.Table:
        """Place the pieces anew by row number and length alone, so their ids stay in Arrow's compact lists."""
        windows, first_id = Windows(size, len(left)), (1 << 62) + (left["neighbours"][0].as_py() << 32)
        order = pc.sort_indices(left.select(names[:3]), [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        for row, length in zip(order.to_pylist(), left["length"].take(order).to_pylist()):
            windows.place((row, None, length))
        rows, _, _, sequences, offsets = zip(*rows_of(windows.closed + [w[2] for w in windows.open], first_id))
        pieces = left.select(names[:-3]).take(pa.array(rows))
        for name, values in zip(names[-3:], (sequences, offsets, [0] * len(rows))):
            pieces = pieces.append_column(name, pa.array(values, pa.int64()))
        return pieces

    placed = stored(docs.select("doc_id", "text").mapInArrow(packed, schema), "packing")
    rest = placed.where("sequence_id is null").groupBy("neighbours").applyInArrow(merged, schema)
    return placed.where("sequence_id is not null").unionByName(rest).drop("neighbours")


def vocabulary(tokenizers: str | None = None) -> bytes:
    """The ranks of the 50k byte-level vocabulary in the folder ``tokenizers``, by default TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return ranks.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack(documents(spark, data_dir), vocabulary())
