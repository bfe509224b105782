"""Token ids on disk with random access to every single token.

Ids are stored as directly addressable codes. Each id is cut into bytes: level 0
holds the lowest byte of every id, level 1 the next byte of those ids that need
one, and so on. A bitmap per level marks the ids that continue, and a directory
of running counts, one per 512 bits, turns a position in one level into the
position in the next. So any token is read with one step per level, without
decoding what stands before it.

A store is a Parquet table of shards. Texts are range-partitioned by doc_id, and
each task cuts its sorted range into shards of about a million tokens, so ids
lie in ascending doc_id order over the whole store. Where a document starts is
found from the shards' token counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from querylens.llm.tokens import encoder, text_groups

SHARD_TOKENS = 1 << 20
RANK_BITS = 512
LEVELS = "array<struct<codes:binary,continues:binary,ranks:binary>>"
SHARD = f"part int, shard int, doc_ids array<bigint>, ends array<bigint>, n_tokens bigint, levels {LEVELS}"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of directly addressable codes for unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(np.append(more, False), np.arange(0, len(more) + 1, RANK_BITS), dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4")
        levels.append({"codes": rest.astype(np.uint8).tobytes(), "continues": bits.tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> 8


class Codes:
    """Random access to the ids of one shard."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = [(np.frombuffer(x["codes"], np.uint8), np.frombuffer(x["continues"], np.uint8),
                        np.frombuffer(x["ranks"], "<u4")) for x in levels]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The ids at the given positions, in any order."""
        out, who, at = np.zeros(len(positions), np.uint32), np.arange(len(positions)), np.asarray(positions)
        for level, (codes, bits, ranks) in enumerate(self.levels):
            out[who] |= codes[at].astype(np.uint32) << np.uint32(8 * level)
            more = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            who, at = who[more], at[more]
            if not len(at):
                break
            block = at // RANK_BITS
            at = ranks[block] + _ones_before(bits, block * RANK_BITS, at)
        return out


def _ones_before(bits: np.ndarray, start: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Set bits from ``start`` (a multiple of 8) up to, not including, ``at``."""
    lo, hi = int(start.min()) // 8, int(at.max()) // 8 + 1
    total = np.concatenate([[0], np.cumsum(np.bitwise_count(bits[lo:hi]), dtype=np.int64)])
    inside = np.bitwise_count(bits[at >> 3] & ((1 << (at & 7)) - 1).astype(np.uint8))
    return total[(at >> 3) - lo] - total[(start >> 3) - lo] + inside


def _writer(tokenizer_file: str, end_id: int):
    tail = np.array([end_id], "<u4").tobytes()

    def shard(number: int, doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        ends = np.cumsum([len(x) // 4 for x in parts]).tolist()
        row = {"part": TaskContext.get().partitionId(), "shard": number, "doc_ids": doc_ids, "ends": ends,
               "n_tokens": len(ids), "levels": pack(ids)}
        return pa.RecordBatch.from_pylist([row], schema=_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number, doc_ids, parts, size = encoder(tokenizer_file), 0, [], [], 0
        for batch in batches:
            names = iter(batch["doc_id"].to_pylist())
            for group in text_groups(batch["text"].to_pylist()):
                for ids in known.encode_all(group):
                    doc_ids.append(next(names))
                    parts.append(ids + tail)
                    size += len(parts[-1]) // 4
                    if size >= SHARD_TOKENS:
                        yield shard(number, doc_ids, parts)
                        number, doc_ids, parts, size = number + 1, [], [], 0
        if parts:
            yield shard(number, doc_ids, parts)
    return run


_ARROW = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
    ("n_tokens", pa.int64()),
    ("levels", pa.list_(pa.struct([("codes", pa.binary()), ("continues", pa.binary()), ("ranks", pa.binary())]))),
])


def write_store(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text and write a store to the new folder ``path``.

    Each document's ids are followed by ``end_id``; a null or empty text has only
    that. Rows without an id come first, and rows that share one stay side by side.
    """
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_writer(tokenizer_file, end_id), SHARD).write.parquet(path)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, start = Codes(row["levels"]).at(np.arange(row["ends"][-1])).astype("<u4"), 0
            out: dict[str, list] = {"part": [], "shard": [], "doc_id": [], "offset": [], "ids": []}
            for doc_id, end in zip(row["doc_ids"], row["ends"], strict=True):
                values = (row["part"], row["shard"], doc_id, start, ids[start:end].tobytes())
                for column, value in zip(out.values(), values, strict=True):
                    column.append(value)
                start = end
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("doc_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]))


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, part, shard, offset, ids): the ids of every document, read back from a store.

    ``ids`` holds little-endian unsigned 32-bit integers, ``offset`` the place in the shard.
    """
    return spark.read.schema(SHARD).parquet(path).select("part", "shard", "doc_ids", "ends", "levels").mapInArrow(
        _reader, "part int, shard int, doc_id bigint, offset bigint, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """(part, shard, start): how many tokens of the store lie before each shard."""
    sizes = spark.read.schema(SHARD).parquet(path).select("part", "shard", "n_tokens")
    before = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", before(Window.orderBy("part")).alias("base"))
    return sizes.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("inside")).join(parts, "part").select(
        "part", "shard", (F.col("base") + F.col("inside")).alias("start"))
