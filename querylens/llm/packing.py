"""Pack texts into training sequences of several permitted lengths.

Each task packs its own share of the texts by best fit, longest first: a piece
goes to the open sequence that it fills best. If it fits none, a sequence is
opened at the length with the lowest price per token that the pieces still to
come can fill. At the end every sequence is downsized to the shortest permitted
length that holds its contents.

Only ids and lengths are shuffled. Texts are dealt out evenly by a hash, so
shares are alike, and each wastes at most a few part-filled sequences.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.session import checkpointed

CAPACITIES = (512, 1024, 2048, 4096)
#: Price of a sequence beside its tokens, as a number of tokens.
FIXED_PRICE = 64


def best_fit(lengths: Sequence[int], capacities: Sequence[int], fixed_price: int = FIXED_PRICE) -> tuple[list[int], list[int]]:
    """Bin of each length (given in descending order), and capacity of each bin.

    Lengths must not exceed the largest capacity.
    """
    sizes = sorted(capacities)
    rest = int(np.sum(lengths))
    bins: list[int] = []
    capacity: list[int] = []
    filled: list[int] = []
    free: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]  # open bins by free space
    some = 0  # bit k is set when free[k] is not empty
    for length in lengths:
        rest -= length
        fitting = some >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            at = free[space].pop()
            if not free[space]:
                some ^= 1 << space
        else:
            space = min(sizes[bisect_left(sizes, length):], key=lambda c: (c + fixed_price) / max(1, min(c, length + rest)))
            at = len(capacity)
            capacity.append(space)
            filled.append(0)
        bins.append(at)
        filled[at] += length
        if space > length:
            free[space - length].append(at)
            some |= 1 << (space - length)
    return bins, [sizes[bisect_left(sizes, n)] for n in filled]


def _packer(capacities: Sequence[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        pieces = pa.Table.from_batches(found)
        bins, sizes = best_fit(pieces["length"].to_pylist(), capacities)
        base = TaskContext.get().partitionId() << 36
        pieces = pieces.append_column("bin_id", pa.array(np.array(bins, np.int64) + base))
        pieces = pieces.append_column("capacity", pa.array(np.array(sizes, np.int32)[bins]))
        yield from pieces.to_batches(max_chunksize=50_000)
    return run


def pack(docs: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """(doc_id, first, length, bin_id, capacity): where each piece of each text goes.

    ``docs`` has doc_id and n_tokens. A text longer than the largest capacity is
    cut into pieces of that size and a rest; ``first`` is a piece's first token.
    Texts of length 0 or null take no room and get one row without a bin. Repeated
    rows are packed each.
    """
    most = max(capacities)
    size = F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0))
    rows = checkpointed(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), size.alias("n")))  # lengths may be costly, and are read twice
    pieces = rows.where("n > 0").select("doc_id", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(most).cast("bigint"))).alias("first")).select(
        "doc_id", "first", F.least(F.lit(most), F.col("n") - F.col("first")).cast("int").alias("length"))
    packed = pieces.repartition(F.xxhash64("doc_id", "first")).sortWithinPartitions(F.desc("length"), "doc_id", "first").mapInArrow(
        _packer(capacities), "doc_id bigint, first bigint, length int, bin_id bigint, capacity int")
    return packed.unionByName(rows.where("n <= 0").select("doc_id", F.lit(0).cast("bigint").alias("first"), F.lit(0).alias("length")), allowMissingColumns=True)
