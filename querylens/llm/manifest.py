"""A Merkle tree over a dataset: prove that a row belongs to it, and notice any change.

Every row is a leaf. The leaves of a group form a tree in which each node is the
hash of up to eight nodes below; the roots of the groups, in order, form one more.
A row's proof holds the hashes beside its path, from which anybody who holds the
row can compute the root again.

Texts are hashed where they are read, and only hashes are shuffled. Leaves are cut
into superblocks, subtrees of a few levels. On the way up each superblock is
reduced to one node, and those nodes to one again, until a tree is a single
node. On the way down a superblock and the proof of its root are cogrouped, and one
task reduces it once more, extends the proof to every member and folds it.
So no group of rows is ever larger than a superblock, however large the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylens.session import checkpointed, work_dir

FANOUT = 8
#: Levels of a superblock; it holds up to FANOUT ** LEVELS nodes.
LEVELS = 4

NODES = "tree bigint, place bigint, height int, hash string"
#: ``left`` and ``right`` hold, level by level, the joined hashes before and after the path.
PROOFS = "tree bigint, place bigint, left array<string>, right array<string>"


def digest(*parts: bytes) -> str:
    return hashlib.sha256(b"".join(parts)).hexdigest()


def field(value: bytes | None) -> bytes:
    """A value in a form that no other sequence of values can imitate."""
    return b"-" if value is None else b"%d:%b" % (len(value), value)


def _leaves(columns: Sequence[str], text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].cast(pa.binary()).to_pylist() for c in columns), strict=True)
            at = columns.index(text)
            leaf, lowered = [], []
            for row, changes in zip(rows, batch["changes"].to_pylist(), strict=True):
                leaf.append(digest(*map(field, row)))
                changed = [*row[:at], row[at].lower(), *row[at + 1 :]] if changes and row[at] is not None else None
                lowered.append(digest(*map(field, changed)) if changed else leaf[-1])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["tag"], pa.array(leaf), pa.array(lowered)], names=["id", "tag", "leaf", "seen"])
    return run


def hashed_rows(docs: DataFrame, key: str, group: str, columns: Sequence[str], text: str) -> DataFrame:
    """(id, tag, leaf, seen): the hash of each row, and the hash of what a reader finds there.

    ``tag`` stands for the group and sorts null first, then by bytes. To have
    something to notice, every third row (by the CRC-32 of its key) is read with the
    letters A-Z of ``text`` in lower case.
    """
    changes = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 0, F.lit(False)).alias("changes")
    tag = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tag")
    return docs.select(F.col(key).cast("bigint").alias("id"), tag, changes, *[F.col(c).cast("string").alias(f"c_{c}") for c in columns]).mapInArrow(
        _leaves([f"c_{c}" for c in columns], f"c_{text}"), "id bigint, tag string, leaf string, seen string")


def placed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``tree`` and ``place`` (both from 0), and the trees with their ``height``.

    Rows are sorted by range, written, and numbered from the number of rows that
    each part holds of each group.
    """
    spark = rows.sparkSession
    path = work_dir(spark, "manifest-leaves")
    rows.repartitionByRange("tag", "id", "leaf").sortWithinPartitions("tag", "id", "leaf").select(
        "*", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("part")).write.parquet(path)
    rows = spark.read.parquet(path)
    parts = rows.groupBy("tag", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    sizes = parts.groupBy("tag").agg(F.sum("n").alias("rows"))
    height = F.lit(0)
    for level in range(21):  # 8 ** 21 is the largest power within 64 bits
        height = height + (F.col("rows") > F.lit(FANOUT**level)).cast("int")
    trees = checkpointed(sizes.select("tag", (F.row_number().over(Window.orderBy("tag")) - 1).cast("bigint").alias("tree"), height.alias("height")))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("tag").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tag", "part", (before - F.col("first")).alias("shift")).join(trees, "tag")
    return rows.join(starts, ["tag", "part"]).select(
        "tree", (F.col("at") + F.col("shift")).alias("place"), "height", "id", "leaf", "seen"), trees


def _reduced(hashes: Sequence[str], levels: int) -> Iterator[list[str]]:
    """The nodes of each level, from the given ones up."""
    nodes = list(hashes)
    yield nodes
    for _ in range(levels):
        nodes = [digest("".join(nodes[k : k + FANOUT]).encode()) for k in range(0, len(nodes), FANOUT)]
        yield nodes


def _block(levels: int):
    return F.floor(F.col("place") / F.lit(FANOUT**levels)).cast("bigint").alias("block")


def superblock_roots(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The nodes ``levels`` above the given ones; trees that end earlier keep their root."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        height = int(block["height"].iloc[0])
        root = list(_reduced(block.sort_values("place")["hash"], min(levels, height)))[-1][0]
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // FANOUT**levels,
                             "height": [max(0, height - levels)], "hash": [root]})

    return nodes.groupBy("tree", _block(levels)).applyInPandas(reduce, NODES)


def _proofs(block: pd.DataFrame, outer: pd.DataFrame, levels: int) -> Iterator[tuple[list[str], list[str]]]:
    """The proof of each node of a sorted superblock: its own part, then that of the superblock."""
    rows = list(_reduced(block["hash"], min(levels, int(block["height"].iloc[0]))))
    above = (list(outer["left"].iloc[0]), list(outer["right"].iloc[0]))
    sides: list[tuple[list[str], list[str]]] = [above]
    for nodes in reversed(rows[:-1]):  # from the top down, so that brothers share what lies above them
        beside = []
        for at in range(len(nodes)):
            first, (left, right) = at - at % FANOUT, sides[at // FANOUT]
            beside.append((["".join(nodes[first:at]), *left], ["".join(nodes[at + 1 : first + FANOUT]), *right]))
        sides = beside
    return iter(sides)


def inner_proofs(nodes: DataFrame, outer: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Proofs of ``nodes`` from those of their superblocks."""
    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        left, right = zip(*_proofs(block, above, levels), strict=True)
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "left": left, "right": right})

    return nodes.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", "place")).applyInPandas(extend, PROOFS)


def fold(leaf: str, left: Sequence[str], right: Sequence[str]) -> str:
    """The root that follows from a leaf and its proof."""
    for before, after in zip(left, right, strict=True):
        leaf = digest((before + leaf + after).encode())
    return leaf


def folded(leaves: DataFrame, outer: DataFrame, subroots: DataFrame, root: str, levels: int = LEVELS) -> DataFrame:
    """Each leaf with its proof's hash, and the root that its proof gives for what was read."""
    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place").rename(columns={"leaf": "hash"})
        proof, found = [], []
        for seen, (left, right) in zip(block["seen"], _proofs(block, above, levels), strict=True):
            proof.append(digest("".join(x for pair in zip(left, right, strict=True) for x in pair).encode()))
            found.append(fold(seen, left, right))
        return pd.DataFrame({"id": block["id"].astype("Int64"), "leaf": block["hash"], "subroot": above["subroot"].iloc[0], "root": root,
                             "proof_sha256": proof, "folded_root": found, "verified": [x == root for x in found]})

    outer = outer.join(subroots, "tree")
    return leaves.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", "place")).applyInPandas(
        finish, "id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The given nodes and all superblock roots above them, up to one node per tree."""
    stages = [nodes]
    while (stages[-1].agg(F.max("height")).first()[0] or 0) > 0:
        stages.append(checkpointed(superblock_roots(stages[-1], levels)))
    return stages


def _descend(stages: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """Proofs of the nodes in the first stage, from those of the trees' roots."""
    for nodes in reversed(stages[:-1]):
        top = checkpointed(inner_proofs(nodes, top, levels))
    return top


def manifest(docs: DataFrame, key: str = "doc_id", group: str = "lang", columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
             text: str = "text", levels: int = LEVELS) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row.

    Leaves ascend by ``key`` within each value of ``group``, nulls first; rows that
    repeat a key follow each other by their hash. ``folded_root`` is computed from the
    row as read (see :func:`hashed_rows`) and the original proof, and ``verified``
    tells whether it is the root. An empty table has no rows and no root.
    """
    leaves, trees = placed(hashed_rows(docs, key, group, columns, text))
    spark = docs.sparkSession
    nodes = leaves.select("tree", "place", "height", F.col("leaf").alias("hash"))
    stages = _climb(checkpointed(superblock_roots(nodes, levels)), levels)
    subroots = checkpointed(stages[-1].select("tree", F.col("hash").alias("subroot")))
    count, height = subroots.count(), 0
    while FANOUT**height < count:
        height += 1
    over = _climb(subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(height).alias("height"), F.col("subroot").alias("hash")), levels)
    root = over[-1].first()
    start = spark.createDataFrame([(0, 0, [], [])], PROOFS)
    tops = _descend(over, start, levels).select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "left", "right")
    return folded(leaves, _descend(stages, tops, levels), subroots, root["hash"] if root else "", levels)
