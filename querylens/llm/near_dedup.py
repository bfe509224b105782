"""Group near-duplicate texts by the Jaccard similarity of their word shingles.

Signatures come from dart throwing. Every shingle owns a region, and darts land
in it in order of rank as a random process fixed by the shingle's hash, each
dart aimed at one coordinate of the signature. A coordinate keeps its earliest
dart. Two texts agree on a coordinate with a probability equal to their
similarity, and a text costs its length plus a few darts per coordinate, not
their product. Darts are only thrown up to the rank by which every coordinate
is expected to be hit; texts with a gap go on to higher ranks.

Coordinates are hashed in bands, and texts that share a band are candidates.
Copies are collapsed first. In each bucket every text is compared with the
smallest and the largest member only, so a bucket of any size gives a linear
number of pairs, and buckets of up to three texts are compared in full. Larger
ones may hold near copies of each other that resemble neither leader, such as
texts built on one template. Where a bucket's texts are still in different
classes, these links come from an exact join on each text's rarest shingles:
two similar texts must share one of them, while the shingles of a template are
common and come last. Before that, the holders of a rare shingle are compared
with the most typical of them, which ties groups of edited copies together
without pairing all their members.

Each pair is checked exactly on the full shingle sets, and classes are the
connected components of the pairs that pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.llm.words import (
    hash_words, inside_rows, mix, row_groups, row_of_word, text_buffer, window_hashes,
)
from querylens.operators.graph import connected_components
from querylens.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5: a pair of similarity 0.8 shares none with a chance of 7 in 100,000.
BANDS, BAND_COORDINATES = 24, 5


def throw_darts(elements: np.ndarray, rows: np.ndarray, count: int, coordinates: int) -> np.ndarray:
    """Rank of the earliest dart for each of ``count`` rows and each coordinate.

    ``elements`` holds element hashes and ``rows`` the row each belongs to;
    repeats do not matter. Rows without elements keep infinite ranks.
    """
    earliest = np.full(count * coordinates, np.inf)
    weight = np.bincount(rows, minlength=count)
    limit = coordinates * (np.log(coordinates) + 3) / np.maximum(weight, 1)
    while len(elements):
        dart, row, rank = elements, rows, np.zeros(len(elements))
        while len(dart):
            dart = mix(dart, np.uint64(1))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            near = rank < limit[row]
            dart, row, rank = dart[near], row[near], rank[near]
            aim = (mix(dart, np.uint64(2)) % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(earliest, row * coordinates + aim, rank)
        gaps = np.isinf(earliest.reshape(count, coordinates)).any(axis=1)
        again = gaps[rows]
        pairs = np.unique(np.rec.fromarrays([rows[again], elements[again]], names="row,element"))
        rows, elements = pairs["row"].copy(), pairs["element"].copy()
        limit[gaps] = np.maximum(2 * limit[gaps], (limit * weight / np.maximum(np.bincount(rows, minlength=count), 1))[gaps])
        weight = np.bincount(rows, minlength=count)
    return earliest.reshape(count, coordinates)


def _shingles(hashes: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle; a text of fewer words is one shingle."""
    starts = inside_rows(first_word, SHINGLE_WORDS)
    length = np.diff(first_word)
    short = np.flatnonzero((length > 0) & (length < SHINGLE_WORDS))
    whole = [window_hashes(hashes[first_word[r] : first_word[r + 1]], length[r]) for r in short]
    return (np.concatenate([window_hashes(hashes, SHINGLE_WORDS)[starts], *whole]).astype(np.uint64),
            np.concatenate([row_of_word(first_word)[starts], short]))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffer(batch["text"])
        for lo, hi in row_groups(bounds):
            _, _, hashes, first_word = hash_words(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo])
            full = np.flatnonzero(np.diff(first_word))
            if not len(full):
                continue
            place = (np.arange(len(hashes)) - np.repeat(first_word[:-1], np.diff(first_word))).astype(np.uint64)
            copy = [np.add.reduceat(x, first_word[full]) for x in (mix(hashes, place), mix(place, hashes))]
            ranks = throw_darts(*_shingles(hashes, first_word), hi - lo, BANDS * BAND_COORDINATES)[full]
            part = ranks.view(np.uint64).reshape(len(full), BANDS, BAND_COORDINATES)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
            for k in range(BAND_COORDINATES):
                band = mix(band, part[:, :, k])
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(lo + full)), *(pa.array(x.view(np.int64)) for x in copy),
                pa.ListArray.from_arrays(np.arange(0, band.size + 1, BANDS, dtype=np.int32), pa.array(band.reshape(-1).view(np.int64))),
            ], names=["id", "copy", "copy2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffer(batch["text"])
        for lo, hi in row_groups(bounds):
            _, _, hashes, first_word = hash_words(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo])
            elements, rows = _shingles(hashes, first_word)
            packed = np.unique((rows.astype(np.uint64) << np.uint64(32)) | (elements >> np.uint64(32)))
            ends = np.searchsorted(packed >> np.uint64(32), np.arange(hi - lo + 1, dtype=np.uint64)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["id"].slice(lo, hi - lo),
                pa.ListArray.from_arrays(ends, pa.array((packed & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))),
            ], names=["id", "shingles"])


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(src, dst) of the pairs (node, leader) whose shingle sets are similar enough."""
    of_leader = sets.select(F.col("id").alias("leader"), F.col("shingles").alias("theirs"))
    common = F.size(F.array_intersect("shingles", "theirs"))
    return (pairs.join(of_leader, "leader").join(sets.withColumnRenamed("id", "node"), "node")
            .where(common >= SIMILARITY * (F.size("shingles") + F.size("theirs") - common))
            .select(F.col("node").alias("src"), F.col("leader").alias("dst")).distinct())


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(node, size, own, place, leads, shingle): the rarest shingles of each set that others hold too.

    With shingles in one order, two sets that share k of them meet within all but
    the last k - 1 of each. The smaller set of a similar pair shares at least
    2s / (1 + s) of its size, within the places that ``leads`` marks, and the larger
    one s of its own. ``own`` is low for texts that are typical of many others.
    """
    each = sets.select(F.col("id").alias("node"), F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("often"))
    ordered = each.join(often, "shingle").groupBy("node", "size").agg(
        F.avg(1 / F.col("often")).alias("own"), F.array_sort(F.collect_list(F.struct("often", "shingle"))).alias("ordered"))
    first = lambda share: (F.col("size") - F.ceil(share * F.col("size") - 1e-6) + 1).cast("int")
    return ordered.select(
        "node", "size", "own", first(2 * SIMILARITY / (1 + SIMILARITY)).alias("short"),
        F.posexplode(F.slice("ordered", F.lit(1), first(SIMILARITY))).alias("place", "item"),
    ).where("item.often > 1").select("node", "size", "own", "place", (F.col("place") < F.col("short")).alias("leads"), "item.shingle")


def _unsettled(rare: DataFrame, classes: DataFrame) -> DataFrame:
    """``rare`` with classes, for shingles held in several; ``typical`` is the most typical text of each."""
    known = rare.join(classes, "node")
    several = known.groupBy("shingle").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.max("leads").alias("led"),
        F.min(F.struct("own", "node", "class_id")).alias("typical")).where("low < high and led")
    return known.join(several.select("shingle", "typical"), "shingle")


def _rare_pairs(unsettled: DataFrame) -> DataFrame:
    """(node, leader) of all pairs in different classes that may be similar, by the first shingle they share."""
    small = unsettled.where("leads").select("shingle", *(F.col(c).alias(f"small_{c}") for c in ("node", "size", "place", "class_id")))
    most = F.least(F.col("size") - F.col("place"), F.col("small_size") - F.col("small_place"))
    return unsettled.join(small, (unsettled["shingle"] == small["shingle"]) & (F.col("class_id") != F.col("small_class_id"))
                          & (F.struct("small_size", "small_node") < F.struct("size", "node"))
                          & (most >= SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("small_size")) - 1e-6)).select(
        "node", F.col("small_node").alias("leader")).distinct()


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, class_id) with the classes joined that ``links`` connect."""
    of = lambda end: classes.select(F.col("node").alias(end), F.col("class_id").alias(f"{end}_class"))
    between = checkpointed(links.join(of("src"), "src").join(of("dst"), "dst").select(
        F.col("src_class").alias("src"), F.col("dst_class").alias("dst")).distinct())
    nodes = between.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    joined = connected_components(between, nodes).withColumnRenamed("node", "class_id")
    return checkpointed(classes.join(joined, "class_id", "left").select("node", F.coalesce("component", "class_id").alias("class_id")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, kept): the near-duplicate class of every document.

    ``class_id`` is the smallest doc_id of the class and ``kept`` marks that
    document. White space does not matter. Texts without a word, null ones too,
    are alone in their class. Rows that repeat an id count as one document; a row
    whose id is null gets a class id hashed from its text.
    """
    ident = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("id")
    texts = docs.select(ident, "text")
    signed = checkpointed(texts.mapInArrow(_signatures, "id bigint, copy bigint, copy2 bigint, bands array<bigint>"))
    distinct = signed.groupBy("copy", "copy2").agg(F.min("id").alias("node"), F.any_value("bands").alias("bands"))
    buckets = distinct.select("node", F.explode("bands").alias("bucket"))
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pairs = (
        buckets.join(leaders, "bucket")
        .select("node", F.explode(F.when(F.col("node") == F.col("low"), F.array())
                                  .when(F.col("node") == F.col("high"), F.array("low"))
                                  .otherwise(F.array("low", "high"))).alias("leader"))
        .distinct()
    )
    sets = texts.mapInArrow(_sets, "id bigint, shingles array<int>")
    classes = _merged(distinct.select("node", F.col("node").alias("class_id")), _similar(pairs, sets))
    mixed = buckets.join(classes, "node").groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("size > 3 and low < high")
    apart = checkpointed(buckets.join(mixed, "bucket").select(F.col("node").alias("id")).distinct())
    some = checkpointed(texts.join(apart, "id", "left_semi").mapInArrow(_sets, "id bigint, shingles array<int>").dropDuplicates(["id"]))
    rare = checkpointed(_rare_shingles(some))
    typical = _unsettled(rare, classes).where("class_id != typical.class_id").select("node", F.col("typical.node").alias("leader")).distinct()
    classes = _merged(classes, _similar(typical, some))
    classes = _merged(classes, _similar(_rare_pairs(_unsettled(rare, classes)), some))
    classes = distinct.select("copy", "copy2", "node").join(classes, "node")
    member = signed.select("id", "copy", "copy2").join(classes, ["copy", "copy2"]).groupBy("id").agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id", ident).join(member, "id", "left").select(
        "doc_id", F.coalesce("class_id", "id").alias("class_id"), (F.coalesce("class_id", "id") == F.col("id")).alias("kept"))
