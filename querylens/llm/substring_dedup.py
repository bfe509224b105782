"""Remove long word sequences that occur more than once in a corpus.

The windows of ``width`` consecutive words are the edges of a De Bruijn graph
whose nodes are their shared words; a text is a walk along its edges. A window
is repeated when its edge is walked more than once.

Comparing every edge would shuffle the corpus several times over, so walks are
compacted first:

1. Each text is cut into *paths*: runs of edges that share one anchor, the
   leftmost smallest hash among the short word sequences inside the window.
   Equal windows have equal anchors, wherever they stand. A path is one row: the
   anchor, a hash of its edges, and its source coordinates.
2. Paths are joined on their anchor. One that meets no other repeats nothing.
   Where all paths of an anchor agree, the graph does not branch, and the whole
   path is repeated.
3. Where they differ, paths are counted by content, and copied ones are repeated
   whole. One copy of each is then opened into its edges, read at its source
   coordinates, and edges that several paths share are repeated.
4. The repeated stretches, as source coordinates, are joined to their texts,
   and the words they cover are removed.

Hashes are compared in pairs (anchor and path, anchor and edge), 128 bits in
all. Passages are summed before each shuffle, and the places of a very common one
are dealt to several tasks when they are joined, so no task gathers them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.llm.documents import same_row, versioned
from querylens.llm.words import (
    hash_words, inside_rows, leftmost_minimum, mix, row_groups, row_of_word, text_buffer, window_hashes,
)
from querylens.operators.skew import split_join
from querylens.session import checkpointed

#: Words in the short sequences that anchors are chosen from.
ANCHOR_WORDS = 8

PATHS = "doc_id bigint, version int, first int, edges int, anchor bigint, path bigint"
EDGES = "doc_id bigint, version int, first int, lone boolean, anchor bigint, edge bigint"


def _walks(batch: pa.RecordBatch, width: int, anchor_words: int) -> Iterator[tuple]:
    """For each group of rows: first row, and of each edge its row, start, anchor, hash and path number."""
    data, bounds = text_buffer(batch["text"])
    for lo, hi in row_groups(bounds):
        _, _, hashes, first_word = hash_words(data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo])
        starts = inside_rows(first_word, width)
        if not len(starts):
            continue
        short = window_hashes(hashes, anchor_words)
        anchors = leftmost_minimum(short, width - anchor_words + 1)[starts]
        cuts = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        rows = row_of_word(first_word)[starts]
        yield lo + rows, starts - first_word[rows], short[anchors], window_hashes(hashes, width)[starts], cuts


def _paths(width: int, anchor_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, first, anchor, edge, cuts in _walks(batch, width, anchor_words):
                length = np.diff(cuts, append=len(rows))
                place = np.arange(len(rows)) - np.repeat(cuts, length)
                path = np.add.reduceat(mix(edge, place.astype(np.uint64)), cuts)
                at = pa.array(rows[cuts])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(at), batch["version"].take(at), pa.array(first[cuts].astype(np.int32)),
                    pa.array(length.astype(np.int32)), pa.array(anchor[cuts].view(np.int64)), pa.array(path.view(np.int64)),
                ], names=["doc_id", "version", "first", "edges", "anchor", "path"])
    return run


def _opened(width: int, anchor_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = [{(x["first"]): x["lone"] for x in places} for places in batch["places"].to_pylist()]
            for rows, first, anchor, edge, cuts in _walks(batch, width, anchor_words):
                lone = np.array([wanted[r].get(f, -1) for r, f in zip(rows[cuts].tolist(), first[cuts].tolist(), strict=True)], np.int8)
                lone = np.repeat(lone, np.diff(cuts, append=len(rows)))
                taken = np.flatnonzero(lone >= 0)
                at = pa.array(rows[taken])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(at), batch["version"].take(at), pa.array(first[taken].astype(np.int32)),
                    pa.array(lone[taken] == 1), pa.array(anchor[taken].view(np.int64)), pa.array(edge[taken].view(np.int64)),
                ], names=["doc_id", "version", "first", "lone", "anchor", "edge"])
    return run


def repeated_stretches(docs: DataFrame, width: int = 35, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """(doc_id, version, first, words): word ranges covered by repeated windows.

    ``docs`` comes from :func:`~querylens.llm.documents.versioned`. Ranges of one
    text may overlap.
    """
    anchor_words = min(anchor_words, width)
    paths = docs.mapInArrow(_paths(width, anchor_words), PATHS)
    shared_anchor = checkpointed(paths.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("places"), F.min("path").alias("low"), F.max("path").alias("high")
    ).where("places > 1").select("anchor", "places", (F.col("low") != F.col("high")).alias("branches")))
    met = checkpointed(split_join(paths, shared_anchor.drop("places"), ["anchor"], counts=shared_anchor, rows="places"))
    span = ("doc_id", "version", "first", (F.col("edges") + (width - 1)).alias("words"))
    whole = met.where("not branches").select(*span)

    forks = met.where("branches")
    shapes = forks.groupBy("anchor", "path").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "version", "first")).alias("at"))
    repeated = shapes.where("copies > 1").select("anchor", "path", "copies")
    copied = split_join(forks, repeated.drop("copies"), ["anchor", "path"], "left_semi", counts=repeated, rows="copies").select(*span)
    places = shapes.select("at.*", (F.col("copies") == 1).alias("lone")).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("first", "lone")).alias("places"))
    edges = docs.join(places, same_row(docs, places)).select(
        docs["doc_id"], docs["version"], "text", "places").mapInArrow(_opened(width, anchor_words), EDGES)
    shared = edges.groupBy("anchor", "edge").agg(F.count(F.lit(1)).alias("paths")).where("paths > 1").select("anchor", "edge")
    parts = edges.where("lone").join(shared, ["anchor", "edge"], "left_semi").select(
        "doc_id", "version", "first", F.lit(width).alias("words"))
    return whole.unionByName(copied).unionByName(parts)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if spans.is_valid:
                inside = spans.values
                first = inside.field("first").to_numpy()
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, first + inside.field("words").to_numpy(), -1)
                words = list(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, width: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text) with every repeated window's words removed.

    Every place of a repeated window goes, the first one too, also when all of
    them lie in one text. Windows are judged on the input. A null or empty text
    gives an empty text; texts shorter than ``width`` words stay whole; rows that
    repeat an id keep one output row each, and equal rows are copies of each other.
    """
    docs = versioned(docs)
    stretches = repeated_stretches(docs, width).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("first", "words")).alias("spans"))
    return docs.join(stretches, same_row(docs, stretches), "left").select(docs["doc_id"], docs["version"], "text", "spans").mapInArrow(
        _without, "doc_id bigint, n_words bigint, n_removed bigint, text string")
