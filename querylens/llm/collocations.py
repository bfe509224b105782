"""Find word sequences that occur together far more often than apart.

Sequences are counted by Rabin-Karp fingerprints. A polynomial over the bytes of a
word gives its value, one over the values of successive words that of a phrase;
with running sums of the terms, any phrase costs one subtraction and one product.
Only fingerprints and counts are shuffled.

A phrase can only be frequent if the two phrases that it holds, one word shorter,
are. So lengths are counted one after the other, each reading leaving out what
the one before has ruled out. The frequent fingerprints are marked in a bit table
of fixed size; a false mark costs a little work and changes no result. The last
reading points each marked fingerprint at a place where it occurs, compares all
other places with the words there, and writes the text of the phrase. Counts
are summed by that text, so phrases that share a fingerprint stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querylens.llm.words import text_buffer
from querylens.session import checkpointed

#: Bits of the table of frequent fingerprints.
TABLE_BITS = 26
#: Bytes of text read at a time; longer stretches only where no piece ends.
CHUNK_BYTES = 1 << 23

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0x9E3779B97F4A7C15)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", 10, 11, 12, 13]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[32, 9]] = False


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Polynomials:
    """Fingerprints of any stretch of ``values``, from running sums of value times power."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self.sums[1:])
        self.shift = _powers(_INVERSE, len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.shift[starts]


class Chunk:
    """The words of one stretch of text: exact ids, pieces, and the language of each."""

    def __init__(self, data: np.ndarray, row_starts: np.ndarray, row_langs: np.ndarray, langs: np.ndarray):
        inside = _IN_WORD[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        begins = row_starts[(row_starts > 0) & (row_starts < len(data))]
        opens[begins] = inside[begins]
        closes[begins - 1] = inside[begins - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        first_word = np.searchsorted(starts, row_starts)
        self.lang = np.repeat(row_langs, np.diff(first_word, append=len(starts)))
        breaks = np.zeros(len(starts) + 1, np.int32)
        breaks[first_word] = 1
        breaks[np.searchsorted(starts, np.flatnonzero(_ENDS_PIECE[data]))] = 1
        #: Words of one piece share a number; a row begins a new piece.
        self.piece = np.cumsum(breaks[:-1], dtype=np.int32)
        offsets = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(ends - starts, out=offsets[1:])
        letters = np.ascontiguousarray(_LOWER[data[inside]])
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        encoded = words.dictionary_encode()
        self.words = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        bounds = np.frombuffer(self.words.buffers()[1], np.int64)[: len(self.words) + 1]
        spelled = np.frombuffer(self.words.buffers()[2], np.uint8) if len(self.words) else np.zeros(0, np.uint8)
        values = scramble(Polynomials(spelled.astype(np.uint64) + np.uint64(1)).of(bounds[:-1], bounds[1:]))
        self.polynomials = Polynomials(values[self.ids])
        self.langs = langs

    def phrases(self, length: int, marked: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of phrases within a piece whose shorter parts are all marked."""
        at = np.arange(max(0, len(self.ids) - length + 1))
        at = at[self.piece[at] == self.piece[at + length - 1]]
        if length > 1:
            at = at[is_marked(marked, self.prints(at, length - 1))]
            at = at[is_marked(marked, self.prints(at + 1, length - 1))]
        return at, self.prints(at, length)

    def prints(self, at: np.ndarray, length: int) -> np.ndarray:
        return scramble(self.polynomials.of(at, at + length) + self.langs[self.lang[at]] + np.uint64(length))


def is_marked(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slot = prints >> np.uint64(64 - TABLE_BITS)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[Chunk, pa.Array]]:
    """The batch in stretches that end where a piece or a text does."""
    data, bounds = text_buffer(batch["text"])
    lang = batch["lang"].dictionary_encode()
    names = lang.dictionary
    numbers = np.array([hash_name(x) for x in names.to_pylist()], np.uint64)
    row_lang = lang.indices.to_numpy()
    at = 0
    while at < len(data):
        end, reach = len(data), CHUNK_BYTES
        while at + reach < len(data):
            border = bounds[max(0, np.searchsorted(bounds, at + reach, "right") - 1)]
            stops = np.flatnonzero(_ENDS_PIECE[data[at + reach // 2 : at + reach]])
            best = max(int(border), at + reach // 2 + int(stops[-1]) + 1 if len(stops) else at)
            if best > at:
                end = best
                break
            reach *= 2
        first, last = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, end, "left")
        yield Chunk(data[at:end], np.maximum(bounds[first:last] - at, 0), row_lang[first:last], numbers), names
        at = end


def hash_name(name: str) -> int:
    """A number for a language name, the same in every process."""
    value = 0
    for byte in name.encode():
        value = (value * int(_BASE) + byte + 1) % (1 << 64)
    return value


def _counted(length: int, marked: Broadcast | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, _ in _chunks(batch):
                prints, counts = np.unique(chunk.phrases(length, marked and marked.value)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(counts)], names=["print", "count"])
    return run


def _written(longest: int, marked: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, names in _chunks(batch):
                total = np.bincount(chunk.lang, minlength=len(names))
                yield _rows(names, np.arange(len(names)), pa.nulls(len(names), pa.string()), 0, total)
                for length in range(1, longest + 1):
                    at, prints = chunk.phrases(length, marked.value)
                    chosen = is_marked(marked.value, prints)
                    at, prints = at[chosen], prints[chosen]
                    while len(at):  # once, unless phrases share a fingerprint
                        order = np.argsort(prints)
                        at, prints = at[order], prints[order]
                        first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
                        place = at[first]
                        pointer = np.repeat(place, np.diff(first, append=len(at)))
                        equal = chunk.lang[at] == chunk.lang[pointer]
                        for k in range(length):
                            equal &= chunk.ids[at + k] == chunk.ids[pointer + k]
                        words = [chunk.words.take(pa.array(chunk.ids[place + k])) for k in range(length)]
                        text = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())
                        yield _rows(names, chunk.lang[place], text, length, np.add.reduceat(equal, first, dtype=np.int64))
                        at, prints = at[~equal], prints[~equal]
    return run


def _rows(names: pa.Array, lang: np.ndarray, phrase: pa.Array, length: int, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([names.take(pa.array(lang)), phrase, pa.array(np.full(len(lang), length, np.int32)), pa.array(count, pa.int64())],
                                      names=["lang", "phrase", "length", "count"])


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries made in this block delete their shuffle files once they have run."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _frequent_prints(texts: DataFrame, length: int, marked: Broadcast | None, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of the bit table, and the bits that the frequent phrases of one length set in them."""
    slot = F.shiftrightunsigned("print", 64 - TABLE_BITS)
    counts = texts.mapInArrow(_counted(length, marked), "print bigint, count bigint").groupBy("print").agg(F.sum("count").alias("count"))
    words = counts.where(F.col("count") >= least).groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")).toArrow()
    return words["word"].to_numpy(), words["bits"].to_numpy().view(np.uint64)


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """(lang, phrase, length, count) of all phrases of up to ``longest`` words that occur ``least`` times or more.

    A row of length 0 without a phrase counts all words of a language. Words are
    runs of characters other than blanks, tabs and the marks and line ends that
    part pieces; phrases lie within a piece, and A-Z are lower-cased. Null texts
    are empty; a null language is ``und``.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    table, marked = np.zeros(1 << (TABLE_BITS - 6), np.uint64), None
    with _shuffles_freed(docs.sparkSession):
        for length in range(1, longest + 1):
            words, bits = _frequent_prints(texts, length, marked, least)
            table[words] |= bits
            marked = context.broadcast(table.copy())
    written = texts.mapInArrow(_written(longest, marked), "lang string, phrase string, length int, count bigint")
    return written.groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("length") == 0))


def _exact(column: str):
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they
    belong together least, ``n`` all words of the language. ``score`` is
    a / ((l + r) / 2) in millionths, rounded down. A phrase is left out if a longer
    one that holds it occurs at least ``covered`` percent as often. Ties rank by
    count, then by the bytes of the phrase.
    """
    known = checkpointed(frequent_phrases(docs, longest, least))
    parts = known.where("length > 0").select("lang", "phrase", "count")
    candidates = known.where("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    piece = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("length") - 1), lambda k: F.struct(
        k.alias("k"), piece(F.lit(1), k).alias("left"), piece(k + 1, F.col("length") - k).alias("right")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    part = lambda side, name: parts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest")).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda first: piece(first, size))))
    longer = candidates.where("length > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("held").isNull() | (100 * _exact("held") < covered * _exact("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = known.where("length = 0").select("lang", F.col("count").alias("n"))
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
