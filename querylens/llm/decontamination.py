"""Find benchmark items inside training texts with a suffix automaton.

The words of all items form one generalised suffix automaton: its states stand
for the word sequences that occur in the items. A text is streamed through it
word by word, and the state always knows the longest item passage that ends at
the current word. Where that length reaches the window, the window's words are
hit, and the state names the items that hold it.

A word that no item uses empties the match, so only runs of known words, at
least as long as the shortest window, are streamed; the rest costs one vector
lookup. Items are read in blocks of bounded size, each with an automaton of its
own that is sent to the executors; texts pass through one block after another
in the same stage, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.llm.words import hash_words, row_groups, row_of_word, text_buffer

WINDOW_WORDS = 13
#: Bytes of item text per automaton; bounds what is broadcast at once.
BLOCK_BYTES = 4_000_000

# Lower-cases A-Z and turns every other ASCII byte that is not a letter or digit into a blank.
_FOLD = np.full(256, 32, np.uint8)
for _span, _to in (((0x30, 0x3A), 0x30), ((0x41, 0x5B), 0x61), ((0x61, 0x7B), 0x61), ((0x80, 0x100), 0x80)):
    _FOLD[_span[0] : _span[1]] = np.arange(_to, _to + _span[1] - _span[0])

SCAN = ("doc_id bigint, text string, n_words bigint, "
        "spans array<struct<first:int,last:int>>, items array<string>")


def _words(data: np.ndarray, bounds: np.ndarray, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    _, _, hashes, first_word = hash_words(_FOLD[data[bounds[lo] : bounds[hi]]], bounds[lo : hi + 1] - bounds[lo])
    return hashes, first_word


class ItemAutomaton:
    """Suffix automaton over the normalised words of some benchmark items."""

    def __init__(self, names: list[str], texts: list[str | None], window: int = WINDOW_WORDS):
        data, bounds = text_buffer(pa.array(texts, pa.string()))
        hashes, first_word = _words(data, bounds, 0, len(texts))
        self.window = window
        self.known, codes = np.unique(hashes, return_inverse=True)
        items = [codes[first_word[i] : first_word[i + 1]].tolist() for i in range(len(texts))]
        self.next, self.link, self.length = [{}], [-1], [0]
        ends: list[tuple[int, str]] = []
        last = 0
        for number, (name, item) in enumerate(zip(names, items, strict=True)):
            for word in [*item, -1 - number]:  # a mark of its own ends each item
                last = self._extend(last, word)
                ends.append((last, name))
        holders: dict[int, set[str]] = {}
        for state, name in ends:
            holders.setdefault(state, set()).add(name)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= window:
                holders.setdefault(self.link[state], set()).update(holders.get(state, ()))
        #: Items that hold the window's words, by the state whose shortest sequence is no longer than the window.
        self.holders = {s: sorted(names) for s, names in holders.items()
                        if self.length[s] >= window > self.length[self.link[s]]}
        #: Items shorter than a window, by the state of their whole text.
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, item in zip(names, items, strict=True):
            if 0 < len(item) < window:
                state = 0
                for word in item:
                    state = self.next[state][word]
                self.short.setdefault(state, []).append((len(item), name))
        self.least = min((min(len(x), window) for x in items if x), default=0)

    def _extend(self, last: int, word: int) -> int:
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            if self.length[target] > self.length[last] + 1:
                copy = self._state(dict(self.next[target]), self.link[target], self.length[last] + 1)
                while last >= 0 and self.next[last].get(word) == target:
                    self.next[last][word] = copy
                    last = self.link[last]
                self.link[target] = target = copy
            self.link[new] = target
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each known word, -1 for any other."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, -1)

    def scan(self, words: list[int]) -> Iterator[tuple[int, int, str]]:
        """(first, last, item) of every window found in a run of known words."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            holder = state
            while holder > 0:
                for size, name in self.short.get(holder, ()):
                    if size <= length:
                        yield at - size + 1, at, name
                if length >= self.window and holder in self.holders:
                    for name in self.holders[holder]:
                        yield at - self.window + 1, at, name
                if not self.short and self.length[holder] < self.window:
                    break
                holder = self.link[holder]


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Spans in order, with those that overlap or touch made one."""
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda x: x["first"]):
        if out and span["first"] <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append(dict(span))
    return out


def _search(automaton: ItemAutomaton, texts: pa.Array, spans: list[list[dict[str, int]]], items: list[list[str]]) -> np.ndarray:
    """The number of words of each text; adds what the automaton finds in it to its ``spans`` and ``items``."""
    data, bounds = text_buffer(texts)
    totals = np.zeros(len(texts), np.int64)
    for lo, hi in row_groups(bounds):
        hashes, first_word = _words(data, bounds, lo, hi)
        totals[lo:hi] = np.diff(first_word)
        codes, row = automaton.codes(hashes), row_of_word(first_word)
        known = np.flatnonzero(codes >= 0)
        if not len(known):
            continue
        cuts = np.flatnonzero((np.diff(known, prepend=-2) != 1) | (np.diff(row[known], prepend=-1) != 0))
        length = np.diff(cuts, append=len(known))
        for cut, size in zip(cuts[length >= automaton.least].tolist(), length[length >= automaton.least].tolist(), strict=True):
            start = known[cut]
            offset, r = int(start - first_word[row[start]]), lo + int(row[start])
            for first, end, name in automaton.scan(codes[start : start + size].tolist()):
                if spans[r] and spans[r][-1]["first"] <= offset + first <= spans[r][-1]["last"] + 1:
                    spans[r][-1]["last"] = max(spans[r][-1]["last"], offset + end)
                else:
                    spans[r].append({"first": offset + first, "last": offset + end})
                if name not in items[r]:
                    items[r].append(name)
    return totals


def _scanner(shared, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
            totals = _search(shared.value, batch["text"], spans, items)
            if last:
                spans = [_merged(x) if len(x) > 1 else x for x in spans]
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.nulls(len(batch), pa.string()) if last else batch["text"], pa.array(totals),
                pa.array(spans, kind), pa.array(items, pa.list_(pa.string())),
            ], names=["doc_id", "text", "n_words", "spans", "items"])
    return run


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[str], list[str]]]:
    names, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        names.append(row[0] or "")
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield names, texts
            names, texts, size = [], [], 0
    yield names, texts


def _automata(benchmark: DataFrame, window: int) -> list[Broadcast[ItemAutomaton]]:
    return [benchmark.sparkSession.sparkContext.broadcast(ItemAutomaton(*x, window)) for x in _blocks(benchmark)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, one_in: int = 20) -> DataFrame:
    """(doc_id, n_words, n_hit, items, spans, contaminated): benchmark words in each text.

    A window is ``window`` consecutive words of an item, or all of a shorter item.
    ``n_hit`` counts the text's words inside any window found in it, ``items``
    names the items found, sorted, ``spans`` has the first and last word of each
    passage, counted from 0, and a text is contaminated when at
    least one word in ``one_in`` is hit. Words are runs of ASCII letters and digits and of
    all other characters beyond ASCII, without regard to the case of A-Z.

    Null and empty texts and items have no words and are never hit. Repeated rows
    are judged one by one; items that share an id count as one item.
    """
    found = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<first:int,last:int>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    blocks = _automata(benchmark, window)
    for number, block in enumerate(blocks):
        found = found.mapInArrow(_scanner(block, number + 1 == len(blocks)), SCAN)
    hit = F.aggregate("spans", F.lit(0), lambda done, x: done + x["last"] - x["first"] + 1).cast("bigint")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"), "spans").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def _without(text: str, gone: list[dict[str, int]]) -> str:
    """A text without the words of some spans."""
    raw = text.encode()
    starts, ends, _, _ = hash_words(_FOLD[np.frombuffer(raw, np.uint8)], np.array([0, len(raw)]))
    begins = [0, *(int(ends[x["last"]]) for x in gone)]
    return b"".join(raw[a:b] for a, b in zip(begins, [*(int(starts[x["first"]]) for x in gone), len(raw)], strict=True)).decode()


def _cleaner(blocks: list[Broadcast[ItemAutomaton]], one_in: int):
    def clean(texts: pa.Array) -> pa.Array:
        spans, items = [[] for _ in texts], [[] for _ in texts]
        for block in blocks:
            totals = _search(block.value, texts, spans, items)
        spans = [_merged(x) for x in spans]
        hit = np.array([sum(x["last"] - x["first"] + 1 for x in gone) for gone in spans], np.int64)
        drop = (hit > 0) & (one_in * hit >= totals)
        cut = [_without(texts[r].as_py(), gone) if gone and not drop[r] else None for r, gone in enumerate(spans)]
        return pa.StructArray.from_arrays([pa.array(drop), pa.array(cut, pa.string())], ["contaminated", "cut"])
    return clean


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, one_in: int = 20) -> DataFrame:
    """``docs`` without contaminated texts, and with benchmark passages cut from all others.

    What stands between words stays on both sides of a cut. ``n_chars``, if there is
    such a column, follows the new text. Rows are judged by their text alone and in
    place, without a shuffle, so missing and repeated ids do not matter.
    """
    # Not deterministic for the optimizer only, which would else search each text once to filter and once to cut.
    clean = F.arrow_udf(_cleaner(_automata(benchmark, window), one_in), "contaminated boolean, cut string").asNondeterministic()
    marked = docs.withColumn("_found", clean("text")).where("not _found.contaminated")
    cut = F.col("_found.cut")
    new = {"text": F.coalesce(cut, "text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(cut.isNotNull(), F.length(cut).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return marked.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])
