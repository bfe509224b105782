"""Token ids of whole texts from a ``tokenizers`` file, fast and within bounds.

Two facts about these tokenizers are used. A token never joins a character other
than white space to white space after it, so such a place is a stable boundary:
the tokens on either side do not depend on each other. Neither do a word
and the stops behind it. And texts repeat their words, so the tokens of
a word are kept for the next time.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from querylens.llm.words import text_buffer

#: Texts of more characters are encoded in overlapping chunks.
CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 8
#: Words whose tokens one task keeps at a time.
KEPT_WORDS = 800_000
#: New words that are encoded as one text.
WORDS_A_TEXT = 1 << 12

_BLANK_PAIR = re.compile(r" \s")
_STABLE = re.compile(r"(?<=\S)\s")
#: Marks that never share a token with the letters before them.
_MARKS = ".,;:!?#*%"


class Encoder(dict):
    """Ids of texts as unsigned 32-bit integers, or only their number; as a dict, those of single words.

    A word is kept with the blank before it; the first word of a text has none.
    """

    def __init__(self, path: str, count_only: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        super().__init__()
        self.count_only = count_only
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def _encoded(self, texts: list[str]) -> list[bytes] | list[int]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return list(map(len, found)) if self.count_only else [array("I", x.ids).tobytes() for x in found]

    def encode_all(self, texts: list[str]) -> list[bytes] | list[int]:
        """Ids or token counts of whole texts, special strings handled as the tokenizer does by default."""
        out: list = [None] * len(texts)
        plain = []
        for at, text in enumerate(texts):
            if len(text) > CHUNK_CHARS:
                ids = self.spliced(text)
                out[at] = len(ids) if self.count_only else ids.tobytes()
            elif _BLANK_PAIR.search(text):
                out[at] = self._encoded([text])[0]
            else:
                plain.append(at)
        for at, found in zip(plain, self._by_words([texts[at] for at in plain]), strict=True):
            out[at] = found
        return out

    def _by_words(self, texts: list[str]) -> list[bytes] | list[int]:
        """Texts put together from the tokens of their words; each different word is looked up once."""
        data, bounds = text_buffer(pa.array(texts, pa.large_string()))
        begins = data == 32
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        offsets = np.append(np.flatnonzero(begins), len(data))
        first = np.searchsorted(offsets, bounds)
        words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        tokens, which = self._known(words.dictionary.to_numpy(zero_copy_only=False).tolist()), words.indices.to_numpy()
        size = np.fromiter(tokens if self.count_only else map(len, tokens), np.int64, len(tokens))
        ends = np.append(0, np.cumsum(size[which]))
        if self.count_only:
            return (ends[first[1:]] - ends[first[:-1]]).tolist()
        ids = np.frombuffer(b"".join(tokens), np.uint32)
        count = size[which] // 4
        place = np.repeat((np.cumsum(size) // 4 - size // 4)[which] - (ends[:-1] // 4), count) + np.arange(ends[-1] // 4)
        whole = ids[place].tobytes()
        return [whole[a:b] for a, b in pairwise(ends[first].tolist())]

    def _known(self, words: list[str]) -> list[bytes] | list[int]:
        """The tokens of each word, new words included. A full store keeps the words that came up again."""
        found = list(map(self.get, words))
        new = [w for w, x in zip(words, found, strict=True) if x is None]
        if new:
            if len(self) + len(new) > KEPT_WORDS:
                self.clear()
                self.update((w, x) for w, x in zip(words, found, strict=True) if x is not None)
            self._learn(new)
            learnt = map(self.__getitem__, new)
            found = [next(learnt) if x is None else x for x in found]
        return found

    def _learn(self, words: list[str]) -> None:
        """Keep the tokens of new words; marks at the end of a word are looked up on their own."""
        alone, ended = set(), []
        for word in words:
            stem = word.rstrip(_MARKS)
            if len(stem) < len(word) and stem[:1] == " " and stem[1:].isalpha():
                ended.append((word, stem, word[len(stem) :]))
            else:
                alone.add(word)
        alone.update(x for _, *parts in ended for x in parts if x not in self)
        joined = [w for w in alone if len(w) > 1 and w[0] == " " and not w[-1].isspace()]
        rest = list(alone.difference(joined))
        self.update(zip(rest, self._encoded(rest), strict=True))
        for k in range(0, len(joined), WORDS_A_TEXT):
            self._learn_joined(joined[k : k + WORDS_A_TEXT])
        self.update({word: self[stem] + self[marks] for word, stem, marks in ended})

    def _learn_joined(self, words: list[str]) -> None:
        """Keep the tokens of words that begin with a blank, encoded as one text, which costs less than one by one."""
        ids, first, _ = self._offsets("".join(words), 0, None)
        begins = np.cumsum([0, *map(len, words)])
        cuts = np.searchsorted(first, begins).tolist()
        if self.count_only:
            self.update(zip(words, (b - a for a, b in pairwise(cuts)), strict=True))
        else:
            data = ids.tobytes()
            self.update(zip(words, (data[4 * a : 4 * b] for a, b in pairwise(cuts)), strict=True))

    def spliced(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
        """Ids of a long text from overlapping chunks.

        Neighbouring chunks are joined at a stable boundary inside their overlap
        where both start a token. If there is none, the overlap is doubled and the
        current chunk reaches further. A chunk never ends before such a boundary
        can lie in its overlap, so text without any is encoded once, as one chunk.
        """
        parts, done, start, end = [], 0, 0, self._reach(text, chunk, overlap)
        ids, first, last = self._offsets(text, start, end)
        while end < len(text):
            back = end - overlap
            further = self._reach(text, back + max(chunk, 2 * overlap), overlap)
            after = self._offsets(text, back, further)
            places = np.array([m.start() for m in _STABLE.finditer(text, max(back, done) + 1, end)], np.int64)
            here, there = self._begun(places, first, last), self._begun(places, *after[1:])
            common = places[(here == there) & (here >= 0)]
            if len(common):
                joint = int(common[len(common) // 2])
                parts.append(ids[(first >= done) & (first < joint)])
                done, start, end, (ids, first, last) = joint, back, further, after
            else:
                overlap *= 2
                end = self._reach(text, end + max(end - start, overlap), overlap)
                ids, first, last = self._offsets(text, start, end)
        return np.concatenate([*parts, ids[first >= done]])

    @staticmethod
    def _begun(places: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Where the next token begins at or after each place; -1 inside a token and behind the last one."""
        at = np.searchsorted(first, places)
        known = (at > 0) & (at < len(first))
        at = np.where(known, at, 0)
        return np.where(known & (last[at - 1] <= places), first[at], -1) if len(first) else np.full(len(places), -1)

    def _offsets(self, text: str, start: int, end: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a chunk, and where in the text each begins and ends."""
        got = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable(got.offsets), np.int64).reshape(-1, 2) + start
        return np.array(got.ids, np.uint32), spans[:, 0], spans[:, 1]

    @staticmethod
    def _reach(text: str, end: int, overlap: int) -> int:
        """The first end, from ``end`` on, with a stable boundary in the overlap before it."""
        place = _STABLE.search(text, max(1, end - overlap + 1)) if end < len(text) else None
        return min(len(text), max(end, place.start() + overlap // 2)) if place else len(text)


def text_groups(texts: list[str | None], limit: int = 1 << 23) -> Iterator[list[str]]:
    """Consecutive groups of texts of about ``limit`` characters; null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


@lru_cache(maxsize=2)
def encoder(path: str, count_only: bool = False) -> Encoder:
    """The encoder of this worker process; its known words serve all tasks that run there."""
    return Encoder(path, count_only)
