"""Score toxicity by the nearest labelled texts.

Texts are TF-IDF vectors over telling terms: whole words and word beginnings
that labelled toxic texts hold far more often than others.
Labelled texts form an inverted index in blocks. Of each term the index keeps the
largest weight per block, so the best cosine that a block can offer is known
before it is read. Blocks are read from the best offer down until none can still
beat the nearest texts found: the result is that of comparing with all of them.

The nearest texts vote by similarity, drawn towards the share of toxic texts
among those that hold no telling term. The votes are calibrated: every labelled text
is judged by the others, and a logistic curve turns votes into the chances seen there.
Texts alike in their terms share one entry.

The index is fitted on at most ``SAMPLE`` labelled texts, which bounds what is
sent to executors. It holds every telling term of theirs, and every text is scored in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.session import checkpointed

SAMPLE = 12_000
NEIGHBOURS, BLOCK = 25, 64
#: Nearest labelled texts that are reported with a score.
EVIDENCE = 3
#: Weight of the prior against the neighbours' votes; one text of cosine 1 has weight 1.
PRIOR_VOTES = 0.2
#: Words whose terms a worker remembers.
WORDS_KEPT = 300_000
#: Characters of the word beginnings that count as terms, marked by a hyphen.
BEGINNINGS = (3, 4, 5, 6, 7)

_WORD = re.compile(r"[^\W\d_]+")
_NEAREST = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.float64())]))


class _WordTerms(dict):
    """Numbers of the terms that a word counts for, found once for each word while there is room."""

    def __init__(self, terms: dict[str, int]):
        self.terms, self.heads = terms, {t[: BEGINNINGS[0]] for t in terms}

    def __reduce__(self):
        return _WordTerms, (self.terms,)

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= WORDS_KEPT:
            self.clear()
        found = ()
        if word[: BEGINNINGS[0]] in self.heads:
            found = tuple(self.terms[t] for t in _terms(word) if t in self.terms)
        self[word] = found
        return found


class NearestIndex:
    """Block-max inverted index over labelled TF-IDF vectors."""

    def __init__(self, weights: dict[str, float], examples: list[tuple[dict[str, int], int, int, int]], prior: float):
        """``weights`` holds each term's IDF; ``examples`` term counts, toxic texts, all texts and the id of one."""
        self.prior = prior
        self.terms = {t: k for k, t in enumerate(sorted(weights))}
        self.of_word = _WordTerms(self.terms)
        self.idf = np.array([weights[t] for t in sorted(weights)])
        vectors = [self.vector({self.terms[t]: n for t, n in x[0].items()}) for x in examples]
        # Alike vectors stand together, so that few blocks offer much.
        order = sorted(range(len(vectors)), key=lambda i: vectors[i][0][np.argsort(-vectors[i][1], kind="stable")].tolist())
        self.toxic, self.texts, self.ids = (np.array([examples[i][k] for i in order], kind) for k, kind in ((1, float), (2, float), (3, np.int64)))
        term = np.concatenate([np.zeros(0, np.int64), *(vectors[i][0] for i in order)])
        weight = np.concatenate([np.zeros(0), *(vectors[i][1] for i in order)])
        entry = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        by_term = np.argsort(term, kind="stable")
        term, self.entry, self.weight = term[by_term], entry[by_term], weight[by_term]
        # A run holds the postings of one term in one block.
        block = self.entry // BLOCK
        starts = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        self.first, self.block = np.append(starts, len(term)), block[starts]
        self.best = np.maximum.reduceat(self.weight, starts) if len(starts) else np.zeros(0)
        #: First run of each term.
        self.runs = np.searchsorted(term[starts], np.arange(len(self.terms) + 1))
        self.slope, self.shift = self._calibration([vectors[i] for i in order])

    def counts(self, text: str | None) -> Counter:
        """How often a text holds each term."""
        of_word = self.of_word
        return Counter(chain.from_iterable([found for w in _WORD.findall((text or "").lower()) if (found := of_word[w])]))

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(sorted(counts), np.int64)
        weight = np.array([1 + np.log(counts[t]) for t in terms.tolist()]) * self.idf[terms]
        return terms, weight / max(np.sqrt((weight**2).sum()), 1e-12)

    def nearest(self, terms: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Entries and cosines of the ``k`` labelled vectors most similar to one, those of 0 left out."""
        sizes = self.runs[terms + 1] - self.runs[terms]
        runs, factor = _ranges(self.runs[terms], sizes), np.repeat(weight, sizes)
        offers = np.bincount(self.block[runs], factor * self.best[runs])
        order = np.argsort(-offers, kind="stable")
        order = order[offers[order] > 0]
        found, scores, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 8
        while done < len(order) and (len(scores) < k or offers[order[done]] > scores[-1]):
            chosen = np.zeros(len(offers), bool)
            chosen[order[done : done + step]] = True
            read = chosen[self.block[runs]]
            first = self.first[runs[read]]
            sizes = self.first[runs[read] + 1] - first
            postings = _ranges(first, sizes)
            dots = np.bincount(self.entry[postings], self.weight[postings] * np.repeat(factor[read], sizes))
            hit = np.flatnonzero(dots > 0)
            found, scores = np.append(found, hit), np.append(scores, dots[hit])
            top = np.argsort(-scores, kind="stable")[:k]
            found, scores = found[top], scores[top]
            done, step = done + step, 4 * step
        return found, scores

    def _vote(self, cosines: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
        votes = cosines**4 * np.minimum(texts, NEIGHBOURS)
        return float((votes @ (toxic / np.maximum(texts, 1)) + PRIOR_VOTES * self.prior) / (votes.sum() + PRIOR_VOTES))

    def _calibration(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> tuple[float, float]:
        """Slope and shift of the log-odds that fit the labels best when each text is judged by all others."""
        odds, label, many = [], [], []
        for i, vector in enumerate(vectors):
            found, cosines = self.nearest(*vector, NEIGHBOURS + 1)
            own = found == i
            for toxic, texts in ((1, self.toxic[i]), (0, self.texts[i] - self.toxic[i])):
                if texts:
                    odds.append(_log_odds(self._vote(cosines, self.toxic[found] - toxic * own, self.texts[found] - own)))
                    label.append(toxic)
                    many.append(texts)
        x, y, w = np.column_stack([odds, np.ones(len(odds))]), np.array(label), np.array(many)
        start = fit = np.array([1.0, 0.0])
        for _ in range(20 if odds else 0):  # Newton's steps; the fit is drawn to the votes as they are, by the weight of one text
            chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            slope = x.T @ (w * (y - chance)) - (fit - start)
            fit = fit + np.linalg.solve((x.T * (w * chance * (1 - chance))) @ x + np.eye(2), slope)
        return float(fit[0]), float(fit[1])

    def judge(self, counts: dict[int, int]) -> tuple[float, list[dict]]:
        """Chance that a text with these terms is toxic, and the labelled texts nearest to it as evidence."""
        if not counts or not len(self.texts):
            return self.prior, []
        found, cosines = self.nearest(*self.vector(counts))
        chance = 1 / (1 + np.exp(-(self.slope * _log_odds(self._vote(cosines, self.toxic[found], self.texts[found])) + self.shift)))
        found = found[:EVIDENCE]
        return float(chance), [{"doc_id": i, "cosine": c, "toxic": t} for i, c, t in zip(
            self.ids[found].tolist(), cosines.tolist(), (self.toxic[found] / self.texts[found]).tolist(), strict=False)]


def _log_odds(chance: float) -> float:
    chance = min(max(chance, 1e-4), 1 - 1e-4)
    return float(np.log(chance / (1 - chance)))


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as ``sizes`` says, one range after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _terms(word: str) -> list[str]:
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [Counter(t for w in _WORD.findall((x or "").lower()) for t in _terms(w)) for x in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], batch["toxic"], pa.array([list(c) for c in counts], pa.list_(pa.string())),
            pa.array([list(c.values()) for c in counts], pa.list_(pa.int32())),
        ], names=["doc_id", "toxic", "terms", "counts"])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> NearestIndex:
    """Index a bounded sample of the labelled texts; ``labels`` has doc_id and toxic (0 or 1).

    Equal texts count once. Rows without a label or text are left out. Without
    labelled texts every score is the prior of one half.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, 0.9 * sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(sample)
    texts = docs.where("text is not null").join(F.broadcast(drawn), "doc_id").groupBy(F.md5("text").alias("content")).agg(
        F.min(F.col("doc_id").cast("bigint")).alias("doc_id"), F.max("toxic").alias("toxic"), F.first("text").alias("text")).select("doc_id", "toxic", "text")
    rows = checkpointed(texts.mapInArrow(_term_rows, "doc_id bigint, toxic int, terms array<string>, counts array<int>"))
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = total["n"], total["toxic"] or 0
    if not n:
        return NearestIndex({}, [], 0.5)
    seen = rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
    expected = F.col("n") * (toxic / n)
    telling = (F.col("toxic") - expected) / F.sqrt(expected * (1 - toxic / n) + 0.5)
    chosen = seen.where((F.col("n") >= 4) & (telling > 4)).collect()
    weights = {r["term"]: float(np.log((n + 1) / r["n"])) for r in chosen}

    def telling_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [sorted((t, n) for t, n in zip(*x, strict=True) if t in weights)
                     for x in zip(batch["terms"].to_pylist(), batch["counts"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["toxic"], pa.array([[t for t, _ in x] for x in pairs], pa.list_(pa.string())),
                pa.array([[n for _, n in x] for x in pairs], pa.list_(pa.int32())),
            ], names=["doc_id", "toxic", "terms", "counts"])

    alike = rows.mapInArrow(telling_only, rows.schema).groupBy("terms", "counts").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).orderBy("terms", "counts").collect()
    plain = next(((r["toxic"], r["n"]) for r in alike if not r["terms"]), (0, 0))
    return NearestIndex(weights, [(dict(zip(r["terms"], r["counts"], strict=True)), r["toxic"], r["n"], r["doc_id"]) for r in alike if r["terms"]],
                        (plain[0] + 0.5) / (plain[1] + 1))


def toxicity_of(text: Column | str, index: NearestIndex) -> Column:
    """Struct of ``score``, the chance that a whole text is toxic, and ``nearest``, the labelled texts most like it.

    ``nearest`` gives of each its id, its cosine, and the toxic share of the labelled
    texts with the same terms. Null, empty and other texts without a telling term get
    the prior and no nearest texts.
    """
    shared = SparkSession.active().sparkContext.broadcast(index)
    known: dict[tuple, tuple[float, list[dict]]] = {}

    def judge(texts: pa.Array) -> pa.Array:
        index: NearestIndex = shared.value
        out = []
        for text in texts:
            counts = index.counts(text.as_py())
            key = tuple(sorted(counts.items()))
            if key not in known:
                if len(known) > 100_000:
                    known.clear()
                known[key] = index.judge(counts)
            out.append(known[key])
        return pa.StructArray.from_arrays([pa.array([x[0] for x in out], pa.float64()), pa.array([x[1] for x in out], _NEAREST)], ["score", "nearest"])

    return F.arrow_udf(judge, "score double, nearest array<struct<doc_id:bigint,cosine:double,toxic:double>>")(text)


def score_toxicity(docs: DataFrame, index: NearestIndex) -> DataFrame:
    """(doc_id, score, nearest) of every row, as :func:`toxicity_of` gives them."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), toxicity_of("text", index).alias("found")).select("doc_id", "found.*")
