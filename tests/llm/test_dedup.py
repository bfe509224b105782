"""Repeated passages and near duplicates against brute force on small rows."""

from __future__ import annotations

import random
from collections import Counter

from querylens.llm.near_dedup import near_duplicate_classes
from querylens.llm.substring_dedup import remove_repeats


def _texts(seed: int) -> list[str | None]:
    pick = random.Random(seed)
    words = lambda n: [pick.choice("a bb ccc dd e ff gg hh ii jj kk ll mm é ß".split()) for _ in range(n)]
    shared, hot = words(12), words(9)
    out: list[str | None] = [None, "", " \n\t", "one", "one", "x " * 60, "x " * 61]
    for k in range(60):
        body = words(pick.randrange(1, 60))
        if k % 3 == 0:
            body[3:3] = shared
        if k % 2 == 0:
            body += hot
        out.append(pick.choice([" ", "\n", "  "]).join(body))
    return [*out, out[10], out[10], "long " + " ".join(words(3000))]


def test_repeated_windows_are_removed_everywhere(documents):
    rows = list(enumerate(_texts(1))) + [(None, "k l m n o p q r"), (3, "k l m n o p q r"), (3, "other words")]
    width = 7
    words = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[k : k + width]) for w in words for k in range(len(w) - width + 1))
    want = []
    for (i, _), w in zip(rows, words, strict=True):
        gone = {p for k in range(len(w) - width + 1) if seen[tuple(w[k : k + width])] > 1 for p in range(k, k + width)}
        want.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    got = [tuple(r) for r in remove_repeats(documents(rows), width).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(n for _, _, n, _ in want)


def test_no_rows(documents):
    assert remove_repeats(documents([])).collect() == []
    assert near_duplicate_classes(documents([])).collect() == []


def test_near_duplicates_match_all_pairs(documents):
    pick = random.Random(5)
    base = [[str(pick.randrange(500)) for _ in range(120)] for _ in range(6)]
    texts: list[str | None] = [None, "", "a b", "a  b\n", "b a"]
    for words in base:
        for edits in (0, 0, 1, 2, 4, 12, 40):
            copy = list(words)
            for _ in range(edits):
                copy[pick.randrange(120)] = "new"
            texts.append(" ".join(copy))
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.class_id, r.kept) for r in near_duplicate_classes(documents(list(enumerate(texts)))).collect()}
    assert got == {k: (c, c == k) for k, c in enumerate(label)}


def test_a_large_group_of_near_copies_is_one_class(documents):
    pick = random.Random(6)
    words = [str(pick.randrange(10_000)) for _ in range(200)]
    rows = [(k, " ".join(words[:k % 190] + [f"edit{k}"] + words[k % 190 + 1 :])) for k in range(300)]
    got = near_duplicate_classes(documents(rows)).collect()
    assert {r.class_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_near_copies_within_a_large_template_group_are_found(documents):
    pick = random.Random(7)
    number = lambda: str(pick.randrange(10**9))
    template = [number() for _ in range(440)]
    texts = []
    for _ in range(150):  # any two of them share 0.78 of their shingles, and each with its copy 0.82
        own = [number() for _ in range(62)]
        texts += [template + own, template + own[:13] + [number() for _ in range(49)]]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    similar = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert all((similar(a, b) >= 0.8) == (a // 2 == b // 2) for b in range(300) for a in range(b))
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(rows)).collect()}
    assert got == {k: k - k % 2 for k in range(300)}
