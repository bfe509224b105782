"""The Merkle manifest against a tree built in one piece, on small rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from querylens.llm.manifest import manifest


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node the hashes before and after its path, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            first = k - k % 8
            paths[leaf].append(("".join(nodes[first:k]), "".join(nodes[k + 1 : first + 8])))
        nodes, at = [_hash(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[2], []).append(row)
    trees = {lang: _tree([_leaf(r) for r in members]) for lang, members in groups.items()}
    root, tops = _tree([subroot for subroot, _ in trees.values()])
    out = []
    for (lang, members), top in zip(groups.items(), tops, strict=True):
        for row, path in zip(members, trees[lang][1], strict=True):
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None
            node = _leaf([*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])]) if changed else _leaf(row)
            for before, after in path + top:
                node = _hash(before, node, after)
            proof = _hash(*(side for pair in path + top for side in pair))
            out.append((row[0], _leaf(row), trees[lang][0], root, proof, node, node == root))
    return out


def _rows():
    rows = [(k, f"s{k % 3}", "en", k, f"Text É {k}") for k in range(70)] + [(k, None, "de", 7, "klein") for k in range(100, 109)]
    return rows + [(200, "x", None, None, None), (201, "x", "fr", 1, ""), (None, "x", "é", 1, "A"), (5, "x", "en", 1, "Other"), (7, "s1", "en", 7, "Text É 7")]


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_match_a_tree_built_in_one_piece(spark, levels):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x", 3) for r in rows], "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, place int")
    got = [tuple(r) for r in manifest(docs, levels=levels).collect()]
    assert sorted(got, key=str) == sorted(_expected(rows), key=str)
    assert {r[-1] for r in got} == {True, False}


def test_one_row_and_no_rows(spark):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    rows = [(4, "a", "en", 1, "b")]
    assert [tuple(r) for r in manifest(spark.createDataFrame(rows, schema)).collect()] == _expected(rows)
    assert manifest(spark.createDataFrame([], schema)).collect() == []
