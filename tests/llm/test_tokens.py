"""Token counts, stored ids and packing by exact round trips; toxicity by planted words and a full comparison."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
from tokenizers import Tokenizer

from querylens.llm import queries
from querylens.llm.packing import best_fit, pack
from querylens.llm.token_counts import count_tokens
from querylens.llm.token_store import Codes, pack as pack_codes, shard_starts, stored_documents, write_store
from querylens.llm.tokens import Encoder
from querylens.llm.toxicity import BLOCK, NearestIndex, fit, score_toxicity

ODD = [None, "", " ", "a  b", "x\n \ny ", "é́ it's <|endoftext|> 12,3", "word " * 900, "w" * 500]


def test_counts_and_stored_ids_equal_the_tokenizers(spark, documents, tokenizer_dir):
    rows = [(7 - k, t) for k, t in enumerate(ODD)] + [(None, "no id"), (3, "again")]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(tokenizer_dir, name)
        whole = Tokenizer.from_file(path)
        ids = lambda t: whole.encode(t or "", add_special_tokens=False).ids
        got = [tuple(r) for r in count_tokens(documents(rows), path).collect()]
        assert sorted(got, key=str) == sorted(((i, len((t or "").encode()), len(ids(t))) for i, t in rows), key=str)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    write_store(documents(rows), path, store)
    read = stored_documents(spark, store).join(shard_starts(spark, store), ["part", "shard"]).collect()
    read.sort(key=lambda r: r.start + r.offset)
    assert [r.doc_id for r in read] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read if r.doc_id) == sorted((i, [*ids(t), 0]) for i, t in rows if i)
    total = 0
    for r in read:
        assert r.start + r.offset == total
        total += len(r.ids) // 4


def test_long_texts_are_spliced_exactly(tokenizer_dir):
    pick = random.Random(2)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = Encoder(os.path.join(tokenizer_dir, name))
        for _ in range(60):
            text = "".join(pick.choice(["ab", "c ", " ", "\n", "'s", "9", "é", "zzzzzzzzzzzz"]) for _ in range(300))
            assert encoder.spliced(text, 40, 4).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_long_text_without_blanks_takes_no_longer_than_the_tokenizer(tokenizer_dir):
    encoder = Encoder(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    seen = []
    encoder._offsets = lambda text, start, end: seen.append(end - start) or Encoder._offsets(encoder, text, start, end)
    text = "xyz9" * 50_000 + " end " + "é" * 70_000
    assert encoder.encode_all([text]) == [np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()]
    assert sum(seen) < 1.1 * len(text)


def test_words_with_stops_are_put_together_exactly(tokenizer_dir):
    pick = random.Random(12)
    pieces = ["ab", "Word", " ", " ", "\n", ".", ",", "!?", "'s", "'", "9", "²", "é", "e\u0301", "ΟΣ", "-", "%", "_", "<|endoftext|>"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = Encoder(os.path.join(tokenizer_dir, name))
        texts = ["".join(pick.choice(pieces) for _ in range(pick.randrange(12))) for _ in range(20_000)]
        whole = [np.array(x.ids, np.uint32).tobytes() for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert encoder.encode_all(texts) == whole


def test_any_token_can_be_read_alone():
    ids = np.random.default_rng(3).integers(0, 2 ** np.random.default_rng(4).integers(1, 32, 5000), dtype=np.uint64).astype(np.uint32)
    codes = Codes(pack_codes(ids))
    assert (codes.at(np.arange(5000)) == ids).all()
    assert all(codes.at(np.array([k]))[0] == ids[k] for k in range(0, 5000, 97))


def test_packing_places_every_token_once(spark):
    lengths = [0, None, 1, 5000, 4096, 4097, 512, 300, 300, 20_000]
    docs = spark.createDataFrame(list(enumerate(lengths)), "doc_id bigint, n_tokens int")
    rows = pack(docs).collect()
    used: dict[int, int] = {}
    for doc_id, n in enumerate(lengths):
        pieces = sorted((r.first, r.length) for r in rows if r.doc_id == doc_id)
        assert pieces[0][0] == 0 and sum(x for _, x in pieces) == (n or 0)
        assert all(a + x == b for (a, x), (b, _) in zip(pieces, pieces[1:]))
    for r in rows:
        if r.bin_id is not None:
            used[r.bin_id] = used.get(r.bin_id, 0) + r.length
    capacity = {r.bin_id: r.capacity for r in rows if r.bin_id is not None}
    assert all(min(c for c in (512, 1024, 2048, 4096) if c >= n) == capacity[b] for b, n in used.items())
    assert pack(docs.limit(0)).collect() == []


def test_sequences_are_filled_by_tokens(spark, scratch, tokenizer_dir):
    texts = ["unbelievably-long/compound_words " * 700, "a b c", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    placed = queries.sequence_packing(spark, scratch).groupBy("doc_id").sum("length").collect()
    assert {tuple(r) for r in placed} == {(r.doc_id, r.n_tokens) for r in queries.token_counts(spark, scratch).collect()}


def test_best_fit_takes_the_tightest_bin():
    assert best_fit([6, 5, 4, 3], [8, 10], 1) == ([0, 1, 0, 1], [10, 8])


def test_nearest_texts_equal_a_full_comparison():
    pick = random.Random(7)
    terms = [f"t{k}" for k in range(40)]
    draw = lambda: {t: pick.randrange(1, 4) for t in pick.sample(terms, pick.randrange(1, 6))}
    examples = [(draw(), k % 2, 1, k) for k in range(6 * BLOCK + 5)]
    index = NearestIndex({t: 1 + k / 10 for k, t in enumerate(terms)}, examples, 0.1)
    dense = np.zeros((len(examples), len(terms)))
    for row, (counts, *_) in zip(dense, examples, strict=True):
        at, weight = index.vector({index.terms[t]: n for t, n in counts.items()})
        row[at] = weight
    for _ in range(50):
        counts = {index.terms[t]: n for t, n in draw().items()}
        at, weight = index.vector(counts)
        cosines = np.sort(dense[:, at] @ weight)[::-1]
        assert np.allclose(index.nearest(at, weight, 9)[1], cosines[cosines > 0][:9])


def test_toxic_words_are_learnt(spark, documents):
    # "grobble" stands for an insult; it is made up for the test.
    pick = random.Random(8)
    text = lambda k: " ".join(f"w{pick.choice('abcdefgh')}{pick.choice('abcdefgh')}" for _ in range(30)) + (" grobble" if k % 5 == 0 else "")
    docs = documents([(k, text(k)) for k in range(500)] + [(500, None), (501, "")])
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id bigint, toxic int")
    found = score_toxicity(docs, fit(docs, labels)).collect()
    got = {r.doc_id: r.score for r in found}
    assert all(x.doc_id % 5 == 0 and x.toxic == 1 for r in found for x in r.nearest) and found[5].nearest and not found[6].nearest
    assert all((got[k] >= 0.5) == (k % 5 == 0) for k in range(500)) and got[500] == got[501] < 0.5
    assert {r.score for r in score_toxicity(docs, fit(docs, labels.limit(0))).collect()} == {0.5}
