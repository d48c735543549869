"""Text operators against brute-force versions, on small rows built here.

All texts are made up for these tests, personal data and insults included.
"""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerlens.llm import (boosting, clause_grammar, components, decontamination, ngram_model, packing, personal_data,
                            quality_rules, repeated_passages, simhash, token_blocks, token_counts, toxicity)
from ledgerlens.llm.tokenizing import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "   ", "\n\n", "one", "a b", "x" * 5000, "tail   gap", "é🎉 ß    z", "<|endoftext|> in text"]


def _text(rng, words, size=400):
    return " ".join(f"w{rng.randrange(size)}" + rng.choice(["", "", "", ".", ",", "\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [*ODD, *(_text(rng, rng.choice([3, 30, 300, 1500])) for _ in range(40))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    rows += [rows[12], rows[12], (None, texts[13], "no id"), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, score string")


def _by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def _tokenizer(name):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file(name))


def test_scores_match_a_model_built_from_counters(spark, docs, texts, empty):
    train = docs.where("doc_id % 4 <> 0")
    got = _by_id(ngram_model.score(docs.where("doc_id is not null"), ngram_model.fit(train)))
    kept = [r.text or "" for r in train.collect()]
    low = [[w.lower() for w in WORD.findall(t)] + [None] for t in kept]
    words = Counter(w for t in low for w in t)
    pairs = Counter(p for t in low for p in zip(["<start>", *t], t))
    before = Counter(b for _, b in pairs)
    d_pair = ngram_model._discounts(ngram_model._of_counts(np.array(list(pairs.values()))))
    d_word = ngram_model._discounts(ngram_model._of_counts(np.array(list(before.values()))))
    after, total = {}, Counter()
    for (a, _), c in pairs.items():
        after[a] = after.get(a, 0) + d_pair[min(c, 3)]
        total[a] += c
    spare = sum(d_word[min(c, 3)] for c in before.values()) / len(pairs)

    def single(w):
        return (before[w] - d_word[min(before[w], 3)] if before[w] else 0) / len(pairs) + spare / (len(words) + 1)

    def both(a, w):
        c = pairs[a, w]
        return (max(c - d_pair[min(c, 3)], 0) + after[a] * single(w)) / total[a] if total[a] else single(w)

    for i, text in enumerate(texts):
        tokens = [w.lower() for w in WORD.findall(text or "")] + [None]
        assert got[i].n_tokens == len(tokens) and got[i].train_tokens == words.total()
        assert math.isclose(got[i].score, sum(math.log10(both(a, w)) for a, w in zip(["<start>", *tokens], tokens)),
                            rel_tol=1e-4)
    assert ngram_model.score(docs, ngram_model.fit(empty)).count() == docs.count()


def test_token_counts_and_splicing(docs, texts, empty):
    own = _tokenizer("word_bpe_49k.json")
    path = tokenizer_file("word_bpe_49k.json")
    for size in (100, 32_768):
        got = _by_id(token_counts.count_tokens(docs, path, size=size, overlap=5).where("doc_id is not null"))
        assert all(got[i].n_tokens == len(own.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts))
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packing_keeps_every_id_once(docs, texts, empty):
    path, own = tokenizer_file("byte_bpe_50k.json"), _tokenizer("byte_bpe_50k.json")
    pieces = packing.pack(docs, path, capacity=64, group_docs=7).toPandas()
    for i, text in enumerate(texts):
        ids = np.array(own.encode(text or "", add_special_tokens=False).ids + [0], np.uint32)
        mine = pieces[pieces.doc_id == i]
        assert (mine.doc_tokens == len(ids)).all() and mine.length.sum() == len(ids) * (3 if i == 12 else 1)
        assert all(zlib.crc32(ids[r.start:r.start + r.length]) == r.ids_crc32 for r in mine.itertuples())
    for _, bin_ in pieces.sort_values("offset").groupby("sequence_id"):
        assert bin_.length.sum() <= 64 and (bin_.offset == bin_.length.cumsum() - bin_.length).all()
    assert packing.pack(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, texts, empty, tmp_path):
    path, own = tokenizer_file("byte_bpe_50k.json"), _tokenizer("byte_bpe_50k.json")
    token_blocks.write_tokens(docs, str(tmp_path / "t"), path)
    got = sorted(token_blocks.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda d: (d is not None, d))
    assert all(b.start == a.start + a.n_tokens for a, b in zip(got, got[1:]))
    for r in got:
        if r.doc_id is not None:
            ids = np.array(own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], np.uint32)
            assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids))
    token_blocks.write_tokens(empty, str(tmp_path / "e"), path)
    assert token_blocks.read_tokens(spark, str(tmp_path / "e")).count() == 0


def test_damaged_token_file_is_noticed():
    content = bytearray(token_blocks.write_file([1], np.array([9000]), np.arange(9000, dtype=np.uint32)))
    content[-5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_blocks.read_file(bytes(content))


def test_near_duplicates(docs, texts, empty):
    got = _by_id(simhash.near_duplicates(docs).where("doc_id is not null"))
    prints = {}
    for i, text in enumerate(texts):
        words = [w.encode() for w in WORD.findall((text or "").lower())]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint == f"{prints[i]:016x}"
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert all(got[i].component_id == root[i] for i in prints)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(root.values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(6)
    a, b, c = (_text(rng, 200) for _ in range(3))
    rows = [(1, a), (5, a), (5, b), (7, b), (8, c), (8, c), (8, c.upper())]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text.lower()) for r in kept) == [(1, a), (5, b), (8, c)]


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    bits = sorted({centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(60)})
    node = (np.array(bits, np.uint64) * simhash._SCATTER).view(np.int64).tolist()
    kinds = spark.createDataFrame(list(zip(node, bits)), "node long, bits long")
    roots = components.connected(simhash._links(kinds, 4)).collect()
    assert len(roots) == len(bits) and len({r.root for r in roots}) == 1


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components.connected(edges).collect()}
    assert len({roots[i] for i in order}) == 1 and roots[900] == roots[901] != roots[order[0]]


def test_benchmark_passages(spark, docs, empty):
    rng = random.Random(8)
    item = " ".join(f"q{rng.randrange(10**6)}" for _ in range(60)).split()
    near = item[:2] + ["changed"] + item[3:]
    far = [w if i % 6 else "other" for i, w in enumerate(item)]
    rows = [(i, f"before it {' '.join(w).upper()}. after it") for i, w in ((500, item), (501, near), (502, far))]
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string"))
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (None, "x")], "item_id long, text string")
    found = _by_id(decontamination.find_leaks(more, bench))
    assert set(found) == {500, 501} and found[500].similarity == 1.0 and found[500].first_word == 2
    assert decontamination.find_leaks(empty, bench).count() == 0


def test_personal_data(spark, empty):
    rng = random.Random(2)
    rows = [(i, f"{_text(rng, 3)} my phone +1 (555) 010-{1000 + i} {_text(rng, 2)}") for i in range(20)]
    rows += [(50, "é a@b.c_d@e.f, 10.0.0.256 10.0.0.1, 4111 1111 1111 1111"), (51, "call my phone 0555-123-456 now"), (52, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans[50] == [("email", 2, 7), ("email", 7, 13), ("ip", 26, 34), ("card", 36, 55)]
    assert spans[51] == [("phone", 14, 26)] and spans[52] == []
    masked = _by_id(personal_data.mask(docs, found))
    assert masked[51].text == "call my phone <phone> now" and masked[52].text is None
    assert personal_data.find_personal_data(empty).count() == 0


def test_contexts_need_no_more_seeds_in_a_larger_corpus(spark):
    rows = [(i, f"my phone +1 (555) 010-{1000 + i}") for i in range(3)] + [(3, "my phone 0555-123-456")]
    rows += [(10 + i, " ".join(f"x{i}y{k} z{k} u{i}.{k}@example.com" for k in range(100))) for i in range(100)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(s.kind, s.start, s.end) for s in _by_id(found.where("doc_id = 3"))[3].spans] == [("phone", 9, 21)]


def test_toxicity_learns_insults_in_context(spark, empty):
    rng = random.Random(4)
    rows = [(i, f"{_text(rng, 20)} you are a {rng.choice(['blorg', 'snarf'])} {_text(rng, 9)} blorg" if i % 4 == 0
             else _text(rng, 30), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = _by_id(toxicity.score_toxicity(docs, model))
    assert all(got[i].predicted == toxic for i, _, toxic in rows) and got[900].predicted == 0
    assert toxicity.without_toxic(docs, model).count() == 302
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, labels.limit(0))).where("predicted = 1").count() == 0


def test_toxicity_does_not_depend_on_neighbouring_texts(spark):
    """Insults stand alone here, so that only the texts beside them could give them different contexts."""
    rows = [(i, "blorg" if i % 2 else f"w{i}", i % 2) for i in range(300)]
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    scores = []
    for order in (rows, sorted(rows, key=lambda r: r[2])):
        docs = spark.createDataFrame([r[:2] for r in order], "doc_id long, text string").coalesce(1)
        scores.append({r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()})
    assert scores[0] == pytest.approx(scores[1])


def test_leaks_tell_texts_with_one_id_apart(spark):
    item = "the quick brown fox jumps over the lazy dog again"
    docs = spark.createDataFrame([(1, f"so {item} he said"), (1, "nothing of the kind is written here at all")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    leaking = docs.selectExpr("*", "xxhash64(text) as version").join(found, ["doc_id", "version"], "left_semi")
    assert [r.text[:2] for r in leaking.collect()] == ["so"]


def test_clause_patterns():
    rows = clause_grammar.table()
    found = [clause_grammar.match(rows, [clause_grammar.SYMBOLS.index(s) for s in x + "|"]) for x in ("TOI", "I", "ROI", "NOI", "NOOOI", "HOT")]
    assert [f.index(1) for f in found] == [0, 1, 3, 4, 1, 2]


def test_quality_statistics(texts):
    counts, _ = quality_rules.statistics(pa.array([*texts, "a b c\n" * 9 + "x\n\nx"]))
    for text, got in zip([*texts, "a b c\n" * 9 + "x\n\nx"], counts.tolist()):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                       len(lines) - len(set(lines)), len(again)]


def test_trees_obey_constraints():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 3))
    y = (x[:, 0] + np.sin(3 * x[:, 1]) > 0).astype(float)
    trees = boosting.fit(x, y, {1: 1})
    probe = np.zeros((50, 3))
    probe[:, 1] = np.linspace(-3, 3, 50)
    assert (np.diff(trees.score(probe)) >= -1e-12).all() and ((trees.score(x) > 0.5) == y).mean() > 0.8
    assert boosting.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_repeated_passages(spark, docs, empty):
    passage = "this made up passage has ten words in one sentence. "
    rows = [(700, f"First é here. {passage}End"), (701, f"Other text\n{passage.upper()}"), (702, "short one. short one.")]
    more = spark.createDataFrame([*rows, (703, None)], "doc_id long, text string")
    found = repeated_passages.repeated_passages(more)
    assert [(r.doc_id, r.kept_in, r.removed[0].begin, r.removed[0].end) for r in found.collect()] == [(701, [700], 11, 62)]
    left = _by_id(repeated_passages.without_passages(more, found))
    assert left[701].text == "Other text\n " and left[700].text == rows[0][1] and left[703].text is None
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_short_lines_and_short_sentences_of_repeated_passages(spark):
    passage = "Yes. This made up passage has ten words in one sentence. No!"
    texts = ["One here.\nAll rights reserved.", "Two there.\nall rights  reserved.\nYes. Two more.", f"Start. {passage} Thus.",
             f"Begin. {passage} End.", "No no. " * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs)
    left = _by_id(repeated_passages.without_passages(docs, found))
    assert left[1].text == "Two there.\n\nYes. Two more." and left[3].text.split() == ["Begin.", "End."]
    assert all(left[i].text == texts[i] for i in (0, 2, 4))
    assert {r.doc_id: (r.removed_words, r.kept_in) for r in found.collect()} == {1: (3, [0]), 3: (12, [2])}


def test_whole_pipeline_on_odd_rows(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("length > 1024").count() == 0 and 50 < pieces.select("doc_id").distinct().count() < 200
