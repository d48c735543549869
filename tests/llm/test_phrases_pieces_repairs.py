"""Phrase mining, SentencePiece coding and conversation repair, against brute force.

All texts and chat turns are made up for these tests.
"""

import itertools
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ledgerlens.llm import collocations, conversation_repair, piece_codec
from ledgerlens.llm.tokenizing import tokenizer_file
from ledgerlens.session import shared_dir

ODD = [None, "", "   ", "\n\n", "one", "a b", "x" * 5000, "tail   gap ", "é🎉 ß ﬁ ①    z", "<s> in </s> text", "▁x ▁ y▁"]


@pytest.fixture(scope="module")
def model():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as source:
        return source.read()


@pytest.fixture(scope="module")
def variants(model):
    """The model with other normalisations: (content, processor)."""
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    found = [model]
    for rule, squeeze, prefix in itertools.product(["nmt_nfkc", "identity"], [False, True], [False, True]):
        own = ModelProto.FromString(model)
        rules = ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        own.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
        own.normalizer_spec.remove_extra_whitespaces, own.normalizer_spec.add_dummy_prefix = squeeze, prefix
        found.append(own.SerializeToString())
    return [(x, SentencePieceProcessor(model_proto=x)) for x in found]


def test_pieces_equal_the_library_under_any_normalisation(variants):
    rng = random.Random(2)
    marks = " 　\xa0▁ﬁ①½ｶﾞé🎉aAbz\n\t​.中̊"
    texts = [t or "" for t in ODD] + ["".join(rng.choices(marks, k=rng.randrange(1, 30))) for _ in range(500)]
    for content, library in variants:
        codec = piece_codec.PieceCodec(content)
        ids, starts, bounds = codec.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(text), text
            own = starts[bounds[i] : bounds[i + 1]]
            assert (np.diff(own) >= 0).all() and (own <= len(text.encode())).all()


def test_spans_tile_the_source(model):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_proto=model)
    text = "The  quick é🎉 brown, fox"
    ids, starts, _ = piece_codec.PieceCodec(model).encode(pa.array([text]))
    parts = [text.encode()[a:b] for a, b in zip(starts, [*starts[1:], len(text.encode())])]
    assert b"".join(parts).decode() == text
    for piece, part in zip(ids.tolist(), parts):
        if not library.is_byte(piece):
            assert library.id_to_piece(piece).replace("▁", " ").strip() == part.decode().strip()


def test_documents_are_encoded_and_decoded(spark, model):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_proto=model)
    texts = [*ODD, "word " * 30_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "again"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = tokenizer_file("piece_bpe_32k.model")
    got = piece_codec.decode(piece_codec.encode(docs, path), path).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.decoded == library.decode(row.ids)
        assert row.n_bytes == len(text.encode())
    assert piece_codec.decode(piece_codec.encode(docs.where("false"), path), path).count() == 0


def _phrases_by_counting(rows, least, top):
    found, totals, out = defaultdict(Counter), Counter(), []
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {q[i:j] for q, b in frequent.items() for i, j in itertools.combinations(range(len(q) + 1), 2)
                 if 1 < j - i < len(q) and b >= frequent[q[i:j]]}
        ranked = []
        for phrase in frequent.keys() - inner:
            a, n = frequent[phrase], totals[lang]
            parts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s)
                for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_phrases_equal_counts_of_all_phrases(spark):
    rng = random.Random(5)
    stock = ["Net revenue per account", "at the end of the day", "é ß"]
    rows = [(rng.choice(["en", "de", None]), " ".join(
        rng.choice(stock) if rng.random() < 0.2 else f"W{rng.randrange(30)}" + rng.choice(["", "", ".", "\n", " \t"])
        for _ in range(60))) for _ in range(80)]
    rows += [("en", t) for t in ODD] + rows[:5] + [("xx", None), ("zz", "rare words only")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as id", "'x' as word")
    for shared_ids in (collocations.SHARED_IDS, 0):  # frequent ids sent to all workers, or dealt out
        mined = collocations.mine(docs.repartition(3), 8, shared_ids=shared_ids)
        got = [tuple(r) for r in collocations.rank(*mined, 40).collect()]
        assert sorted(got) == _phrases_by_counting(rows, 8, 40) and len(got) > 50
    assert collocations.rank(*collocations.mine(docs.where("false"), 8)).count() == 0


def test_mining_stores_phrases_and_no_texts(spark):
    """Disk and the rows that tasks hold follow the frequent phrases, not the length of the texts."""
    rng = random.Random(8)
    texts = [" ".join(["once more", *(f"{rng.getrandbits(64):x}" for _ in range(400))]) for _ in range(200)]
    folder = Path(shared_dir(spark).removeprefix("file:"), "ledgerlens", "phrases")
    before = {f for f in folder.rglob("*") if f.is_file()}
    phrases, _ = collocations.mine(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"))
    assert {tuple(r) for r in phrases.collect()} == {("en", p, 200) for p in ("once", "more", "once more")}
    assert sum(f.stat().st_size for f in folder.rglob("*") if f.is_file() and f not in before) < sum(map(len, texts)) / 10


def test_counting_takes_little_memory_however_many_phrases_differ(spark, monkeypatch):
    docs = spark.createDataFrame([("one two", "en")], "text string, lang string")
    tasks, plain = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda frame, run, *args: tasks.append(run) or plain(frame, run, *args))
    collocations._count(docs, 2, np.full(1 << 16, 255, np.uint8), 100)
    rng, texts, length = np.random.default_rng(4), 80, 50_000

    def batches():
        for _ in range(texts):
            letters = rng.integers(97, 123, (length, 7), np.uint8)  # made-up words of six letters
            letters[:, 6] = 32
            yield pa.RecordBatch.from_pydict({"text": [letters.tobytes().decode()], "lang": ["en"]})

    tracemalloc.start()
    try:
        counted = sum(pc.sum(batch.column("f")).as_py() for batch in tasks[0](batches()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == texts * (length - 1)
    assert peak < 128 << 20


def test_tasks_send_the_text_of_single_words_only(spark, monkeypatch):
    """Rows with text follow the different words, however many longer phrases are frequent."""
    docs = spark.createDataFrame([("en", "we met at the end of the day")] * 9, "lang string, text string")
    made, plain = [], type(docs).mapInArrow

    def watched(frame, *args):
        made.append(plain(frame, *args))
        return made[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", watched)
    phrases, _ = collocations.mine(docs, 9)
    assert {"end of the day", "we met at the end"} <= {r.phrase for r in phrases.collect()}
    sent = [r.phrase for frame in made if "phrase" in frame.columns for r in frame.collect()]
    assert set(sent) == set("we met at the end of day".split())


_AFTER = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def _every_repair(marks, limit):
    """Least (cost, letters) of all repairs that cost at most `limit`."""
    best, open_ones = (limit + 1, ""), [(0, 0, 0, "")]
    while open_ones:
        row, state, cost, done = open_ones.pop()
        if cost > limit:
            continue
        if row == len(marks) and state in (0, 3):
            best = min(best, (cost, done))
        after = _AFTER[state]
        open_ones += [(row, after[r], cost + 3, done + "I") for r in "ua" if r in after]
        if row < len(marks):
            mark, more = marks[row], 3 * marks[row].isupper()
            open_ones.append((row + 1, state, cost + 4, done + "D"))
            if mark != "-":
                open_ones += [(row + 1, after[r], cost + 3 + more, done + "R") for r in "ua" if r in after]
                open_ones += [(row + 1, after[r], cost + more, done + "K") for r in after if r == mark.lower()]
    return best


def test_repairs_are_the_cheapest_of_all():
    for size in range(4):
        for marks in map("".join, itertools.product("suaxSUA-", repeat=size)):
            cost, audit = conversation_repair.cheapest(marks)
            assert (cost, audit) == _every_repair(marks, cost), marks
            assert _every_repair(marks, cost - 1)[0] == cost


def test_repaired_conversations(spark):
    long_text = "so " * 20_000 + "on."
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 5, "assistant", "Yes."), (2, 8, "user", "cut off"),
        (3, 0, "user", "A."), (3, 0, "user", "A."), (3, None, None, None), (3, 4, "assistant", long_text),
        (None, 1, "user", "No id."), (None, 2, "assistant", "Fine."), (4, None, "tool", "?"),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "'x' as position", "0 as edit")
    plans = conversation_repair.plan_repairs(frame)
    got = {r.conv_id: r for r in plans.collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 0, 1, 0, 7, "IKD"), 3: (3, 1, 1, 0, 2, 8, "DKDK"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 0, 0, 4, "D")}
    repaired = conversation_repair.repair(frame, plans)
    digests = {r.conv_id: r.sha256 for r in conversation_repair.transcript_digests(repaired).collect()}
    assert digests == {k: sha256(v.encode()).hexdigest() for k, v in {
        1: "system:Be kind.\nuser:Hi.\nassistant:Hello!", 2: "user:\nassistant:Yes.", 3: f"user:A.\nassistant:{long_text}",
        None: "user:No id.\nassistant:Fine."}.items()}
    assert conversation_repair.plan_repairs(frame.where("false")).count() == 0
