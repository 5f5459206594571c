"""Encoding, packing, URL rules, search, quality and language-model scores."""

from __future__ import annotations

import math
import os
import random
import re
import resource
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from rankscope.llm.attention import WINDOW, forward, log_chance, slopes, start_weights, train
from rankscope.llm.packing import load_encoding, pack_documents
from rankscope.llm.pieces import PieceModel, slices, with_pieces
from rankscope.llm.quality import score_quality
from rankscope.llm.scoring import leading_pieces, score_documents, tokens, training_windows
from rankscope.llm.search import top_matches
from rankscope.llm.url_rules import SITE_RULES, WORD_RULES, judge_urls
from rankscope.llm.words import text_chunks

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = ["", "  two  spaces \n\n tab\tend ", "Internationalisation, naïve café 日本語 🙂", "a" * 3000,
         "the same words the same words", None, "the same words the same words", " "]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_pieces_equal_the_librarys(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for r in with_pieces(table(spark, TEXTS), PIECES).collect():
        text = TEXTS[r.doc_id]
        assert r.decoded == text
        assert r.piece_ids == (None if text is None else library.encode(text))
    assert with_pieces(table(spark, TEXTS).limit(0), PIECES).collect() == []


def test_unigram_pieces_equal_the_librarys():
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, True
    proto.normalizer_spec.remove_extra_whitespaces = False
    special = [("<unk>", 0, 2), *[(f"<0x{b:02X}>", 0, 6) for b in range(256)]]
    scored = [("▁", -3.1), ("a", -2.3), ("b", -2.7), ("ab", -3.3), ("▁ab", -5.2), ("ba", -4.9), ("bab", -5.5)]
    for piece, score, kind in [*special, *[(p, s, 1) for p, s in scored]]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab ", k=draw.randrange(1, 20))) for _ in range(200)]
    model = PieceModel(proto.SerializeToString())
    assert [ids.tolist() for ids in model.encode(texts)] == library.encode(texts)


def test_packed_ids_give_the_texts_back(spark):
    with open(RANKS, "rb") as file:
        encoding, end = load_encoding(file.read())
    texts, found = TEXTS + ["word " * 300], {}
    for r in pack_documents(table(spark, texts), RANKS, width=64, rows=4).collect():
        ids, positions = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == r.rows * 64 == r.cumulative_lengths[-1] and r.rows <= 4
        for k, (doc, offset) in enumerate(zip(r.doc_ids, r.doc_offsets)):
            low, high = r.cumulative_lengths[k:k + 2]
            assert low // 64 == (high - 1) // 64 and (positions[low:high] == np.arange(high - low)).all()
            if doc is not None:
                found[doc, offset] = ids[low:high].tolist()
    for i, text in enumerate(texts):
        ids = [t for (doc, _), part in sorted(found.items()) if doc == i for t in part]
        assert ids[-1] == end and encoding.decode(ids[:-1]) == (text or "")


def test_url_rules(spark):
    cases = {"http://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
             "http://m.example.com/en/?q": ("m.example.com", "/en/", "example.com/en/", "block"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "https://a.net/fr/x#y": ("a.net", "/fr/x", "net/fr/", "block"),
             "https://a.net?u=/fr/": ("a.net", "", None, "allow"), "a.com/en/": ("", "", None, "allow"),
             "https://best.casino.org/": ("best.casino.org", "/", None, "block"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, SITE_RULES + WORD_RULES).collect()}
    assert got == dict(enumerate(cases.values()))


def test_search_equals_scoring_everything(spark):
    draw = random.Random(6)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(draw.randrange(60))) for _ in range(400)]
    docs = table(spark, texts + [None])
    words = {i: Counter(t.split()) for i, t in enumerate(texts) if t}
    held, mean = Counter(w for c in words.values() for w in c), sum(sum(c.values()) for c in words.values()) / len(words)

    def score(query, doc):
        size = sum(doc.values())
        return sum(n * math.log(1 + (len(words) - held[w] + 0.5) / (held[w] + 0.5)) * doc[w] * 2.2
                   / (doc[w] + 1.2 * (0.25 + 0.75 * size / mean)) for w, n in query.items() if w in doc)

    got = {}
    for r in top_matches(docs, docs.filter("doc_id % 20 = 0"), 5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(round(r.score, 6))
    for i in (i for i in words if i % 20 == 0):
        assert got[i] == [round(s, 6) for s in sorted((score(words[i], d) for d in words.values()), reverse=True)[:5] if s]


def test_quality_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    known = score_quality(docs, labels.filter("doc_id % 4 > 0")).join(labels.filter("doc_id % 4 = 0"), "doc_id")
    rows = known.selectExpr("accepted", "quality = 1 and toxic = 0 as good", "toxic = 1 as toxic").collect()
    good = [r.accepted for r in rows if r.good]
    assert sum(good) / len(good) > 0.97
    assert np.mean([r.accepted == r.good for r in rows]) > 0.95
    assert np.mean([not r.accepted for r in rows if r.toxic]) > 0.85
    assert {r.score for r in score_quality(docs.limit(3), labels.limit(0)).collect()} == {1.0}


def test_language_model(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = score_documents(docs, PIECES).collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)

    letters = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", r.text.translate(letters)), None] for r in docs.collect()}
    held_ids = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    times = Counter(t for i, text in tokens.items() if i not in held_ids for t in text)
    total = sum(times.values())
    for r in rows:
        text = tokens[r.doc_id]
        assert r.held_out == (r.doc_id in held_ids) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(text), sum(times[t] > 0 for t in text))
        base = sum(math.log10((times[t] + 0.1) / (total + 0.1 * (len(times) + 1))) for t in text)
        assert abs(r.base_score - base) < 1e-6


def test_language_model_learns_from_every_word():
    with open(PIECES, "rb") as file:
        pieces = leading_pieces(file.read())
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["the", "of", "and", "tree"], k=k)) for k in (0, 1, 5, 31, 32, 33, 64, 200)]
    chunk = next(text_chunks(pa.array(texts)))
    learned = training_windows(chunk, pieces)[:, 1:]
    assert learned[learned >= 0].tolist() == tokens(chunk, pieces)[1].tolist()


def test_slopes_of_the_attention_model():
    draw = np.random.default_rng(8)
    windows = draw.integers(0, 9, (3, WINDOW + 1))
    windows[1, 7:] = -1
    weights = {name: value.astype(np.float64) for name, value in start_weights(np.full(9, 1 / 9)).items()}
    found = slopes(weights, windows)
    moved = slopes(weights | {"prior": weights["prior"] + 100}, windows)

    def loss(name, place, step):
        changed = weights[name].copy()
        changed.flat[place] += step
        w, real = weights | {name: changed}, windows[:, 1:] >= 0
        states, _ = forward(w, np.maximum(windows[:, :-1], 0))
        return -log_chance(w, states, np.maximum(windows[:, 1:], 0))[real].mean()

    for name, slope in found.items():
        assert np.allclose(slope, moved[name], atol=1e-6)
        for place in draw.integers(0, slope.size, 4):
            assert abs((loss(name, place, 1e-6) - loss(name, place, -1e-6)) / 2e-6 - slope.flat[place]) < 1e-5


def test_training_works_in_memory_it_already_has():
    windows = np.random.default_rng(9).integers(0, 128, (1280, WINDOW + 1)).astype(np.int16)
    weights = start_weights(np.full(128, 1 / 128))
    train(weights, windows, 1, 1e-3, 1)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    train(weights, windows, 20, 1e-3, 1)
    assert resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before < 10_000


def test_pieces_of_a_long_text_and_an_empty_slice():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(["word " * 20, None, "", "long " * 1_000_000, "end"])})
    assert [len(part) for part in slices(batch)] == [3, 1, 1]
    assert list(slices(batch.slice(0, 0))) == []
