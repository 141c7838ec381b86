"""Text operators against brute force, on made-up documents with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from proxima.llm import language_model, near_duplicates, quality, repeated_passages, source_mixing, subwords, toxicity
from proxima.llm.suffix_sort import ByteQueues, _induce, suffix_order

TOKENIZER = "word_bpe_49k.json"


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def rows_of(df) -> list[tuple]:
    return [(r.doc_id, r.text) for r in df.collect()]


def similar_groups(rows: list[tuple], size: int, percent: int) -> set[tuple]:
    """Every document's set size and group, from all pairs."""
    sets = {}
    for doc_id, text in rows:
        w = words(text)
        sets[doc_id] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    smallest, before = {i: i for i in sets}, None
    while before != smallest:
        before = dict(smallest)
        for a, b in links:
            smallest[a] = min(smallest[a], smallest[b])
    return {(i, len(s), smallest[i], smallest[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(documents, size, percent):
    got = near_duplicates.near_duplicate_groups(documents, words=size, percent=percent).collect()
    assert len(got) == documents.count()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == similar_groups(rows_of(documents), size, percent)


def test_variants_of_a_template_meet_few_others(spark, monkeypatch):
    """Most of these made-up variants are a little less alike than asked for."""
    draw, template, texts = random.Random(5), [f"common{i}" for i in range(70)], []
    for number in range(400):
        own = list(template)
        for place in draw.sample(range(5, 65), 1 if number % 8 == 0 else 2 + number % 2):
            own[place] = f"own{number}x{place}"
        texts.append((number * 7 % 400, " ".join(own)))
    compared, confirmed = [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    expected = similar_groups(texts, 5, 80)
    assert {tuple(r) for r in got} == expected
    assert len({r[2] for r in expected}) > 100
    assert sum(compared[1:]) < 10 * len(texts)


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1)
    pool = draw.integers(0, 2**63, 1500).astype(np.uint64)
    a, b = pool[:1000], pool[250:1250]
    signature = near_duplicates.super_minhash(np.concatenate([a, b]), np.array([0, 1000, 2000]), 200)
    assert abs((signature[0] == signature[1]).mean() - 0.6) < 0.12


def test_repeated_passages_match_brute_force(documents):
    rows = [(i, (t or "").encode()) for i, t in rows_of(documents)]
    seen = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    expected = []
    for doc_id, text in rows:
        marked = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                marked[i:i + 200] = b"\1" * 200
        kept = bytes(c for c, m in zip(text, marked, strict=True) if not m)
        spans = len(re.findall(b"\1+", bytes(marked)))
        expected.append((doc_id, len(text), sum(marked), spans, kept))
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(expected)
    assert sum(e[2] > 0 for e in expected) >= 7


def test_documents_without_an_id_are_treated_like_others(spark):
    passage = " ".join(prose_line(77))
    texts = [(None, "first " + passage), (None, " ".join(prose_line(78)) + passage), (4, " ".join(prose_line(79)) + passage)]
    texts += [(None, " ".join(prose_line(80))), (7, " ".join(prose_line(81))), (None, " ".join(prose_line(81))), (7, " ".join(prose_line(82)))]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in texts], "doc_id long, text string, n_chars long")
    removed = repeated_passages.remove_repeated_passages(table.limit(4)).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in removed) == [(0, False), (0, True), (0, True), (4, True)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "")
    assert sorted(rows_of(kept), key=str) == sorted(texts[:5] + texts[6:], key=str)
    cut = rows_of(corpus_pipeline.cut_repeated_passages(spark, kept, ""))
    assert len(cut) == 6 and not any(passage in t for _, t in cut)


def test_suffixes_are_sorted():
    draw = random.Random(4)
    for _ in range(300):
        text = "".join(draw.choice("ab" if draw.random() < 0.5 else "abcd") for _ in range(draw.randrange(1, 60))).encode()
        order = suffix_order(np.frombuffer(text, dtype=np.uint8), 60)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    assert _induce(np.zeros(1, dtype=np.uint8), np.zeros(0, dtype=np.int32)).tolist() == [0]


def test_queues_keep_order_on_disk():
    queues = ByteQueues(memory_items=3)
    for start in (0, 10, 20):
        queues.push(np.arange(start, start + 4, dtype=np.int32), np.array([7, 8, 7, 8], dtype=np.uint8))
    assert np.concatenate(queues.take(7)).tolist() == [0, 2, 10, 12, 20, 22]
    assert queues.take(7) == []


def test_encoding_equals_the_tokenizers_library(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    library = Tokenizer.from_file(path)
    texts = dict(rows_of(documents))
    for row in subwords.encode_documents(documents, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        assert (row.n_tokens, row.decoded) == (len(ids), library.decode(ids, skip_special_tokens=False))


def test_words_without_end_are_encoded():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    library, draw = Tokenizer.from_file(path), random.Random(9)
    with open(path, encoding="utf-8") as file:
        encoder = subwords.WordPairEncoder(file.read())
    texts = ["a" * 100_000, "".join(draw.choice("acgt") for _ in range(100_000)), "=-" * 3000, "ü" * 3000]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_language_model_counts_and_scores(documents):
    model = language_model.train_language_model(documents)
    counts = Counter(w for _, t in rows_of(documents) for w in [*words(t), None])
    total, types = sum(counts.values()), len(counts)
    assert (model.vocabulary.tokens, model.vocabulary.types) == (total, types)
    texts = dict(rows_of(documents))
    for row in language_model.score_texts(documents, model).collect():
        own = [*words(texts[row.doc_id]), None]
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in own)
        assert (row.n_tokens, row.n_known) == (len(own), len(own))
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_forward_recursion_matches_all_paths():
    draw = np.random.default_rng(2)
    k = language_model.STATES
    model = language_model.HiddenMarkovModel(
        draw.dirichlet(np.ones(k)), draw.dirichlet(np.ones(k), size=k), draw.dirichlet(np.ones(4), size=k).T
    )
    symbols, first = np.array([2, 0, 1, 3, 3]), np.array([0, 3, 5])
    for i, score in enumerate(language_model.forward_scores(model, symbols, first)):
        state = model.start * model.emit[symbols[first[i]]]
        for s in symbols[first[i] + 1:first[i + 1]]:
            state = state @ model.move * model.emit[s]
        assert score == pytest.approx(np.log(state.sum()))


def test_every_round_counts_all_texts_as_whole_chains(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PIECE", 3)
    draw, k, end = np.random.default_rng(6), language_model.STATES, 4
    model = language_model.HiddenMarkovModel(
        draw.dirichlet(np.ones(k)), draw.dirichlet(np.ones(k), size=k), draw.dirichlet(np.ones(6), size=k).T
    )
    texts = [np.append(draw.choice([0, 1, 2, 3, 5], n), end).astype(np.int32) for n in (0, 1, 2, 3, 5, 6, 17, 40)]
    starts, moves, emits, likelihood = np.zeros(k), np.zeros((k, k)), np.zeros((6, k)), 0.0
    for text in texts:
        ahead, behind = [model.start * model.emit[text[0]]], [np.ones(k)]
        for s in text[1:]:
            ahead.append(ahead[-1] @ model.move * model.emit[s])
        for s in text[:0:-1]:
            behind.insert(0, model.move @ (model.emit[s] * behind[0]))
        total = ahead[-1].sum()
        likelihood += math.log(total)
        starts += ahead[0] * behind[0] / total
        for t, s in enumerate(text):
            emits[s] += ahead[t] * behind[t] / total
            if t:
                moves += np.outer(ahead[t - 1], model.emit[s] * behind[t]) * model.move / total
    found = language_model.expected_counts(model, np.concatenate(texts), end)
    for got, expected in zip(found, (starts, moves, emits, likelihood), strict=True):
        np.testing.assert_allclose(got, expected, rtol=1e-3, atol=1e-4)
    frequency = np.full(6, 1 / 6)
    table = spark.createDataFrame([(bytearray(t.tobytes()),) for t in texts], "symbols binary").repartition(3)
    trained, before = language_model._next_model(table, model, frequency, end)
    assert before == pytest.approx(likelihood, rel=1e-5)
    for got, expected in zip(trained, language_model.fitted(starts, moves, emits, frequency), strict=True):
        np.testing.assert_allclose(got, expected, rtol=1e-3, atol=1e-5)


def test_toxic_words_are_learned(spark):
    draw = random.Random(8)
    rows = []
    for i in range(900):
        text = [draw.choice("alpha beta gamma delta epsilon zeta eta theta".split()) for _ in range(30)]
        if i % 3 == 0:  # a made-up insult marks the toxic ones
            text[draw.randrange(30)] = "Blorp!"
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = toxicity.train_toxicity(table.where("doc_id < 600"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, weights).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[600:])
    apart = toxicity.train_toxicity(table.where("doc_id < 600").drop("label"), table.select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, apart).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[600:])


def test_poor_texts_are_rejected(spark):
    good = [(i, " ".join(prose_line(i)), True) for i in range(300)]
    poor = [(1000 + i, " ".join(w.upper() + "!!" for w in prose_line(i)), False) for i in range(40)]
    poor += [(2000 + i, " ".join(w for w in prose_line(i)[:5] for _ in range(12)), False) for i in range(40)]
    table = spark.createDataFrame([*good, *poor], "doc_id long, text string, sound boolean")
    scored = quality.score_quality(table, quality.train_quality(table)).collect()
    assert sum((r.quality_score >= 0.5) == r.sound for r in scored) >= 0.98 * len(scored)


def prose_line(seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randrange(2, 8))) for _ in range(60)]


def test_sources_meet_their_weights(spark):
    rows = [(i, "a b c " * (1 + i % 9), "en", f"s{min(i % 10, 3)}") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    wanted = {"s0": 1.0, "s1": 1.0, "s2": 2.0, "s3": 4.0}
    total = Counter()
    for r in source_mixing.source_rates(table, wanted).collect():
        total[r.source] += r.rate * r.n_tokens
        assert r.rate >= 0 and abs(r.copies - r.rate) < 1
    for source, weight in wanted.items():
        assert total[source] / sum(total.values()) == pytest.approx(weight / 8, abs=0.02)


@pytest.mark.parametrize("without", [6, 9])
def test_rates_settle_when_most_documents_have_no_source(spark, without):
    rows = [(i, "a b c d", "en", None if i % 10 < without else f"s{min(i // 10 % 15, 4)}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shares = [n / 15 for n in (1, 1, 1, 1, 11)]
    raised = [x**0.8 for x in shares]
    expected = 12000 * sum(raised) * max(x / y for x, y in zip(shares, raised, strict=True)) / 0.95
    rated = source_mixing.source_rates(table).collect()
    assert sum(r.rate * r.n_tokens for r in rated) == pytest.approx(expected, rel=1e-3)
    mixed = corpus_pipeline.mix_sources(spark, table, "")
    assert mixed.count() == sum(r.copies for r in rated)


def test_weights_that_cannot_be_met_are_an_error():
    with pytest.raises(ValueError, match="no sampling rates"):
        source_mixing.fit_prices(lambda prices: {"a": 5.0, "b": 5.0}, {"a": 1.0, "b": 9.0}, {"a": 5.0, "b": 5.0})


def test_odd_and_empty_tables(documents, no_documents):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def results(table):
        yield near_duplicates.near_duplicate_groups(table)
        yield repeated_passages.remove_repeated_passages(table)
        yield subwords.encode_documents(table, tokenizer)
        yield language_model.score_texts(table, language_model.train_language_model(table))
        yield toxicity.score_toxicity(table, toxicity.train_toxicity(table.withColumn("label", table.n_chars)))
        yield quality.score_quality(table, quality.train_quality(table))
        yield source_mixing.source_rates(table)

    for df in results(documents):
        assert df.count() == documents.count()
    for df in results(no_documents):
        assert df.count() == 0
