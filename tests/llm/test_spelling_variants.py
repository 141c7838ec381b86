"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from proxima.llm import spelling_variants
from proxima.llm.spelling_variants import near_words, pieces, rotations
from proxima.llm.spelling_variants import spelling_variants as find_variants


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts: list[str | None]) -> set[tuple]:
    found = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in found.items() if len(w) >= 5 and c >= 3}
    around = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(around[w]), n[form[w]] if form[w] else None))
    return out


def rows(table) -> list[tuple]:
    return [(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in table.collect()]


def test_variants_match_all_pairs(spark, monkeypatch):
    """Made-up words over few letters, so that many are near each other; some are very long."""
    monkeypatch.setattr(spelling_variants, "COUNTED_WORDS", 50)
    monkeypatch.setattr(spelling_variants, "ROWS", 100)
    draw = random.Random(4)
    words = ["".join(draw.choice("aabÉé") for _ in range(draw.randrange(4, 8))) for _ in range(400)]
    long = "".join(draw.choice("ab") for _ in range(64))
    words += [long, long + "b", long[:30] + long[31:], long[:9] + "c" + long[10:], long + "bb", "a" * 300, "a" * 301]
    texts = [" ".join(draw.choices(words, k=40)) + draw.choice([".", " 12 ", "-Ab"]) for _ in range(60)]
    texts += [" ".join(words[400:] * (3 + i)) for i in range(3)] + ["ABABA ababa Ababa", None, "", " \t", texts[0]]
    table = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = rows(find_variants(table))
    assert len(got) == len(set(got))
    assert set(got) == expected(texts)


def test_a_chain_of_forms_leads_to_its_last_word(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    texts = [" ".join([w] * (3 * 2**i)) for i, w in enumerate(chain)]
    got = {r.word: (r.form, r.root) for r in find_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert got == {w: (v, "bbbbb") for w, v in zip(chain, [*chain[1:], None], strict=True)}


def test_a_range_holds_one_row_per_letter(spark):
    """Every letter at one place: all are near each other, and all to the word without it."""
    words = [f"spel{c}" for c in "abcdefghij"] + ["spel"]
    found = near_words(spark.createDataFrame(list(enumerate(words)), "id long, word string")).collect()
    assert {r.id: (r.n_near, r.nearest) for r in found} == {i: (10, 0 if i else 1) for i in range(11)}


def test_no_words(spark, no_documents):
    assert find_variants(no_documents).collect() == []
    assert find_variants(spark.createDataFrame([(None,), ("",), ("one",)], "text string")).collect() == []


def test_pieces_keep_words_whole():
    text = "one three, " * 50 + "x" * 40
    assert "".join(pieces(text, 7)) == text
    assert all(re.findall("[a-z]+", " ".join(pieces(text, size))) == re.findall("[a-z]+", text) for size in (1, 3, 7, 1000))
    assert rotations("ab") == (["b$", "$a"], ["ab$", "b$a", "$ab"])
