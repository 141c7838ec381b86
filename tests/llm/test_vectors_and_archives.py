"""Vector search, similar vectors and web archives against brute force."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest

from proxima.llm import exact_search, similar_vectors, web_archives
from proxima.llm.components import connected_components

VECTORS = "vec_id long, embedding array<float>, label int, n_links long"


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((150, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    rows += [(200 + i, (base[i % 3] + 0.05 * draw.standard_normal(12)).tolist()) for i in range(60)]
    rows += [(300, base[0].tolist()), (301, (2 * base[0]).tolist()), (302, None), (303, []), (304, [0.0] * 12), (305, [float("nan")] * 12)]
    rows += [(306, [None, *[1.0] * 11]), (307, [float("inf"), *[1.0] * 11]), (308, [1.0, 2.0])]
    return spark.createDataFrame([(i, v, None, 5) for i, v in rows], VECTORS)


def usable(vectors):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and len(r.embedding) == 12]
    rows = [(i, v) for i, v in rows if all(x is not None and np.isfinite(x) for x in v)]
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows])


def test_similar_vectors_match_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 16)
    ids, values = usable(vectors)
    lengths = np.linalg.norm(values, axis=1)
    close = (values @ values.T >= 0.9 * np.outer(lengths, lengths)) & np.outer(lengths > 0, lengths > 0)
    np.fill_diagonal(close, False)
    smallest = ids.copy()
    for _ in ids:
        smallest = np.minimum(smallest, np.where(close, smallest, 10**9).min(axis=1))
    expected = {int(i): (int(n), int(s)) for i, n, s in zip(ids, close.sum(axis=1), smallest, strict=True)}
    got = similar_vectors.similar_vector_groups(vectors).collect()
    assert len(got) == vectors.count()
    for r in got:
        assert (r.n_links, r.component_id) == expected.get(r.vec_id, (0, r.vec_id))
        assert r.kept == (r.component_id == r.vec_id)


def test_search_matches_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(exact_search, "CANDIDATE_BLOCK", 64)
    scaled = vectors.selectExpr("vec_id", "transform(embedding, x -> cast(round(x * 2) as double)) as vector", "label")
    ids, values = usable(scaled.withColumnRenamed("vector", "embedding"))
    values = values.astype(int)
    got = exact_search.top_inner_products(scaled.where("vec_id % 10 = 0"), scaled, k=5).collect()
    expected = set()
    for q in np.flatnonzero(ids % 10 == 0):
        scores = values @ values[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected |= {(int(ids[q]), rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == expected


def test_pivots_rule_candidates_out():
    draw = np.random.default_rng(5)
    centres = draw.integers(-500, 500, (20, 6))
    values = centres[np.arange(4000) % 20] + draw.integers(-5, 5, (4000, 6))
    norm = float((values**2).sum(axis=1).max())
    pivots = exact_search.choose_pivots(exact_search._lift(values[:500].astype(float), norm), 32)
    *_, evaluated = exact_search.search_block(np.arange(40), values[:40], np.arange(4000), values, pivots, norm, 5)
    assert evaluated < 40 * 4000 / 2


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(60, 80)] + [(5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {(r.id, r.component_id) for r in found.collect()} == {(i, 10) for i in range(11, 41)} | {(i, 60) for i in [*range(61, 80), 99]}


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_pages_survive_the_round_trip(spark, tmp_path, compression):
    page = "<p>ü" + "x" * 200
    rows = [(3, "http://a/", page), (1, None, page), (2, "http://b/\r\nX: y", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    rows.append((7, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" + "y" * 100))
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archives.write_archives(table, str(tmp_path / "out"), compression=compression)
    got = web_archives.page_records(web_archives.read_archives(spark, str(tmp_path / "out"))).collect()
    expected = set()
    for page_id, _, html in rows:
        body = (html or "").encode()
        first = 1 if html == page and page_id != 1 else None
        expected.add((page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if first else "response", first))
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected


def record(body: bytes) -> bytes:
    digest = hashlib.sha256(body).hexdigest().encode()
    return b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (digest, len(body), body)


def test_damaged_archives_are_salvaged():
    """Records damaged on purpose are reported as gaps and later ones are read."""
    good = [record(b"one"), record(b"two"), record(b"three"), record(b"four")]
    damaged = good[0] + good[1].replace(b"two", b"tw0") + b"junk" + good[2][:-9] + good[3]
    found = list(web_archives.read_records(damaged))
    assert [r.payload for r in found if r.problem is None] == [b"one", b"four"]
    assert sum(r.n_bytes for r in found) == len(damaged)
    members = [gzip.compress(r) for r in good]
    zipped = members[0] + members[1][:-12] + members[2] + members[3]
    found = list(web_archives.read_archive(zipped))
    assert [r.payload for r in found if r.problem is None] == [b"one", b"three", b"four"]
    assert sum(r.n_bytes for r in found) == len(zipped)
    assert list(web_archives.read_records(b"")) == []
    for first in (b"\0\0\0" + members[0][3:], good[0][5:]):
        mixed = first + members[1] + good[2] + members[3]
        found = list(web_archives.read_archive(mixed))
        assert [r.payload for r in found if r.problem is None] == [b"two", b"three", b"four"]
        assert sum(r.n_bytes for r in found) == len(mixed)


def test_records_before_the_damage_in_a_member_are_read():
    """A member of many made-up records is cut short, or has bytes overwritten on purpose."""
    draw = np.random.default_rng(3)
    bodies = [draw.bytes(3000).hex().encode() for _ in range(100)]
    whole = gzip.compress(b"".join(map(record, bodies)))
    spot = len(whole) // 2
    for damaged in (whole[:spot], whole[:spot] + b"\xff" * 3000 + whole[spot + 3000:]):
        found = list(web_archives.read_archive(damaged + gzip.compress(record(b"later"))))
        read = [r.payload for r in found if r.problem is None]
        assert 45 <= len(read) - 1 < 100 and read == [*bodies[:len(read) - 1], b"later"]
        assert any(r.problem and r.n_bytes for r in found)
