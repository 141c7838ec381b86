"""Byte-pair encoding by a walk over the trie of distinct words, and decoding.

A word's encoding ends in one token, and what comes before is the encoding of a
shorter prefix.  So every prefix needs only its last token: the one token that
ends the prefix and stays apart from the last token of what is left.  Sorted
distinct words are the leaves of their trie in depth-first order, and the walk
keeps the states of the current path; a prefix that words share is worked out
once.

Texts are handled in tasks of their own and nothing is shuffled.  A task
remembers the encodings of up to ``REMEMBERED_WORDS`` words between its batches.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxima.llm.words import slices
from proxima.llm.workers import prepare_workers

REMEMBERED_WORDS = 400_000
FOREVER = 1 << 60
#: Up to this many symbols, a word's shorter prefixes are only worked out when they are asked for.
SHORT_WORD = 100


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the rest follow from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordPairEncoder:
    """A lower-casing byte-level BPE tokenizer with word ends, read from its JSON file."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.blanks = regex.compile(r"\p{White_Space}+")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.letters = dict(enumerate(byte_letters()))
        self.end_length = len(self.end)
        self.longest = max(map(len, self.ids))
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        born = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = self.ids[left], self.ids[right]
            self.ranks[a, b] = rank
            self.parts[self.ids[left + right]] = a, b
            born[self.ids[left + right]] = rank
        #: For every token its outermost pieces on either side, with the rank at
        #: which each was merged into the next larger one.
        self.right_edge: dict[int, list[tuple[int, int]]] = {}
        self.left_edge: dict[int, list[tuple[int, int]]] = {}
        for token in self.ids.values():
            for side, edge in enumerate((self.left_edge, self.right_edge)):
                chain, piece, death = [], token, FOREVER
                while True:
                    chain.append((piece, death))
                    if piece not in self.parts:
                        break
                    death = born[piece]
                    piece = self.parts[piece][side]
                edge[token] = chain
        self.stable: dict[int, bool] = {}
        for token in sorted(self.ids.values(), key=lambda t: born.get(t, -1)):
            a, b = self.parts.get(token, (None, None))
            self.stable[token] = a is None or (self.stable[a] and self.stable[b] and self._apart(a, b, born[token]))
        self.usable = {text: token for text, token in self.ids.items() if self.stable[token]}
        self.packed = {token: token.to_bytes(4, "little") for token in self.texts}
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def _apart(self, a: int, b: int, until: int = FOREVER) -> bool:
        """Whether nothing merges across the border of ``a`` and ``b`` before ``until``.

        Pieces x and y on the border merge if their pair's turn comes while both
        are still there; of equal pairs the left one merges first.
        """
        for x, x_gone in self.right_edge[a]:
            for y, y_gone in self.left_edge[b]:
                rank = self.ranks.get((x, y))
                if rank is not None and rank < min(x_gone, until) and rank <= y_gone:
                    return False
        return True

    def _last_token(self, symbols: str, length: int, stop: int, last: list[int], sizes: list[int]) -> tuple[int, int]:
        """The last token of the first ``length`` symbols, and how many of them it has.

        ``stop`` is ``length``, or for a whole word the end of its closing mark.
        ``last`` and ``sizes`` hold the same for the shorter prefixes; states not
        known yet are -1 and are filled in when they are asked for.
        """
        find, pairs = self.usable.get, self.pairs
        for start in range(max(0, length - self.longest), length):
            token = find(symbols[start:stop])
            if token is None:
                continue
            if not start:
                return token, length
            before = last[start]
            if before < 0:
                before, sizes[start] = self._last_token(symbols, start, start, last, sizes)
                last[start] = before
            pair = before << 32 | token
            apart = pairs.get(pair)
            if apart is None:
                apart = pairs[pair] = self._apart(before, token)
            if apart:
                return token, length - start
        raise ValueError(f"no encoding for {symbols[:stop]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of distinct words, as little-endian unsigned 32-bit integers."""
        letters, packs, end = self.letters, self.packed, self.end
        spelled = sorted((w if w.isascii() and w.isprintable() else "".join([letters[b] for b in w.encode()]), w) for w in words)
        out, path, last, sizes = {}, "", [-1], [0]
        for symbols, word in spelled:
            shared, most = 0, min(len(path), len(symbols))
            while shared < most and path[shared] == symbols[shared]:
                shared += 1
            new = len(symbols) - shared
            last[shared + 1:], sizes[shared + 1:] = [-1] * new, [0] * new
            path = symbols
            if len(symbols) > SHORT_WORD:  # from the shortest on, as every state may rest on the one before
                for n in range(1, len(symbols)):
                    if last[n] < 0:
                        last[n], sizes[n] = self._last_token(symbols, n, n, last, sizes)
            token, size = self._last_token(symbols + end, len(symbols), len(symbols) + self.end_length, last, sizes)
            packed, at = [packs[token]], len(symbols) - size
            while at:
                packed.append(packs[last[at]])
                at -= sizes[at]
            out[word] = b"".join(packed[::-1])
        if len(self.pairs) > REMEMBERED_WORDS:
            self.pairs.clear()
        return out

    def _chunks(self, text: str) -> list[str]:
        """The normalised text cut at white space, which no word spans."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # capital sigma never becomes final
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split takes these for white space
            return [c for c in self.blanks.split(text.lower()) if c]
        return text.lower().split()

    def _learn(self, chunks: set[str]) -> None:
        """Adds the encodings of new chunks to those remembered."""
        words = {chunk: self.words.findall(chunk) for chunk in chunks}
        encoded = self.encode_words(set().union(*words.values()))
        self.known.update((chunk, b"".join(map(encoded.__getitem__, own))) for chunk, own in words.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of whole texts, packed; a null text has none."""
        split = []
        for text in texts:
            pieces = [text or ""]
            if any(s in pieces[0] for s in self.special):
                pieces = self.specials.split(pieces[0])
            split.append([self._chunks(piece) for piece in pieces[::2]])
            for i, special in enumerate(pieces[1::2]):
                split[-1].insert(2 * i + 1, [special])
        distinct = {chunk for pieces in split for words in pieces for chunk in words}
        missing = distinct - self.known.keys() - self.special.keys()
        if len(self.known) + len(missing) > REMEMBERED_WORDS:
            self.known = {w: self.known[w] for w in distinct - missing if w in self.known}
        self._learn(missing)
        self.known.update((s, self.packed[i]) for s, i in self.special.items())
        return [b"".join([self.known[chunk] for words in pieces for chunk in words]) for pieces in split]

    def decode(self, packed: list[bytes]) -> list[str]:
        """The tokens' texts with a blank between them, as the file names no decoder."""
        return [" ".join(map(self.texts.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())) for ids in packed]


def _encode_batches(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    encoder = WordPairEncoder(definition.value)
    for batch in batches:
        for part in slices(batch):
            ids = encoder.encode(part.column("text").to_pylist())
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array(encoder.decode(ids), pa.string()),
                }
            )


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encodes every whole text with a word-end BPE vocabulary and decodes it again.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_file`` is a tokenizer in JSON on the driver's disk.  Special
    tokens that a text spells out are encoded as such; none are added.

    Returns one row per input row, repeated ones too: ``doc_id``, ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``.  Null and
    empty texts have no tokens and decode to an empty text.
    """
    prepare_workers(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    return documents.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, definition=definition), "doc_id long, n_tokens long, ids binary, decoded string"
    )


def token_digests(encoded: DataFrame) -> DataFrame:
    """Encoded documents with their ids and decoded texts as SHA-256 digests."""
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of what they decode to."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return token_digests(encode_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
