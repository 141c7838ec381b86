"""Groups spelling variants: words that differ by one inserted, deleted or replaced letter.

Every word gets an end mark and is turned round letter by letter, so that each
letter comes last once.  Once all rotations are sorted, those that agree up to
their last letter lie side by side.  They belong to words that differ in that one
letter, and the rotation without it, if it is there, to the word that lacks it.
One scan of these ranges counts the neighbours of every word and finds the
commonest one.  A range holds no more words than there are letters, and no pair
of words is ever written out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proxima.llm.words import range_hashes
from proxima.llm.workers import prepare_workers
from proxima.session import discard, materialise, write_scratch

# A word is a run of letters as Latin-1 has them; its letters are single bytes there.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
_NO_LETTER = re.compile("[^A-Za-zÀ-ÿ]")

PIECE = 1 << 20  # characters of a text that are split into words at once
COUNTED_WORDS = 1 << 18  # distinct words that a task counts before it hands them on
LONG_WORD = 64  # letters; rotations of longer words are told apart by hashes
ROWS = 1 << 16  # rotations in a batch

# Rotations without their last letter, those whose last letter repeats the one before it, and whole ones.
LEFT, REPEATED, WHOLE = 0, 1, 2


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cuts a text into pieces of about ``size`` characters, never inside a word."""
    at = 0
    while at < len(text):
        gap = _NO_LETTER.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def _count(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        rows = [(word.encode().lower().decode(), n) for word, n in counts.items() if len(word) >= shortest]
        counts.clear()
        return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in rows], pa.string()), "n": pa.array([n for _, n in rows], pa.int64())})

    for batch in batches:
        for text in batch.column(0):
            for piece in pieces(text.as_py() or ""):
                counts.update(WORD.findall(piece))
                if len(counts) >= COUNTED_WORDS:
                    yield counted()
    yield counted()


def count_words(documents: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``rarest`` times or more, with their number ``n``.

    A-Z are lower-cased, other letters stay.  Texts that are null have no words.
    """
    prepare_workers(documents.sparkSession)
    found = documents.select("text").mapInArrow(lambda batches: _count(batches, shortest), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _turned(ring: str, starts: range, size: int) -> list[str]:
    """The ``size`` letters of a ring from each start on; a hash of them if they are many."""
    if size <= LONG_WORD:
        return [ring[i:i + size] for i in starts]
    first = np.arange(starts.start, starts.stop)
    hashes = range_hashes(np.frombuffer(ring.encode("latin-1"), dtype=np.uint8), first, first + size)
    return [f"{size}.{h}" for h in hashes]


def rotations(word: str) -> tuple[list[str], list[str]]:
    """The rotations of a marked word without their last letter, and the whole rotations.

    Item i of the first list lacks letter i.  Item i of the second equals that of
    every word which has one more letter before letter i.
    """
    size, ring = len(word), (word + "$") * 2
    return _turned(ring, range(1, size + 1), size), _turned(ring, range(size + 1), size + 1)


def _rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys: list[str] = []
    ids: list[int] = []
    kinds: list[int] = []

    def rotated() -> pa.RecordBatch:
        out = pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "id": pa.array(ids, pa.int64()), "kind": pa.array(kinds, pa.int8())})
        for column in (keys, ids, kinds):
            column.clear()
        return out

    for batch in batches:
        for number, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist(), strict=True):
            left, whole = rotations(word)
            keys += left + whole
            ids += [number] * (len(left) + len(whole))
            kinds += [REPEATED if i and word[i] == word[i - 1] else LEFT for i in range(len(left))] + [WHOLE] * len(whole)
            if len(keys) >= ROWS:
                yield rotated()
    yield rotated()


def near_words(words: DataFrame) -> DataFrame:
    """Number of near words and the smallest id among them, for every word that has any.

    ``words`` has ``id`` and ``word``, both without repeats.  Two words are near if
    they differ by one inserted, deleted or replaced letter.  Returns ``id``,
    ``n_near`` and ``nearest``.

    Words that differ in one letter share one range.  Those where one has a letter
    more share a range for every letter of the run that it lengthens, so only the
    first of these counts.
    """
    turned = words.select("id", "word").mapInArrow(_rotate, "key string, id long, kind byte")
    ordered = Window.partitionBy("key").orderBy("id")
    span = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def members(*kinds: int):
        return F.count(F.when(F.col("kind").isin(*kinds), 1)).over(span)

    first = F.first("id").over(span)
    scanned = turned.select(
        "id", "kind", members(LEFT, REPEATED).alias("left"), members(LEFT).alias("longer"), members(WHOLE).alias("whole"),
        F.when(first == F.col("id"), F.lead("id").over(ordered)).otherwise(first).alias("nearest"),
    ).where(F.col("left") + F.col("whole") > 1)
    near = F.when(F.col("kind") == WHOLE, F.col("longer")).when(F.col("kind") == LEFT, F.col("left") - 1 + F.col("whole")).otherwise(F.col("left") - 1)
    return scanned.groupBy("id").agg(F.sum(near).alias("n_near"), F.min("nearest").alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``form`` from every ``id`` to the last one (``root``).

    Each pass doubles the steps taken, and every form is at least twice as common
    as the word before it, so there are few passes.
    """
    spark = forms.sparkSession
    path = write_scratch(forms.select("id", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not (steps := spark.read.parquet(path)).where("moved").isEmpty():
        further = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left")
        before, path = path, write_scratch(moved.select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        discard(spark, before)
    return steps.select("id", "root")


def spelling_variants(documents: DataFrame, shortest: int = 5, rarest: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the documents with its commoner form and the root of its group.

    Only the column ``text`` is read; null texts have no words, and without words
    the result is empty.  Words count as ``count_words`` says.  A word's ``form``
    is its commonest near word (of equally common ones the first in code-point
    order) if that is at least ``ratio`` times as common, else null.  ``root`` is
    where the forms lead to in the end, the word itself if it has no form.

    Returns ``word``, ``form``, ``root``, its number ``n``, the number ``n_near``
    of its near words and ``form_n``, the number of its form.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as common, or they could lead in a circle")
    # Ids follow the number of occurrences, so the smallest id is the commonest word.
    ranked = count_words(documents, shortest, rarest).orderBy(F.desc("n"), "word")
    words = materialise(ranked.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = materialise(near_words(words), "near-words")
    best = words.select(F.col("id").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    known = words.join(near, "id", "left").join(best, "nearest", "left")
    has_form = F.col("form_n") >= ratio * F.col("n")
    table = materialise(known.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(has_form, F.col(c)).alias(c) for c in ("nearest", "form", "form_n")],
    ), "word-forms")
    roots = _roots(table.where("form is not null").select("id", F.col("nearest").alias("form")))
    names = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    ends = roots.join(names, "root").select("id", "root_word")
    return table.join(ends, "id", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
