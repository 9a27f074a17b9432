"""Find benchmark text in training documents with suffix arrays.

Each task reads its documents in shards of a bounded number of words and sorts
the suffixes of a shard by their first words. A binary search then finds every
place where a window of benchmark words stands, for all windows at once. The
benchmark travels to the tasks in blocks of a bounded size, one pass per block,
so neither side has to fit in memory as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardseg.llm.words import ALPHANUMERIC, Words, portions, texts_of, word_hashes
from rewardseg.settings import materialize

WINDOW = 13
# A document is contaminated if this share of its words, in percent, is benchmark text.
MIN_HIT_PERCENT = 5
# UTF-8 bytes of benchmark text that are sent to the tasks at a time.
BLOCK_BYTES = 32 << 20
# UTF-8 bytes of documents in a suffix array.
SHARD_BYTES = 2 << 20

VERDICT_SCHEMA = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
    "items array<string>, longest_match long, longest_match_start long"
)


def suffix_array(words: Words, depth: int) -> np.ndarray:
    """Word positions ordered by the next ``depth`` words or more; a text's end comes first.

    Prefix doubling: suffixes ordered by k words get ordered by 2k words from
    the ranks of what follows them; only those still tied are sorted again.
    """
    left = words.left()
    order = np.argsort(words.hashes, kind="stable")
    ordered = words.hashes[order]
    slots = np.arange(len(order))
    begins = np.r_[True, ordered[1:] != ordered[:-1]][: len(order)]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.maximum.accumulate(np.where(begins, slots, 0))
    known = 1
    while known < depth:
        own = rank[order]
        same = np.r_[False, own[1:] == own[:-1], False]
        tied = np.flatnonzero(same[1:] | same[:-1])
        if not len(tied):
            break
        suffixes = order[tied]
        follows = np.minimum(suffixes + known, len(order) - 1)
        key = rank[suffixes] * (len(order) + 1) + np.where(left[suffixes] > known, rank[follows] + 1, 0)
        again = np.argsort(key, kind="stable")
        order[tied], key = suffixes[again], key[again]
        begins = np.r_[True, key[1:] != key[:-1]]
        rank[order[tied]] = np.maximum.accumulate(np.where(begins, tied, 0))
        known *= 2
    return order


@dataclass(frozen=True)
class TestWindows:
    """Windows of benchmark items: ``begins`` in ``hashes``, their lengths, and the item of each."""

    hashes: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, names: list[str | None], texts: list[bytes], window: int) -> TestWindows:
        words = word_hashes(texts, ALPHANUMERIC, fold=True)
        sizes = np.diff(words.first)
        owners, left = words.owners(), words.left()
        lengths = np.minimum(sizes, window)[owners]
        begins = np.flatnonzero(left >= lengths)
        return cls(words.hashes, begins, lengths[begins], owners[begins], names)


def _bounds(words: Words, left: np.ndarray, order: np.ndarray, test: TestWindows, upper: bool) -> np.ndarray:
    """For each window, how many suffixes come before those that start with it (``upper``: or are those)."""
    low, high = np.zeros(len(test.begins), np.int64), np.full(len(test.begins), len(order))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        suffix = order[middle]
        before = np.full(len(open_), upper)  # holds if all words are equal
        equal = np.arange(len(open_))
        for step in range(int(test.lengths.max())):
            equal = equal[test.lengths[open_[equal]] > step]
            if not len(equal):
                break
            ended = left[suffix[equal]] <= step
            mine = words.hashes[np.minimum(suffix[equal] + step, len(order) - 1)]
            theirs = test.hashes[test.begins[open_[equal]] + step]
            before[equal] = np.where(ended | (mine < theirs), True, np.where(mine > theirs, False, upper))
            equal = equal[~ended & (mine == theirs)]
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    return low


def occurrences(words: Words, test: TestWindows) -> tuple[np.ndarray, np.ndarray]:
    """Every place of every window, as (word position, index of the window)."""
    if not len(words.hashes) or not len(test.begins):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left, order = words.left(), suffix_array(words, int(test.lengths.max()))
    begin, end = (_bounds(words, left, order, test, upper) for upper in (False, True))
    counts = end - begin
    window = np.repeat(np.arange(len(counts)), counts)
    return order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begin[window]], window


def _found(texts: list[bytes], test: TestWindows) -> list[tuple[bytes, list[str], int, int]]:
    """For each text: a bit per word (hit or not), items found, and the longest verbatim match with its start."""
    words = word_hashes(texts, ALPHANUMERIC, fold=True)
    places, windows = occurrences(words, test)
    out = [(np.packbits(np.zeros(size, bool)).tobytes(), [], 0, -1) for size in np.diff(words.first)]
    if not len(places):
        return out
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, places, 1)
    np.subtract.at(cover, places + test.lengths[windows], 1)
    hit = np.cumsum(cover)[:-1] > 0
    # Windows that follow each other in both texts make up one longer match.
    begins = test.begins[windows]
    order = np.lexsort((places, begins - places))
    places, begins, windows = places[order], begins[order], windows[order]
    joins = (np.diff(places) == 1) & (np.diff(begins) == 1) & (np.diff(test.items[windows]) == 0)
    first = np.flatnonzero(np.r_[True, ~joins])
    last = np.r_[first[1:], len(places)] - 1
    lengths = places[last] - places[first] + test.lengths[windows[last]]
    owners = np.searchsorted(words.first, places[first], side="right") - 1
    for owner in np.unique(owners):
        own = np.flatnonzero(owners == owner)
        begin, end = words.first[owner : owner + 2]
        best = own[np.lexsort((places[first[own]], -lengths[own]))[0]]
        names = {test.names[item] for item in test.items[windows[first[own]]]} - {None}
        out[owner] = (np.packbits(hit[begin:end]).tobytes(), sorted(names), int(lengths[best]), int(places[first[best]] - begin))
    return out


def _joined(one: tuple, other: tuple) -> tuple:
    """What two blocks of the benchmark found in one text."""
    bits = np.frombuffer(one[0], np.uint8) | np.frombuffer(other[0], np.uint8) if one[0] else np.frombuffer(other[0], np.uint8)
    longest = max(one[2:], other[2:], key=lambda match: (match[0], -match[1]))
    return bits.tobytes(), sorted({*one[1], *other[1]}), *longest


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list, list[bytes]]]:
    """The benchmark's items in blocks of about ``limit`` bytes, one at a time."""
    names, texts, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    for row in rows.toLocalIterator():
        if size and size + len(row.text) > limit:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(row.item_id)
        texts.append(row.text.encode())
        size += len(texts[-1])
    yield names, texts


# What was found in a text so far; these columns follow those of the documents.
_STATE = ["_hits", "_items", "_longest", "_start"]


def _pass(test: TestWindows, text: int):
    """A pass over documents (column ``text`` has the texts) that adds what one block finds."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(text))
            found = [row for part in portions(texts, SHARD_BYTES) for row in _found(texts[part], test)]
            del texts
            earlier = zip(*(column.to_pylist() for column in batch.columns[-4:]), strict=True)
            columns = list(zip(*map(_joined, earlier, found), strict=True)) or [[]] * 4
            types = (pa.binary(), pa.list_(pa.string()), pa.int64(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *arrays], batch.schema.names)

    return scan


Scan = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _text_column(docs: DataFrame) -> int:
    return [name.lower() for name in docs.columns].index("text")


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, finish: Scan, schema: T.StructType | str) -> DataFrame:
    """Search all documents, and pass what was found on to ``finish``.

    It gets a document's columns, then those of the findings. It runs together
    with the last search, in one Python process, and every text is sent there once.
    """
    nothing = dict(zip(_STATE, (F.lit(b"").cast("binary"), F.array().cast("array<string>"), F.lit(0).cast("long"), F.lit(-1).cast("long")), strict=True))
    own = [F.col(f"`{name}`") for name in docs.columns]
    rows = docs.select(*own, *(value.alias(name) for name, value in nothing.items()))
    test: TestWindows | None = None
    for names, texts in _blocks(benchmark, BLOCK_BYTES):
        if test is not None:
            rows = rows.mapInArrow(_pass(test, _text_column(docs)), rows.schema)
            # What was found so far is saved by text, so that the plan holds one block only.
            hit = rows.where("_longest > 0").select(F.sha2("text", 256).alias("_key"), *nothing)
            found = materialize(hit.dropDuplicates(["_key"]), "found")
            joined = docs.join(found, F.sha2("text", 256) == F.col("_key"), "left")
            rows = joined.select(*own, *(F.coalesce(name, value).alias(name) for name, value in nothing.items()))
        test = TestWindows.of(names, texts, window)
    if test is None:
        return rows.mapInArrow(finish, schema)
    last = _pass(test, _text_column(docs))
    return rows.mapInArrow(lambda batches: finish(last(batches)), schema)


def _digest(ids: pa.Array, text: pa.Array, hits: pa.Array, found: pa.Array, longest: pa.Array, start: pa.Array) -> pa.RecordBatch:
    """A verdict per text, as in ``VERDICT_SCHEMA``."""
    texts = texts_of(text)
    sizes = [int(n) for part in portions(texts) for n in np.diff(word_hashes(texts[part], ALPHANUMERIC, fold=True).first)]
    hit = [int(np.unpackbits(np.frombuffer(bits, np.uint8)).sum()) for bits in hits.to_pylist()]
    items = found.to_pylist()
    digests = [hashlib.sha256(",".join(ids).encode()).hexdigest() for ids in items]
    bad = [n > 0 and 100 * n >= MIN_HIT_PERCENT * size for n, size in zip(hit, sizes, strict=True)]
    columns = [sizes, hit, [len(ids) for ids in items], digests, bad, items]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.string())]
    arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
    return pa.RecordBatch.from_arrays([ids, *arrays, longest, start], [field.split()[0] for field in VERDICT_SCHEMA.split(", ")])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: words, words inside benchmark windows, items found, longest match.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. NULL and empty texts have no words and are clean;
    NULL and empty items find nothing; an item without an id marks words but
    isn't listed. Repeated rows are judged alike, other columns are ignored,
    and empty tables give no rows or no hits.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_digest(*batch.columns) for batch in batches)

    return _searched(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), benchmark, window, judge, VERDICT_SCHEMA)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that :func:`contamination` finds clean, with all their columns."""
    text = _text_column(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = _digest(pa.nulls(batch.num_rows, pa.int64()), batch.column(text), *batch.columns[-4:])
            clean = pc.invert(judged.column("contaminated"))
            yield pa.RecordBatch.from_arrays(batch.columns[:-4], batch.schema.names[:-4]).filter(clean)

    return _searched(docs, benchmark, window, keep, docs.schema)
