"""Quality rules: repetition limits, and distance from how a language usually looks.

A language reference is a pair of histograms over all documents of a language:
character classes, and common words. Text made of symbols, shouting, tables or
noise uses characters in other proportions than prose does, so its
Jensen-Shannon distance from every reference is large. Short documents have too
few characters for a stable histogram and are judged by the base rules alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.llm.words import NOT_SPACE, Words, mixed, portions, run_hashes, texts_of, word_hashes
from rewardseg.settings import materialize

# Character classes: a-z, A-Z, digits, white space, sentence marks, other ASCII, non-ASCII.
CLASSES = 7
_CLASS = np.full(256, 5, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[~NOT_SPACE] = 3
_CLASS[[*b".,;:'\"?()-"]] = 4
_CLASS[0xC0:] = 6
_CLASS[0x80:0xC0] = CLASSES  # later bytes of a character, not counted

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True
_BLANK = " \t\r\x0b\x0c"

VERDICT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules.

    A word is common if it makes ``common_share`` of a language's words; a
    language has a reference if it makes ``language_share`` of all words, which
    bounds the references to 1 / ``language_share``.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    min_judged_chars: int = 200
    min_judged_words: int = 40
    max_class_distance: float = 0.28
    max_word_distance: float = 0.45
    common_share: float = 0.002
    language_share: float = 0.002


@dataclass(frozen=True)
class LanguageReferences:
    """Hashes of common words (sorted), and a row of shares per language for classes and words."""

    words: np.ndarray
    class_shares: np.ndarray
    word_shares: np.ndarray


def _per_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, Words]]:
    """Words of a partition's texts by language, in portions."""
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        texts = texts_of(batch.column(0))
        for language in set(languages):
            own = [text for text, other in zip(texts, languages, strict=True) if other == language]
            for part in portions(own):
                yield language, word_hashes(own[part], NOT_SPACE, fold=True)


def _merged(counts: tuple[np.ndarray, np.ndarray] | None, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, numbers = np.unique(hashes, return_counts=True)
    if counts is None:
        return values, numbers
    both, place = np.unique(np.concatenate([counts[0], values]), return_inverse=True)
    return both, np.bincount(place, np.concatenate([counts[1], numbers])).astype(np.int64)


def _frequent_words(share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words that make a share of their language in a partition, and a row without word for its size."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        for language, words in _per_language(batches):
            counts[language] = _merged(counts.get(language), words.hashes)
        for language, (values, numbers) in counts.items():
            size = int(numbers.sum())
            common = numbers >= share * size
            words = pa.array([None, *values[common].view(np.int64).tolist()], pa.int64())
            columns = [pa.array([language] * len(words), pa.string()), words, pa.array([size, *numbers[common].tolist()], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([size] * len(words), pa.int64())], ["lang", "word", "n", "size"])

    return scan


def _histograms(words: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per language: bins 0.. for classes, then the given words, then all other words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for language, found in _per_language(batches):
            bins = np.concatenate([
                np.bincount(_CLASS[found.data], minlength=CLASSES + 1)[:CLASSES],
                np.bincount(_place(words, found.hashes), minlength=len(words) + 1),
            ])
            totals[language] = totals.get(language, 0) + bins
        for language, bins in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(bins), pa.string()), pa.array(np.arange(len(bins), dtype=np.int32)), pa.array(bins.astype(np.int64))],
                ["lang", "bin", "n"],
            )

    return scan


def _place(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index of each hash in the sorted ``words``; their number for others."""
    if not len(words):
        return np.zeros(len(hashes), np.int64)
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[place] == hashes, place, len(words))


def language_references(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> LanguageReferences:
    """Histograms of every main language, counted over all documents.

    Partitions report words that make a quarter of the share of a common word.
    So one they don't report has less than that there, and what they report
    tells which words can reach the whole share: fewer than 2 / share for each
    language. A second pass counts these exactly.
    """
    texts = docs.select("text", "lang").where(F.col("text").isNotNull())
    quarter = limits.common_share / 4
    found = materialize(texts.mapInArrow(_frequent_words(quarter), "lang string, word long, n long, size long"), "frequent-words")
    sizes = found.where("word IS NULL").groupBy("lang").agg(F.sum("n").alias("total"))
    # Languages that make a share of all words; their number is bounded by that share.
    total = sizes.agg(F.sum("total")).first()[0] or 0
    main = sizes.where((F.col("total") > 0) & (F.col("total") >= limits.language_share * total))
    number = {row.lang: index for index, row in enumerate(main.select("lang").collect())}
    counts = found.where("word IS NOT NULL").groupBy("lang", "word").agg(F.sum(F.col("n") - quarter * F.col("size")).alias("n"))
    own = main.withColumnRenamed("lang", "own")
    likely = counts.join(own, F.col("lang").eqNullSafe(F.col("own"))).where(F.col("n") >= 0.999 * (limits.common_share - quarter) * F.col("total"))
    words = np.sort(np.array([row.word for row in likely.select("word").distinct().collect()], np.int64).view(np.uint64))

    rows = texts.mapInArrow(_histograms(words), "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    bins = np.zeros((len(number), CLASSES + len(words) + 1))
    for row in rows.join(own, F.col("lang").eqNullSafe(F.col("own"))).select("lang", "bin", "n").collect():
        bins[number[row.lang], row.bin] = row.n
    classes, counts = bins[:, :CLASSES], bins[:, CLASSES:]
    common = (counts[:, :-1] >= limits.common_share * counts.sum(1, keepdims=True)).any(0)
    counts = np.column_stack([counts[:, :-1][:, common], counts[:, :-1][:, ~common].sum(1) + counts[:, -1]])
    return LanguageReferences(words[common], _shares(classes), _shares(counts))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def jensen_shannon(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) between each row of shares in ``left`` and the one row ``right``."""
    middle = (left + right) / 2

    def against(shares: np.ndarray) -> np.ndarray:
        ratio = np.divide(shares, middle, out=np.ones_like(middle), where=(shares > 0) & (middle > 0))
        return (shares * np.log2(ratio)).sum(1)

    return np.sqrt(np.maximum(0, (against(left) + against(np.broadcast_to(right, left.shape))) / 2))


def _repeated_lines(text: bytes) -> int:
    seen: set[str] = set()
    repeated = 0
    for line in text.decode().split("\n"):
        if line.strip(_BLANK):
            repeated += line in seen
            seen.add(line)
    return repeated


def _judged(texts: list[bytes], references: LanguageReferences, limits: QualityLimits) -> list[np.ndarray]:
    """The columns of a verdict after ``doc_id``, for a portion of texts."""
    words = word_hashes(texts, NOT_SPACE, fold=False)
    n, owner = len(texts), np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    n_words = np.diff(words.first)
    starts_char = (words.data & 0xC0) != 0x80
    word_chars = np.bincount(owner[starts_char & NOT_SPACE[words.data]], minlength=n)
    symbols = np.bincount(owner[_SYMBOL[words.data]], minlength=n)
    lines = np.array([_repeated_lines(text) for text in texts], np.int64)

    # A word is repeated if a window that covers it stands in its text twice or more.
    whole = np.flatnonzero(words.left() >= limits.window)
    of = words.owners()
    runs = mixed(run_hashes(words.hashes, limits.window)[whole] + of[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(runs)
    same = np.zeros(len(runs) + 1, bool)
    same[1:-1] = runs[order][1:] == runs[order][:-1]
    again = whole[order[same[1:] | same[:-1]]] if len(runs) else whole
    cover = np.zeros(len(words.hashes) + 1, np.int32)
    cover[again] += 1
    cover[again + limits.window] -= 1
    repeat_words = np.bincount(of[np.cumsum(cover)[:-1] > 0], minlength=n)

    failed = (n_words < limits.min_words) | (100 * repeat_words > limits.max_repeat_percent * n_words)
    classes = np.bincount(owner * (CLASSES + 1) + _CLASS[words.data], minlength=n * (CLASSES + 1)).reshape(n, -1)[:, :CLASSES]
    folded = word_hashes(texts, NOT_SPACE, fold=True).hashes
    size = len(references.words) + 1
    counts = np.bincount(of * size + _place(references.words, folded), minlength=n * size).reshape(n, size)
    distance = []
    for found, shares in ((classes, references.class_shares), (counts, references.word_shares)):
        own = _shares(found.astype(float))
        distance.append(np.min([jensen_shannon(own, shares[k]) for k in range(len(shares))], axis=0) if len(shares) else np.zeros(n))
    judged_chars, judged_words = word_chars >= limits.min_judged_chars, n_words >= limits.min_judged_words
    odd = judged_chars & (distance[0] > limits.max_class_distance) | judged_words & (distance[1] > limits.max_word_distance)
    return [n_words, word_chars, symbols, lines, repeat_words, failed, ~(failed | odd), *distance]


def _verdicts(batch: pa.RecordBatch, references: LanguageReferences, limits: QualityLimits) -> list[np.ndarray]:
    texts = texts_of(batch.column(batch.schema.get_field_index("text")))
    parts = [_judged(texts[part], references, limits) for part in portions(texts)]
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def quality_verdicts(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per document with its measures and whether it is kept.

    Reads ``doc_id``, ``text`` and ``lang`` (which language a document counts
    towards; NULL is a language of its own). A NULL or empty text has no words
    and fails. Copies and repeated ids each get their row; other columns are
    ignored; no documents give no rows.
    """
    references = language_references(docs, limits)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(0), *map(pa.array, _verdicts(batch, references, limits))]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in VERDICT_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, VERDICT_SCHEMA)


def keep_good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass :func:`quality_verdicts`, with all their columns."""
    references = language_references(docs, limits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_verdicts(batch, references, limits)[6]))

    return docs.mapInArrow(keep, docs.schema)
