"""How much the sources of a language differ in their words.

The distance of two sources is summed over all common terms of their language,
without comparing term by term: 64 terms make a word of bits, and each source has
one such bitmap per count that its terms have there. AND and a bit count then give
how many terms have one count here and another there, to be multiplied by the
distance of these two counts. Terms that a source lacks are what its bitmaps leave.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardseg.llm.words import texts_of
from rewardseg.settings import materialize

# A term is kept if so many documents of its language have it.
MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Added to every count, and the scale of a source's shares.
SMOOTHING = 5
SCALE = 1_000_000_000

# Terms that a task counts before it passes them on; about 100 MB.
HELD_TERMS = 400_000
# Bytes of a long text that are split into words at once.
PIECE_BYTES = 4 << 20

# Letters A-Z in lower case; all other ASCII characters separate terms.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_COUNTED = "lang string, source string, term string, n long, docs long"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in pieces of bounded size."""
    folded = text.translate(_FOLDED)
    begin = 0
    while begin < len(folded):
        end = folded.find(b" ", begin + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[begin:end].split()
        begin = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, and a row without term for each group."""
    groups: dict[tuple, tuple[Counter, Counter]] = {}
    for batch in batches:
        for *group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts_of(batch.column(2)), strict=True):
            counts, docs = groups.setdefault(tuple(group), (Counter(), Counter()))
            distinct: set[bytes] = set()
            for terms in terms_of(text):
                counts.update(terms)
                distinct.update(terms)
            docs.update(distinct)
        if sum(len(counts) for counts, _ in groups.values()) > HELD_TERMS:
            yield from _as_rows(groups)
            groups = {}
    yield from _as_rows(groups)


def _as_rows(groups: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (counts, docs) in groups.items():
        size = len(counts) + 1
        columns = [
            pa.array([lang] * size),
            pa.array([source] * size),
            pa.array([None, *counts], pa.binary()).cast(pa.string()),
            pa.array([0, *counts.values()], pa.int64()),
            pa.array([0, *map(docs.__getitem__, counts)], pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def share(count: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * smoothed share) of a count in a total over so many terms, exactly."""
    return F.expr(
        f"1 + CAST({count} + {SMOOTHING} AS DECIMAL(20,0)) * CAST({SCALE} AS DECIMAL(10,0))"
        f" div CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(20,0))"
    )


def _add_word(sums: np.ndarray, absent: np.ndarray, rows: list[tuple[int, int, int, int]]) -> None:
    """Add the distances of all sources over up to 64 terms.

    ``rows``: (source, count, share, term), for terms that the source has.
    ``absent``: the share of a term that a source lacks, by source.
    """
    source, count, shares, term = np.array(rows, np.int64).T
    order = np.lexsort((count, source))
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(source[order]) != 0) | (np.diff(count[order]) != 0)
    begins = np.flatnonzero(new)
    # One bitmap for each source and count.
    bits = np.bitwise_or.reduceat(np.uint64(1) << term[order].astype(np.uint64), begins)
    source, shares = source[order][begins], shares[order][begins]
    sizes = np.bitwise_count(bits).astype(np.int64)
    owners, first = np.unique(source, return_index=True)
    limits = np.searchsorted(source, np.arange(len(absent) + 1))
    present = np.zeros(len(absent), np.uint64)
    present[owners] = np.bitwise_or.reduceat(bits, first)
    everything = np.bitwise_or.reduce(present)
    for one, (begin, end) in enumerate(zip(limits, limits[1:], strict=False)):
        joint = np.bitwise_count(bits[begin:end, None] & bits).astype(np.int64)
        sums[one, owners] += np.add.reduceat((joint * abs(shares[begin:end, None] - shares)).sum(0), first)
        # Terms of other sources that this one lacks count for both directions.
        lacking = np.add.reduceat((sizes - joint.sum(0)) * abs(absent[one] - shares), first)
        sums[one, owners] += lacking
        sums[owners, one] += lacking
        neither = np.bitwise_count(everything & ~(present[one] | present)).astype(np.int64)
        sums[one] += neither * abs(absent[one] - absent)


def _distances(languages: dict[str, tuple[list[str], np.ndarray]]):
    """Rows sorted by language and term to partial sums for each two sources of a language."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang = term = None
        bit, rows = -1, []

        def ended() -> pa.RecordBatch:
            names = pa.array(languages[lang][0])
            one, other = np.nonzero(sums)
            columns = [pa.array([lang] * len(one)), names.take(pa.array(one)), names.take(pa.array(other)), pa.array(sums[one, other])]
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

        for batch in batches:
            for own_lang, source, own_term, n, p in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own_lang != lang or own_term != term:
                    bit += 1
                    if rows and (bit == 64 or own_lang != lang):
                        _add_word(sums, absent, rows)
                        bit, rows = 0, []
                    if own_lang != lang:
                        if lang is not None:
                            yield ended()
                        names, absent = languages[own_lang]
                        places = {name: place for place, name in enumerate(names)}
                        sums = np.zeros((len(names), len(names)), np.int64)
                        bit = 0
                    lang, term = own_lang, own_term
                rows.append((places[source], n, p, bit))
        if rows:
            _add_word(sums, absent, rows)
            yield ended()

    return scan


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``: what sets a source apart.

    A language keeps the terms that ``min_documents`` of its documents have. A
    source's share of a term is smoothed and a whole number (see :func:`share`).
    Part ``pair`` has a row for each other source of the language, with the sum
    of the differences of their shares. Part ``term`` has the ``top_terms`` terms
    whose share is most above that in the whole language. Ranks begin at 1 with
    the largest value; equal values are in order of their item.

    NULL text, language or source is the empty string. Repeated rows count as
    documents of their own; other columns are ignored; no documents give no
    rows. A source without terms is compared like any other.

    The sources of a language are held on the driver. The result has a row for
    each two of them, so they are few.
    """
    texts = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count_terms, _COUNTED).repartition("lang", "term")
    counted = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counted = counted.withColumns({"total": F.sum("n").over(of_term), "in_docs": F.sum("docs").over(of_term)})
    counted = counted.where(F.col("term").isNull() | (F.col("in_docs") >= min_documents))
    counted = materialize(counted.select("lang", "source", "term", "n", "total"), "terms")

    groups = counted.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    languages = counted.groupBy("lang").agg(F.sum("n").alias("lang_size"), F.count_distinct("term").alias("terms"))
    groups = materialize(groups.join(languages, "lang"), "sources")
    kept = counted.where("term IS NOT NULL").join(groups, ["lang", "source"]).withColumn("p", share("n", "size", "terms"))

    absent: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.where("terms > 0").select("lang", "source", share("0", "size", "terms").alias("p")).toLocalIterator():
        names, shares = absent.setdefault(row.lang, ([], []))
        names.append(row.source)
        shares.append(row.p)
    # Terms of about one frequency share a word, so that a source has few different counts there.
    order = ["lang", F.desc("total"), "term"]
    ordered = kept.repartitionByRange(*order).sortWithinPartitions(*order).select("lang", "source", "term", "n", "p")
    model = {lang: (names, np.array(shares, np.int64)) for lang, (names, shares) in absent.items()}
    sums = ordered.mapInArrow(_distances(model), "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source != item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))

    above = kept.withColumn("value", F.col("p") - share("total", "lang_size", "terms")).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))

    top = ranked(above.select("lang", "source", F.col("term").alias("item"), "value"), "term").where(F.col("rank") <= top_terms)
    return ranked(pairs, "pair").unionByName(top)
