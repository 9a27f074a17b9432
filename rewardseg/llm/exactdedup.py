"""Exact copies of whole texts, found by Grace hash partitioning.

Texts are dealt to buckets by hash. A task reads its bucket into a hash table of
complete texts: a Python dict, which uses open addressing and compares the whole
key. Once the table is full, the bucket's other texts are saved in the shared
checkpoint folder and dealt again by another hash, until every bucket has fitted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.llm.words import texts_of
from rewardseg.settings import materialize

# Bytes of distinct texts in a task's table. Buckets are made half as large, so few of them overflow.
TABLE_BYTES = 128 << 20

_SPACES = frozenset(b" \t\n\r\x0b\x0c")
_TEXTS = "part long, first long, copies long, size long, text binary"


def normalised(text: bytes) -> bytes:
    """The text with one space for each run of white space (space, and 0x09 to 0x0D)."""
    words = text.split()  # of bytes, it cuts at exactly these characters
    if not words:
        return b" " if text else b""
    return b"".join([b" " * (text[0] in _SPACES), b" ".join(words), b" " * (text[-1] in _SPACES)])


def _smaller(one: int | None, other: int | None) -> int | None:
    return min((value for value in (one, other) if value is not None), default=None)


def _columns(rows: list[list] | list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a batch with the columns of a Spark schema of longs and binaries."""
    fields = [field.split() for field in schema.split(", ")]
    types = [pa.binary() if kind == "binary" else pa.int64() for _, kind in fields]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [name for name, _ in fields])


def _batch_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document; the first copy in a batch carries text, smallest id and number for all of them."""
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        rows, firsts = [], {}
        for doc_id, text in zip(batch.column(0).to_pylist(), map(normalised, texts_of(batch.column(1))), strict=True):
            if (first := firsts.get(text)) is None:
                number += 1
                firsts[text] = first = [doc_id, number, doc_id, 1, len(text), text]
                rows.append(first)
            else:
                first[2], first[3] = _smaller(first[2], doc_id), first[3] + 1
                rows.append([doc_id, first[1], None, None, None, None])
        yield _columns(rows, "doc_id long, " + _TEXTS)


def _one_bucket(table_bytes: int):
    """Texts to (part, keep_id, group_size, sha256), and unchanged those that the table can't take."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        used, full, found = 0, False, []
        for batch in batches:
            rest = []
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                part, first, copies, size, text = row
                if (group := table.get(text)) is None:
                    full = full or bool(table) and used + size > table_bytes
                    if full:  # from now on, so that all copies of a text go the same way
                        rest.append((*row, None))
                        continue
                    table[text] = group = [None, 0]
                    used += size
                    digest = hashlib.sha256(text).digest()
                    group.append(digest)
                group[0], group[1] = _smaller(group[0], first), group[1] + copies
                found.append((part, group))
            if rest:
                yield _columns(rest, _TEXTS + ", sha256 binary")
        for begin in range(0, len(found), 10_000):
            rows = [(part, keep, size, None, None, digest) for part, (keep, size, digest) in found[begin : begin + 10_000]]
            yield _columns(rows, _TEXTS + ", sha256 binary")

    return scan


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document.

    Texts are copies if they differ in the length and kind of white space only.
    Of a group of copies the smallest id stays; ``text_sha256`` is that of the
    text with single spaces. NULL and empty texts are copies of each other.
    Rows that repeat the smallest id all stay. Rows without an id count, and
    stay only if no copy has an id. Other columns are ignored; no documents give
    no rows.

    Copies in a batch of rows are merged before the shuffle, so a text that
    makes a third of all rows reaches its bucket once per batch.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_batch_groups, "doc_id long, " + _TEXTS)
    rows = materialize(rows, "texts")
    texts = rows.where("copies IS NOT NULL").drop("doc_id")
    groups, level = [], 0
    while left := texts.agg(F.sum(F.col("size") + 1)).first()[0]:
        dealt = texts.repartition(-(-left // (table_bytes // 2)), F.xxhash64("text", F.lit(level)))
        state = materialize(dealt.mapInArrow(_one_bucket(table_bytes), _TEXTS + ", sha256 binary"), "buckets")
        groups.append(state.where("sha256 IS NOT NULL").select("part", "first", "copies", "sha256"))
        texts, level = state.where("sha256 IS NULL").drop("sha256"), level + 1
    if not groups:
        groups = [texts.select("part", "first", "copies", F.col("text").alias("sha256"))]
    found = groups[0]
    for group in groups[1:]:
        found = found.unionByName(group)
    kept = F.col("keep_id").isNull() | F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    joined = rows.select("doc_id", "part").join(found.withColumnsRenamed({"first": "keep_id", "copies": "group_size"}), "part")
    return joined.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def remove_exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The rows that :func:`exact_copies` keeps, with all their columns."""
    found = exact_copies(docs, table_bytes).where(~F.col("kept"))
    dropped = materialize(found.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256")).distinct(), "dropped-copies")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (F.sha2(text, 256) == F.col("_sha256"))
    return docs.join(dropped, same, "left_anti")
