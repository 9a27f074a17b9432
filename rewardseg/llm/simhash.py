"""SimHash near-duplicates: 64-bit fingerprints that differ in a few bits.

Fingerprints within ``MAX_BITS`` = 4 bits differ by at most one bit in one of
three segments. So each is indexed under its segments with one bit masked, for
every bit: two such fingerprints share at least one of these 64 keys. Rows of a
key are compared, and verified links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardseg.llm.components import connected_components
from rewardseg.llm.words import texts_of
from rewardseg.settings import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# First bit of each segment, and the end.
SEGMENTS = (0, 22, 43, 64)
# Fingerprints of a key that are compared in one task; larger groups are cut into blocks.
BLOCK_ROWS = 2048
# Groups up to this size are compared together, larger ones one by one.
SMALL_GROUP = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word runs; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = hashes[begin : begin + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text, shingle_words) for text in texts_of(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, bits long")


def _keys(bits: Column) -> Column:
    """The 64 one-wildcard keys of a fingerprint: which bit is masked, and the rest of its segment."""
    keys = []
    for begin, end in zip(SEGMENTS, SEGMENTS[1:], strict=False):
        segment = F.shiftrightunsigned(bits, begin).bitwiseAND(F.lit((1 << (end - begin)) - 1))
        keys += [segment.bitwiseAND(F.lit(~(1 << (bit - begin)))) * 64 + bit for bit in range(begin, end)]
    return F.array(*keys)


def _near(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)) <= max_bits  # of signed numbers it counts the absolute value's bits


def _tree(bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all that near pairs connect, one less than members at most."""
    rest = np.arange(len(bits))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            near = _near(bits[rest], bits[node], max_bits)
            for found in rest[near]:
                yield node, found
                reached.append(found)
            rest = rest[~near]


def _group_links(groups: np.ndarray, bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links inside each run of equal ``groups``."""
    begins = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[begins, len(groups)])
    for index in np.flatnonzero(sizes > SMALL_GROUP):
        own = bits[begins[index] : begins[index] + sizes[index]]
        if pairs := list(_tree(own, max_bits)):
            one, other = np.array(pairs).T
            yield own[one], own[other]
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    groups, bits = groups[small], bits[small]
    for shift in range(1, SMALL_GROUP):
        same = np.flatnonzero(groups[shift:] == groups[:-shift])
        if not len(same):
            break
        same = same[_near(bits[same], bits[same + shift], max_bits)]
        yield bits[same], bits[same + shift]


def _links(max_bits: int):
    """Links from rows (group, bits) that are sorted by group; a group may span batches."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 2
        for batch in batches:
            rows = [np.concatenate([old, batch.column(k).to_numpy(zero_copy_only=False)]) for k, old in enumerate(held)]
            if not len(rows[0]):
                continue
            cut = int(np.argmax(rows[0] == rows[0][-1]))  # the last group may go on in the next batch
            held = [column[cut:] for column in rows]
            yield from _as_batches(rows[0][:cut], rows[1][:cut], max_bits)
        yield from _as_batches(*held, max_bits)

    return scan


def _as_batches(groups: np.ndarray, bits: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    if len(groups):
        for one, other in _group_links(groups, bits, max_bits):
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], ["one", "other"])


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``one``, ``other``) between fingerprints, enough to connect all near ones.

    ``distinct`` holds each fingerprint once. A key with more than
    ``BLOCK_ROWS`` of them is cut into blocks, and every two blocks meet in
    a group of their own, so no task gets an unbounded group and no pair is
    left out.
    """
    if max_bits > 4:
        raise ValueError("three segments find fingerprints that differ in up to 4 bits")
    keyed = distinct.select("bits", F.explode(_keys(F.col("bits"))).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
    large = materialize(large.select("key", F.ceil(F.col("count") / (BLOCK_ROWS // 2)).cast("int").alias("blocks")), "large-keys")
    keyed = keyed.join(large, "key", "left")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other))
    )
    grouped = keyed.select("bits", F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(pairs)).alias("group"))
    ordered = grouped.select("group", "bits").repartition("group").sortWithinPartitions("group")
    return ordered.mapInArrow(_links(max_bits), "one long, other long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document.

    ``component_id`` is the smallest id that links of up to ``max_bits`` lead to.
    NULL and empty texts have fingerprint zero and are linked like any other.
    Repeated rows each get their row; a document without an id takes part and
    is never the smallest. Other columns are ignored; no documents give no rows.
    """
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(distinct.select("bits"), max_bits))
    labelled = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    labelled = materialize(labelled, "labelled")
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    component = labelled.join(smallest, "root").select("bits", "component_id")
    return marked.join(component, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_component(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the smallest id of their component, with all their columns.

    Rows that repeat an id are one document and stay together; documents
    without an id can't be told apart and stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    copies = materialize(found.where(F.col("doc_id") > F.col("component_id")).select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
