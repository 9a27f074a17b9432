"""Token ids in a compact table format with random access, compressed by Re-Pair.

Documents are sorted by id and written in blocks. In a block, the most frequent
pairs of ids are replaced by new symbols, again and again. A block stores these
rules with the length that each symbol expands to, and the remaining sequence,
so a document is decoded without expanding what stands before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.llm.tokens import encoder_of, tokenizer_path
from rewardseg.settings import materialize

END_OF_TEXT = 2
# Ids in a block, about; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
# Pairs of neighbours are replaced as long as any occurs so often.
MIN_PAIRS = 8
# Each round also takes pairs that are this much rarer than those of the round before.
STEP = 8
COUNTER_BITS = 18

BLOCK_SCHEMA = (
    "shard int, doc_ids array<long>, starts array<long>, sizes array<long>, first_rule long, rules binary, lengths binary, symbols binary"
)


class Grammar(NamedTuple):
    """A compressed sequence: symbols from ``first_rule`` on stand for a pair of earlier symbols.

    ``rules`` has one pair per row, and ``lengths`` how many ids each expands to.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def pair_hash(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The number of each pair's counter."""
    return (one * np.uint32(0x9E3779B1) + other * np.uint32(0x85EBCA77)) >> np.uint32(32 - COUNTER_BITS)


def pair_counters(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair's counter, and the counts; pairs may share one, so none is more frequent than its counter."""
    own = pair_hash(one, other)
    return own, np.bincount(own, minlength=1 << COUNTER_BITS)


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs by new symbols until no pair occurs ``MIN_PAIRS`` times.

    A round takes all pairs above a limit, which falls from round to round. Once
    it no longer falls, only pairs with a symbol of the last round, and those
    that it left over, can be frequent; no others are counted again.
    """
    symbols = ids.astype(np.uint32)
    first_rule = int(symbols.max(initial=0)) + 1
    rules, lengths, limit = [np.zeros((0, 2), np.uint32)], np.zeros(0, np.int64), None
    at = None  # where pairs are counted; everywhere at first
    while len(symbols) > 1:
        own, counters = pair_counters(symbols[:-1], symbols[1:]) if at is None else pair_counters(symbols[at], symbols[at + 1])
        limit = max(MIN_PAIRS, (int(counters.max()) if limit is None else limit) // STEP)
        frequent = np.flatnonzero((counters >= limit)[own])
        at = frequent if at is None else at[frequent]
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        found, counts = np.unique(pairs, return_counts=True)
        found, counts = found[counts >= limit], counts[counts >= limit]
        if not len(found):
            if limit == MIN_PAIRS:
                break
            at = None
            continue
        # A pair is looked up by its counter, and searched for where that leads to another pair.
        by_counter = np.zeros(len(counters), np.int64)
        by_counter[pair_hash((found >> np.uint64(32)).astype(np.uint32), found.astype(np.uint32))] = np.arange(len(found))
        place = by_counter[own[frequent]]
        others = np.flatnonzero(found[place] != pairs)
        place[others] = np.minimum(np.searchsorted(found, pairs[others]), len(found) - 1)
        matched = found[place] == pairs
        hits, place = at[matched], place[matched]
        again = np.zeros(len(symbols), bool)
        again[hits] = True
        # Of two that overlap, the more frequent pair goes first, so copies of a passage are replaced alike.
        order = np.zeros(len(found) + 1, np.int32)
        order[np.argsort(counts, kind="stable")] = np.arange(1, len(found) + 1)
        near, own_order = np.diff(hits) == 1, order[place]
        before, after = np.r_[-1, place][:-1], np.r_[place, -1][1:]
        first = (own_order >= order[before] * np.r_[False, near]) & (own_order >= order[after] * np.r_[near, False])
        hits, place = hits[first], place[first]
        # What still overlaps is one repeated id; every second pair is replaced.
        begins = np.r_[True, np.diff(hits) > 1]
        index = np.arange(len(hits))
        chosen = (index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0
        hits, place = hits[chosen], place[chosen]
        used = np.bincount(place, minlength=len(found)) > 0
        place = (np.cumsum(used) - 1)[place]
        new = np.column_stack([found[used] >> np.uint64(32), found[used] & np.uint64(0xFFFFFFFF)]).astype(np.uint32)
        symbols[hits] = first_rule + len(lengths) + place
        kept = np.ones(len(symbols), bool)
        kept[hits + 1] = False
        symbols = symbols[kept]
        new_symbols = symbols >= first_rule + len(lengths)
        again = again[kept] | new_symbols
        again[:-1] |= new_symbols[1:]
        at = np.flatnonzero(again[:-1]) if limit == MIN_PAIRS else None
        lengths = np.r_[lengths, expanded_lengths(new, first_rule, lengths).sum(axis=1)]
        rules.append(new)
    return Grammar(first_rule, np.concatenate(rules), lengths, symbols)


def expanded_lengths(symbols: np.ndarray, first_rule: int, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    rule = symbols.astype(np.int64) - first_rule
    return np.where(rule < 0, 1, np.r_[lengths, 0][np.maximum(rule, -1)])


def decompress(grammar: Grammar, start: int = 0, size: int | None = None) -> np.ndarray:
    """``size`` ids from ``start`` on; only symbols that cover them are expanded."""
    first_rule, rules, lengths, symbols = grammar
    ends = np.cumsum(expanded_lengths(symbols, first_rule, lengths))
    stop = int(ends[-1]) if size is None and len(ends) else start + (size or 0)
    first, last = np.searchsorted(ends, [start, stop], side="right")
    last = min(len(symbols), last + 1)
    skipped = int(ends[first - 1]) if first else 0
    out = symbols[first:last]
    rule = out.astype(np.int64) - first_rule
    ruled = rule >= 0
    # Every rule in use is expanded once, and copied to where it stands.
    used = np.flatnonzero(np.bincount(rule[ruled], minlength=len(rules)))
    source = np.r_[_expanded((used + first_rule).astype(np.uint32), first_rule, rules), out[~ruled]]
    begins = np.zeros(len(rules) + 1, np.int64)
    begins[used] = np.cumsum(lengths[used]) - lengths[used]
    plain = int(lengths[used].sum()) + np.cumsum(~ruled) - 1
    sizes = expanded_lengths(out, first_rule, lengths)
    shift = np.where(ruled, begins[rule * ruled], plain) - (np.cumsum(sizes) - sizes)
    return source[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)][start - skipped : stop - skipped]


def _expanded(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for, one after the other."""
    while len(at := np.flatnonzero(symbols >= first_rule)):
        counts = np.ones(len(symbols), np.int64)
        counts[at] = 2
        pairs, places = rules[symbols[at] - first_rule], (np.cumsum(counts) - counts)[at]
        symbols = np.repeat(symbols, counts)
        symbols[places], symbols[places + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def token_blocks(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Blocks of encoded documents in ascending order of ``doc_id``; each ends with id 2.

    ``starts`` counts from the beginning of a shard, which is one partition.
    """
    with open(tokenizer_path(tokenizer), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def block(shard: int, rows: list, start: int) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(ids for _, ids in rows), "<u4")
        sizes = np.array([len(ids) // 4 for _, ids in rows])
        grammar = compress(ids)
        packed = [zlib.compress(part.tobytes(), 1) for part in grammar[1:]]
        lists = [[doc_id for doc_id, _ in rows], (start + np.cumsum(sizes) - sizes).tolist(), sizes.tolist()]
        columns = [pa.array([shard], pa.int32()), *(pa.array([x], pa.list_(pa.int64())) for x in lists), pa.array([grammar.first_rule], pa.int64()), *(pa.array([x], pa.binary()) for x in packed)]
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in BLOCK_SCHEMA.split(", ")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = encoder_of(definition.value), TaskContext.get().partitionId()
        rows, held, start = [], 0, 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)), strict=True):
                rows.append((doc_id, ids + END_OF_TEXT.to_bytes(4, "little")))
                held += len(rows[-1][1]) // 4
                if held >= BLOCK_IDS:
                    yield block(shard, rows, start)
                    rows, held, start = [], 0, start + held
        if rows:
            yield block(shard, rows, start)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(scan, BLOCK_SCHEMA)


def read_documents(blocks: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and a checksum, from saved blocks."""
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("shard").collect()
    before, base = 0, {}
    for row in totals:  # one row per shard
        base[row.shard], before = before, before + row.n

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, lengths, symbols = (
                    np.frombuffer(zlib.decompress(row[name]), kind)
                    for name, kind in (("rules", np.uint32), ("lengths", np.int64), ("symbols", np.uint32))
                )
                ids = decompress(Grammar(row["first_rule"], rules.reshape(-1, 2), lengths, symbols)).astype("<u4")
                ends = np.cumsum(row["sizes"])
                checks = [zlib.crc32(ids[end - size : end].tobytes()) for end, size in zip(ends, row["sizes"], strict=True)]
                starts = [start + base[row["shard"]] for start in row["starts"]]
                columns = [pa.array(column, pa.int64()) for column in (row["doc_ids"], starts, row["sizes"], checks)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(scan, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_and_read(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Save all documents as token blocks and list what the files hold.

    NULL and empty texts are the end id alone. Documents without an id come
    first; repeated rows are written each. Other columns are ignored.
    """
    return read_documents(materialize(token_blocks(docs, tokenizer), "token-blocks"))
