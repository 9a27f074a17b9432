"""Pack documents into sequences of a fixed number of tokens, as few as possible.

A grouping genetic algorithm works on whole sequences ("bins"): a child takes
the well-filled bins of one parent, drops the other parent's bins that share
documents with them, and puts displaced documents where they fit best.

Pieces are dealt into lots of a bounded size. Several islands evolve a lot on
their own and exchange their best packings between epochs. Loosely filled bins
are then opened again and packed together with those of other lots, until one
lot remains. No task ever holds more than a lot.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.llm.tokens import encoder_of, tokenizer_path
from rewardseg.settings import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
LOT_PIECES = 1000
# Lots of very short pieces hold more of them, to fill so many sequences.
LOT_SEQUENCES = 4
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6
# A bin with more than this share of free space is opened again.
LOOSE_SHARE = 0.02

Bins = list[list[int]]


def pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenized documents, each closed by a separator, cut into pieces of at most ``capacity`` ids."""
    with open(tokenizer_path(tokenizer), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "item long, doc_id long, piece int, start long, length long, ids_crc32 long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        item = TaskContext.get().partitionId() << 36
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)), strict=True):
                ids += SEPARATOR.to_bytes(4, "little")
                for piece, begin in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[begin : begin + 4 * capacity]
                    rows.append((item, doc_id, piece, begin // 4, len(part) // 4, zlib.crc32(part)))
                    item += 1
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in schema.split(", ")])
        encoder.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def best_fit(bins: Bins, items: list[int], sizes: list[int], capacity: int) -> Bins:
    """Add items, largest first, each to the fullest bin with room for it, or to a new one."""
    free = sorted((capacity - sum(sizes[i] for i in members), number) for number, members in enumerate(bins))
    for item in sorted(items, key=lambda i: (-sizes[i], i)):
        place = bisect_left(free, (sizes[item], -1))
        if place < len(free):
            room, number = free.pop(place)
        else:
            room, number = capacity, len(bins)
            bins.append([])
        bins[number].append(item)
        insort(free, (room - sizes[item], number))
    return bins


def fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then more unequal ones, which leave larger gaps."""
    return len(bins), -sum((sum(sizes[i] for i in members) / capacity) ** 2 for members in bins)


def crossover(one: Bins, other: Bins, sizes: list[int], capacity: int, random: Random) -> Bins:
    """Inject well-filled bins of ``other`` into ``one`` and refit what they displace."""
    full = sorted(other, key=lambda members: -sum(sizes[i] for i in members))[: max(1, len(other) // 2)]
    injected = random.sample(full, max(1, len(full) // 2))
    present = {item for members in injected for item in members}
    kept, displaced = [list(members) for members in injected], []
    for members in one:
        if present.isdisjoint(members):
            kept.append(list(members))
        else:
            displaced += [item for item in members if item not in present]
    return best_fit(kept, displaced, sizes, capacity)


def mutated(bins: Bins, sizes: list[int], capacity: int, random: Random) -> Bins:
    """Open the loosest bin and some others, and refit their items in a new order."""
    order = sorted(range(len(bins)), key=lambda k: sum(sizes[i] for i in bins[k]))
    opened = {order[0], *random.sample(range(len(bins)), min(len(bins), 4))}
    loose = [item for k in opened for item in bins[k]]
    random.shuffle(loose)
    kept = [list(members) for k, members in enumerate(bins) if k not in opened]
    head = loose[: len(loose) // 2]
    return best_fit(best_fit(kept, head, sizes, capacity), loose[len(head) :], sizes, capacity)


def evolve(sizes: list[int], elites: list[Bins], capacity: int, seed: int) -> Bins:
    """The best packing an island finds in an epoch, starting from ``elites``."""
    random = Random(seed)
    bound = -(-sum(sizes) // capacity)
    best = min([*elites, best_fit([], list(range(len(sizes))), sizes, capacity)], key=lambda b: fitness(b, sizes, capacity))
    if len(best) <= bound:
        return best
    population = [*elites, best]
    while len(population) < POPULATION:
        population.append(mutated(best, sizes, capacity, random))
    for _ in range(GENERATIONS):
        one, other = random.sample(population, 2)
        population.append(mutated(crossover(one, other, sizes, capacity, random), sizes, capacity, random))
        population.sort(key=lambda bins: fitness(bins, sizes, capacity))
        population.pop()
        if len(population[0]) <= bound:
            break
    return population[0]


def _numbers(bins: Bins, count: int) -> list[int]:
    numbers = [0] * count
    for number, members in enumerate(bins):
        for item in members:
            numbers[item] = number
    return numbers


def _bins(numbers: list[int]) -> Bins:
    bins: Bins = [[] for _ in range(max(numbers) + 1)]
    for item, number in enumerate(numbers):
        bins[number].append(item)
    return bins


def _epoch(capacity: int, epoch: int):
    """Evolve each row (lot, island, sizes, elites); the elites are what all islands of the lot sent."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for lot, island, sizes, elites in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                packed = evolve(sizes, [_bins(elite) for elite in elites], capacity, hash((lot, island, epoch)))
                best.append(_numbers(packed, len(sizes)))
            arrays = [batch.column(0), batch.column(2), pa.array(best, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["lot", "sizes", "best"])

    return scan


def _packed_lots(items: DataFrame, lots: int, capacity: int, level: int) -> DataFrame:
    """(item, length, lot, bin): a packing of each lot."""
    dealt = items.withColumn("lot", F.pmod(F.xxhash64("item", F.lit(level)), F.lit(lots)))
    grouped = dealt.groupBy("lot").agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("members"))
    members = materialize(grouped.repartition("lot"), "lots")
    state = members.select("lot", F.col("members.length").cast("array<int>").alias("sizes"), F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):
        islands = state.select("lot", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), "sizes", "elites")
        evolved = islands.repartition("lot", "island").mapInArrow(_epoch(capacity, epoch), "lot long, sizes array<int>, best array<int>")
        # Migration: every island of a lot starts the next epoch with the best of all of them.
        state = materialize(evolved.groupBy("lot").agg(F.first("sizes").alias("sizes"), F.sort_array(F.collect_list("best")).alias("elites")), "islands")
    best = state.select("lot", F.array_min(F.transform("elites", lambda bins: F.struct(F.array_max(bins).alias("last"), bins.alias("bins")))).alias("best"))
    placed = members.join(best, "lot").select("lot", F.explode(F.arrays_zip("members", F.col("best.bins").alias("bin"))).alias("placed"))
    return placed.select("placed.members.item", "placed.members.length", "lot", F.col("placed.bin").alias("bin"))


def _count_and_tokens(items: DataFrame) -> tuple[int, int]:
    return tuple(items.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first())


def packed(items: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` for items with a ``length`` of 1 to ``capacity``."""
    full = items.where(F.col("length") == capacity).select("item", (-F.col("item") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    parts, rest, level = [full], items.where(F.col("length") < capacity).select("item", "length"), 0
    count, tokens = _count_and_tokens(rest)
    while count:
        lots = min(-(-count // LOT_PIECES), max(1, tokens // (LOT_SEQUENCES * capacity)))
        found = _packed_lots(rest, lots, capacity, level)
        sizes = found.groupBy("lot", "bin").agg(
            F.sort_array(F.collect_list(F.struct("item", "length"))).alias("members"), F.sum("length").alias("used")
        )
        sizes = materialize(sizes, "bins")
        loose = F.col("used") < (1 - LOOSE_SHARE) * capacity if lots > 1 else F.lit(False)
        rest = sizes.where(loose).select(F.inline("members"))
        left, tokens = _count_and_tokens(rest)
        if left > 0.9 * count:  # nothing to gain from another round
            loose, left = F.lit(False), 0
        number = F.lit(level << 52) + F.col("lot") * (1 << 20) + F.col("bin")
        before = F.transform("members", lambda _, k: F.aggregate(F.slice("members", 1, k), F.lit(0).cast("long"), lambda sum_, m: sum_ + m.length))
        placed = sizes.where(~loose).select(number.alias("sequence_id"), F.inline(F.arrays_zip(F.col("members.item").alias("item"), before.alias("offset"))))
        parts.append(placed.select("item", "sequence_id", "offset"))
        count, level = left, level + 1
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    A document is its token ids and a separator; only one longer than
    ``capacity`` is cut. NULL and empty texts are a separator alone; repeated
    rows and NULL ids are packed like any other; other columns are ignored; no
    documents give no rows.
    """
    items = materialize(pieces(docs, tokenizer, capacity), "pieces")
    places = packed(items.select("item", "length"), capacity)
    return items.join(places, "item").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
