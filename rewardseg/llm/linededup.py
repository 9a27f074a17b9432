"""Remove lines that repeat or nearly repeat an earlier line, by an exact similarity join.

A line is the set of its five-word runs, and two lines match at a Jaccard
similarity of 0.8. A line of one to four words is a single run, which only the
same words match, so equal hashes find it. Other runs are ordered by rarity; matching lines must then share
some of the first few (prefix filter). Lines that share enough of them are
candidates for each other; each line and its candidates form a family, whose
lines are compared in one task, after length and positional filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardseg.llm.words import NOT_SPACE, mixed, portions, run_hashes, texts_of, word_hashes
from rewardseg.settings import materialize

RUN_WORDS = 5
# Similarity of matching lines, in percent.
SIMILAR = 80
# Counters for the rarity of runs. Runs that share a counter only lose some order, never a match.
COUNTERS = 1 << 18
# Prefixes are long enough for matching lines to share so many runs, which unrelated lines hardly do.
SHARED_RUNS = 3
# Lines that share a run with more lines are compared with all of these, instead of counting pairs.
PAIRED_LINES = 64
# Lines of a family that are compared in one task; larger families are cut into blocks.
BLOCK_LINES = 1024
# Bits of the largest filter for lines to compare, as a power of two; 16 MB.
FILTER_BITS = 27
# Up to so many removed lines are joined to the documents, which Spark does without a shuffle.
JOINED_LINES = 10_000
# Up to so many lines are listed instead of put into a filter; 2 MB.
LISTED_LINES = 1 << 18
# Up to so many rows a table is sent to every task instead of shuffling documents.
BROADCAST_ROWS = 300_000


class LineRuns(NamedTuple):
    """Lines with words: text, line number, hash, and five-word runs (if any) from rare to frequent."""

    text: np.ndarray
    number: np.ndarray
    line: np.ndarray
    runs: np.ndarray
    begins: np.ndarray  # of each line in ``runs``, and their number


def line_runs(texts: list[bytes], frequency: np.ndarray) -> LineRuns:
    """Lines of a portion of texts; letters A-Z count as a-z, white space between words doesn't."""
    words = word_hashes(texts, NOT_SPACE, fold=True)
    breaks = np.flatnonzero(words.data == 10)
    of = np.searchsorted(breaks, words.starts)
    first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]][: len(of)])
    sizes = np.diff(np.r_[first, len(of)])
    left = np.repeat(first + sizes, sizes) - np.arange(len(of))
    at = np.flatnonzero(left >= RUN_WORDS)
    long = sizes >= RUN_WORDS
    if not len(of):
        return LineRuns(*[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.uint64)] * 2, np.zeros(1, np.int64))
    runs = run_hashes(words.hashes, RUN_WORDS)[at]
    # The hash of a line covers its words in order.
    place = np.arange(len(of)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), np.uint64(0xC2B2AE3D27D4EB4F)))
    lines = mixed(np.add.reduceat(words.hashes * powers[place], first))
    owner = (np.cumsum(long) - 1)[np.repeat(np.arange(len(sizes)), sizes)[at]]
    # One sort key: line (20 bits), magnitude of the frequency (6), and the run's first 38 bits.
    magnitude = frequency[runs % np.uint64(COUNTERS)].astype(np.uint64)
    if len(sizes) < 1 << 20:
        order = np.argsort((owner.astype(np.uint64) << np.uint64(44)) | (magnitude << np.uint64(38)) | (runs >> np.uint64(26)))
    else:
        order = np.lexsort((runs >> np.uint64(26), magnitude, owner))
    runs, owner = runs[order], owner[order]
    new = np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])][: len(runs)]
    runs, owner = runs[new], np.flatnonzero(long)[owner[new]]
    number = of[first]
    text = np.searchsorted(words.offsets, words.starts[first], side="right") - 1
    number = number - np.searchsorted(breaks, words.offsets[text])
    return LineRuns(text, number, lines, runs, np.searchsorted(owner, np.arange(len(lines) + 1)))


def needed_overlap(one: int, other: int) -> int:
    """Shared runs that two lines with so many runs need to match."""
    return -(-SIMILAR * (one + other) // (100 + SIMILAR))


def prefix_size(runs):
    """How many of a line's rarest runs hold ``SHARED_RUNS`` (or all) that any match shares."""
    return np.minimum(runs, runs - -(-SIMILAR * runs // 100) + SHARED_RUNS)


def similar(one: tuple[list[int], set[int]], other: tuple[list[int], set[int]]) -> bool:
    """Whether two lines (runs by rarity, and as a set) match."""
    sizes = len(one[0]), len(other[0])
    if 100 * min(sizes) < SIMILAR * max(sizes):
        return False
    needed = needed_overlap(*sizes)
    for place, run in enumerate(one[0][: prefix_size(sizes[0])]):
        if run in other[1]:
            # Positional filter: the first shared run and all after it must suffice.
            rest = min(sizes[0] - place, sizes[1] - other[0].index(run))
            return rest >= needed and len(one[1] & other[1]) >= needed
    return False


def _arrow(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _run_frequency(texts: DataFrame) -> np.ndarray:
    """How often runs occur in all documents, by magnitude, in a fixed number of counters.

    Each magnitude is 1.2 times the one before.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            own = texts_of(batch.column(0))
            for part in portions(own):
                runs = run_hashes(word_hashes(own[part], NOT_SPACE, fold=True).hashes, RUN_WORDS)
                totals += np.bincount((runs % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(totals)
        yield _arrow([used, totals[used]], ["counter", "n"])

    counted = texts.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    usual = max(1.0, float(np.median(frequency)))
    return np.clip(np.log(np.maximum(frequency, usual) / usual) / np.log(1.2), 0, 63).astype(np.int64)


def _lines(frequency: np.ndarray):
    """(doc_id, text) to a row per line, with its prefix."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = texts_of(batch.column(1)), batch.column(0).to_numpy(zero_copy_only=False)
            for part in portions(texts):
                found = line_runs(texts[part], frequency)
                sizes = prefix_size(np.diff(found.begins))
                ends = np.cumsum(sizes)
                index = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes) + np.repeat(found.begins[:-1], sizes)
                prefix = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(found.runs[index].view(np.int64)))
                runs = np.diff(found.begins).astype(np.int32)
                columns = [ids[part][found.text], found.number.astype(np.int32), found.line.view(np.int64), runs, prefix]
                yield _arrow(columns, ["doc_id", "number", "line", "runs", "prefix"])

    return scan


def _place_keys(ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A hash for each line, by its document and number."""
    return mixed(mixed(ids.astype(np.int64).view(np.uint64)) + numbers.astype(np.uint64))


def _filter_bits(keys: np.ndarray, bits: int, level: int = 0) -> np.ndarray:
    """The bit (from 0 to ``bits`` - 1) of each key in a filter; keys may share one, but others on another level."""
    return (mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(bits)).astype(np.int64)


def _held(bitmap: np.ndarray, keys: np.ndarray, level: int = 0) -> np.ndarray:
    """Whether a filter holds each key."""
    bits = _filter_bits(keys, 8 * len(bitmap), level)
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _line_filter(lines: DataFrame, level: int = 0) -> np.ndarray:
    """A bitmap of hashed places: 1 for all given lines (``doc_id``, ``number``) and, by chance, a few others."""
    bits = 1 << min(FILTER_BITS, max(15, (16 * lines.count()).bit_length()))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _place_keys(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
            yield _arrow([_filter_bits(keys, bits, level) + 1], ["place"])  # Spark's bitmaps count from 1

    places = lines.select("doc_id", "number").mapInArrow(hashed, "place long")
    buckets = places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bitmap = np.zeros((bits >> 15, 4096), np.uint8)
    for row in buckets.toLocalIterator():
        bitmap[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


class LineSet(NamedTuple):
    """Tells which lines of a table are removed, exactly, in a few bits per line.

    The first filter holds all removed lines and, by chance, some others. The
    second one holds those others and some removed lines, the third these, and
    so on; the last few lines are listed by their keys.
    """

    filters: list[np.ndarray]
    listed: np.ndarray

    def passed(self, keys: np.ndarray) -> np.ndarray:
        """How many filters in a row hold each key; the list counts as the last one."""
        depth, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, bitmap in enumerate(self.filters):
            left = left[_held(bitmap, keys[left], level)]
            depth[left] += 1
        if len(self.listed):
            near = np.minimum(np.searchsorted(self.listed, keys[left]), len(self.listed) - 1)
            depth[left[self.listed[near] == keys[left]]] += 1
        return depth

    def removed(self, keys: np.ndarray) -> np.ndarray:
        """Whether each line is removed; only for keys of lines in the table."""
        return self.passed(keys) % 2 == 1


def _removed_set(lines: DataFrame) -> LineSet | None:
    """The set of removed lines, from ``doc_id``, ``number`` and ``removed`` of all; None if they are few, or too many for filters."""
    found = LineSet([], np.zeros(0, np.uint64))
    rest = lines.where("removed")
    if rest.count() <= JOINED_LINES:
        return None
    while (count := rest.count()) > LISTED_LINES:
        if 2 * count > 1 << FILTER_BITS:
            return None
        found.filters.append(_line_filter(rest, len(found.filters)))
        rest = _confused(lines.where("NOT removed" if len(found.filters) % 2 else "removed"), found)
    rows = rest.select("doc_id", "number").toArrow()
    keys = _place_keys(rows.column("doc_id").to_numpy(), rows.column("number").to_numpy())
    return found._replace(listed=np.sort(keys))


def _confused(lines: DataFrame, found: LineSet) -> DataFrame:
    """Those of the lines that all filters so far hold."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _place_keys(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
            yield batch.filter(pa.array(found.passed(keys) == len(found.filters)))

    return lines.select("doc_id", "number").mapInArrow(scan, "doc_id long, number int")


def _line_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each line of the texts, the index of its text and its number there."""
    counts = np.array([text.count(b"\n") + 1 for text in texts])
    return np.repeat(np.arange(len(texts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _selected_runs(frequency: np.ndarray, bitmap: np.ndarray):
    """(doc_id, text) to document, number and runs of each line that the bitmap holds."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = texts_of(batch.column(1)), batch.column(0).to_numpy(zero_copy_only=False)
            for part in portions(texts):
                lines = b"\n".join(texts[part]).split(b"\n")
                rows, numbers = _line_places(texts[part])
                owners = ids[part][rows]
                chosen = np.flatnonzero(_held(bitmap, _place_keys(owners, numbers)))
                if len(chosen):
                    found = line_runs([lines[k] for k in chosen.tolist()], frequency)
                    runs = pa.ListArray.from_arrays(pa.array(found.begins.astype(np.int32)), pa.array(found.runs.view(np.int64)))
                    chosen = chosen[found.text]
                    yield _arrow([owners[chosen], numbers[chosen].astype(np.int32), runs], ["doc_id", "number", "runs"])

    return scan


def _later_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that match an earlier one of their group; rows are sorted by group, document and line."""
    group, earlier = None, []
    for batch in batches:
        matched = []
        for family, line, runs in zip(*(batch.column(name).to_pylist() for name in ("family", "line", "runs")), strict=True):
            if family != group:
                group, earlier = family, []
            own = runs, set(runs)
            if any(similar(own, other) for other in earlier):
                matched.append(line)
            earlier.append(own)
        yield _arrow([pa.array(matched, pa.int64())], ["line"])


def join_documents(docs: DataFrame, small: DataFrame, how: str) -> DataFrame:
    """Join documents to a saved table by ``doc_id``, without shuffling texts if the table is small.

    Only for tables whose rows have a bounded size.
    """
    return docs.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, "doc_id", how)


def judged_lines(docs: DataFrame) -> DataFrame:
    """All lines with words: ``doc_id``, ``number`` (from 0), and ``removed`` if it repeats or matches an earlier line.

    Earlier means a smaller ``doc_id``, or the same document further up.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    frequency = _run_frequency(texts.select("text"))
    lines = materialize(texts.mapInArrow(_lines(frequency), "doc_id long, number int, line long, runs int, prefix array<long>"), "lines")
    position = F.struct("doc_id", "number")
    firsts = materialize(lines.groupBy("line").agg(F.min(position).alias("first"), F.count("*").alias("copies")), "first-lines")
    prefixes = lines.groupBy("line").agg(F.any_value("runs").alias("runs"), F.any_value("prefix").alias("prefix"))
    keyed = prefixes.select("line", "runs", F.size("prefix").alias("size"), F.explode("prefix").alias("run"))
    keyed = keyed.withColumn("lines", F.count("*").over(Window.partitionBy("run"))).where("lines > 1")
    keyed = materialize(keyed, "shared-runs")
    few = keyed.where(F.col("lines") <= PAIRED_LINES)
    other = few.select("run", F.col("line").alias("other"), F.col("runs").alias("other_runs"), F.col("size").alias("other_size"))
    lengths = 100 * F.least("runs", "other_runs") >= SIMILAR * F.greatest("runs", "other_runs")
    pairs = few.join(other, "run").where((F.col("line") < F.col("other")) & lengths).groupBy("line", "other")
    enough = pairs.agg(F.count("*").alias("n"), F.min(F.least("size", "other_size", F.lit(SHARED_RUNS))).alias("needed")).where("n >= needed")
    # Each line with candidates of a larger hash meets them in a family of its own.
    families = enough.select(F.explode(F.array("line", "other")).alias("line"), F.col("line").alias("family")).distinct()
    frequent = keyed.where(F.col("lines") > PAIRED_LINES).select("line", F.col("run").alias("family"))
    members = materialize(families.union(frequent).join(firsts, "line").select("line", "family", "first.*"), "families")

    # A large family is cut into blocks, and every two blocks meet in a group.
    large = members.groupBy("family").count().where(F.col("count") > BLOCK_LINES)
    large = materialize(large.select("family", F.ceil(F.col("count") / (BLOCK_LINES // 2)).cast("int").alias("blocks")), "large-families")
    own = F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.xxhash64("family", F.least(own, k), F.greatest(own, k)))
    groups = F.when(F.col("blocks").isNull(), F.array("family")).otherwise(pairs)
    wanted = members.join(large, "family", "left").select("line", "doc_id", "number", groups.alias("groups"))
    # Texts are read again instead of shuffled; the join drops lines that pass the filter by chance.
    sets = texts.mapInArrow(_selected_runs(frequency, _line_filter(members)), "doc_id long, number int, runs array<long>")
    sets = sets.join(wanted, ["doc_id", "number"])
    sets = sets.select(F.explode("groups").alias("family"), "doc_id", "number", "line", "runs")
    ordered = sets.repartition("family").sortWithinPartitions("family", "doc_id", "number")
    matched = ordered.mapInArrow(_later_matches, "line long").distinct().withColumn("matched", F.lit(True))

    decided = firsts.join(matched, "line", "left").where("copies > 1 OR matched")
    decided = materialize(decided.select("line", "first", "matched"), "repeated-lines")
    judged = lines.select("doc_id", "number", "line").join(decided, "line", "left")
    removed = F.coalesce(F.col("matched") | (position > F.col("first")), F.lit(False))
    return judged.groupBy("doc_id", "number").agg(F.max(removed).alias("removed"))


def _cut_lines(text: int):
    """Rows with a text in column ``text`` and the numbers of its removed lines in the last one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, texts = batch.columns, batch.column(text).to_pylist()
            for row, numbers in enumerate(columns[-1].to_pylist()):
                if numbers:
                    gone = set(numbers)
                    texts[row] = "\n".join(line for number, line in enumerate(texts[row].split("\n")) if number not in gone)
            columns[text] = pa.array(texts, columns[text].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return scan


def _find_removed(text: int, found: LineSet):
    """Rows with a text in column ``text`` and a document's id in the last one, which becomes the numbers of removed lines."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, owners = texts_of(batch.column(text)), batch.column(batch.num_columns - 1)
            known = owners.is_valid().to_numpy(zero_copy_only=False)
            ids = owners.fill_null(0).to_numpy(zero_copy_only=False)
            removed = [[] for _ in texts]
            for part in portions(texts):
                rows, numbers = _line_places(texts[part])
                rows = rows + part.start
                for line in np.flatnonzero(found.removed(_place_keys(ids[rows], numbers)) & known[rows]).tolist():
                    removed[rows[line]].append(int(numbers[line]))
            for row, numbers in enumerate(removed):
                if numbers:  # the set knows nothing about lines without words
                    lines = texts[row].split(b"\n")
                    removed[row] = [number for number in numbers if lines[number].strip()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(removed, pa.list_(pa.int32()))], batch.schema.names)

    return scan


def remove_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """The documents without lines that repeat or nearly repeat an earlier line.

    All documents and columns stay; a text whose lines are all repeated becomes
    empty. Lines of fewer than five words match if all their words do; lines
    without words stay. NULL texts and documents without an id are left as they
    are; rows that repeat an id are one document and lose the same lines.
    ``removed`` names an extra column for the numbers of the removed lines.
    """
    judged = materialize(judged_lines(docs), "judged-lines")
    found, text = _removed_set(judged), docs.columns.index("text")
    own = [F.col(f"`{name}`") for name in docs.columns]
    if found is None:
        numbers = judged.where("removed").groupBy("doc_id").agg(F.sort_array(F.collect_list("number")).alias("_removed_lines"))
        numbers_or_none = F.coalesce(F.when(F.col("text").isNotNull(), F.col("_removed_lines")), F.array().cast("array<int>"))
        rows = docs.join(numbers, "doc_id", "left").select(*own, numbers_or_none.alias("_removed_lines"))
        kept = rows.mapInArrow(_cut_lines(text), rows.schema)
    else:
        # Texts stay where they are; each task finds the removed lines of its own documents.
        rows = docs.select(*own, F.col("doc_id").cast("long").alias("_removed_lines"))
        schema = docs.select(*own, F.array().cast("array<int>").alias("_removed_lines")).schema
        find, cut = _find_removed(text, found), _cut_lines(text)
        kept = rows.mapInArrow(lambda batches: cut(find(batches)), schema)
    return kept.withColumnRenamed("_removed_lines", removed) if removed else kept.drop("_removed_lines")
