"""Score documents by how much better a target model predicts them than a background model.

Two models count words and word pairs, one in target documents and one in all
documents. They share one vocabulary, and the background's counts are scaled to
the size of the target, so their losses compare word by word; a document's score
is the mean difference (cross-entropy difference, in bits). No document is judged
by its own words: both models leave them out of their counts.

Every word and pair of the corpus is counted, so the counts grow with it and no
task holds them all. Documents are read in blocks. A block asks for the counts
of its own distinct words and pairs, spread over shards by hash; a shard adds
up what all blocks hold and answers each of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.llm.linededup import join_documents
from rewardseg.llm.words import ALPHANUMERIC, mixed, portions, texts_of, word_hashes
from rewardseg.settings import materialize

# Words in a block, about; a longer document is a block of its own.
BLOCK_WORDS = 1 << 21
# Words of the corpus for each shard.
SHARD_WORDS = 1 << 22
# Words that all documents hold fewer times are one unknown word in both models.
MIN_COUNT = 3
PAIR_WEIGHT = 0.5

_PAIR = np.uint64(0xA0761D6478BD642F)
_BLOCKS = "block long, n long, doc_ids array<long>, sizes array<long>, target array<boolean>, words binary, tokens binary"
_REQUESTS = "shard long, block long, words long, grams binary, n binary, target binary"
_ANSWERS = "shard long, block long, n binary, target binary, known long, unknown long, unknown_target long"
_SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def _arrow(schema: str) -> pa.Schema:
    kinds = {
        "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(),
        "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_()),
    }
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _packed(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(zlib.decompress(value.as_buffer()), kind) for value in column])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, target) to blocks: hashes of distinct words, and the words of all documents as places in them."""
    task, number, held = TaskContext.get().partitionId(), 0, []

    def block() -> pa.RecordBatch:
        ids, sizes, target, hashes = (sum(parts, []) if isinstance(parts[0], list) else np.concatenate(parts) for parts in zip(*held, strict=True))
        words, tokens = np.unique(hashes, return_inverse=True)
        row = [(task << 32) + number, len(tokens), ids, sizes.tolist(), target, words.tobytes(), _packed(tokens.astype(np.uint32))]
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, _arrow(_BLOCKS).types, strict=True)], schema=_arrow(_BLOCKS))

    for batch in batches:
        ids, texts, target = batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(2).to_pylist()
        for part in portions(texts):
            words = word_hashes(texts[part], ALPHANUMERIC, fold=True)
            held.append((ids[part], np.diff(words.first), target[part], words.hashes))
            if sum(len(hashes) for *_, hashes in held) >= BLOCK_WORDS:
                yield block()
                number, held = number + 1, []
    if held:
        yield block()


class Grams(NamedTuple):
    """Distinct words and pairs of a block."""

    hashes: np.ndarray  # of words, then of pairs
    tokens: np.ndarray  # the word at each place of the block
    follows: np.ndarray  # whether a word stands before it in its text
    pairs: np.ndarray  # for places that follow another: the pair that they end
    before: np.ndarray  # the first word of each pair
    after: np.ndarray  # the second word of each pair


def grams_of(words: bytes, tokens: bytes, sizes: np.ndarray) -> Grams:
    """Unpack a block; equal blocks give words and pairs in equal order."""
    words, tokens = np.frombuffer(words, np.uint64), np.frombuffer(zlib.decompress(tokens), np.uint32).astype(np.int64)
    follows = np.ones(len(tokens), bool)
    follows[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    keys = (np.r_[0, tokens[:-1]][: len(tokens)] * len(words) + tokens)[follows]
    distinct, pairs = np.unique(keys, return_inverse=True)
    before, after = np.divmod(distinct, max(1, len(words)))
    return Grams(np.r_[words, mixed(words[before] * _PAIR + words[after])], tokens, follows, pairs, before, after)


def _by_shard(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts words and pairs by shard, and where each shard begins in it."""
    own = hashes % np.uint64(shards)
    order = np.argsort(own, kind="stable")
    return order, np.searchsorted(own[order], np.arange(shards + 1, dtype=np.uint64))


def _requests(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks to a row for each shard: what they hold of it, and how often."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                sizes = np.array(block["sizes"], np.int64)
                grams = grams_of(block["words"], block["tokens"], sizes)
                target, n_words = np.repeat(np.array(block["target"], bool), sizes), len(grams.hashes) - len(grams.before)
                counts = [
                    np.r_[np.bincount(grams.tokens[of], minlength=n_words), np.bincount(grams.pairs[of[grams.follows]], minlength=len(grams.before))]
                    for of in (np.ones(len(target), bool), target)
                ]
                order, begins = _by_shard(grams.hashes, shards)
                for shard in np.flatnonzero(np.diff(begins)).tolist():
                    own = order[begins[shard] : begins[shard + 1]]
                    packed = [_packed(values[own].astype(np.uint32)) for values in counts]
                    values = [shard, block["block"], int((own < n_words).sum()), grams.hashes[own].tobytes(), *packed]
                    yield pa.RecordBatch.from_arrays([pa.array([value]) for value in values], schema=_arrow(_REQUESTS))

    return scan


def _answers(requests: pa.Table) -> pa.Table:
    """Add up the counts of a shard, and answer each block in the order of its request.

    The first row also says how many known words the shard has, and how often
    unknown ones occur.
    """
    grams = np.concatenate([np.frombuffer(value.as_buffer(), np.uint64) for value in requests.column("grams")])
    distinct, place = np.unique(grams, return_inverse=True)
    n, target = (np.bincount(place, _unpacked(requests.column(name), np.uint32)) for name in ("n", "target"))
    ends = np.cumsum([len(value.as_buffer()) // 8 for value in requests.column("grams")])
    begins = np.r_[0, ends[:-1]]
    word = np.zeros(len(distinct), bool)
    for begin, words in zip(begins, requests.column("words").to_pylist(), strict=True):
        word[place[begin : begin + words]] = True
    rare = word & (n < MIN_COUNT)
    totals = [int((word & ~rare).sum()), int(n[rare].sum()), int(target[rare].sum())]
    packed = [[_packed(counts[place[begin:end]].astype(np.float32)) for begin, end in zip(begins, ends, strict=True)] for counts in (n, target)]
    rest = [[total] + [0] * (len(ends) - 1) for total in totals]
    columns = [requests.column("shard"), requests.column("block"), *map(pa.array, packed), *map(pa.array, rest)]
    return pa.Table.from_arrays(columns, schema=_arrow(_ANSWERS))


class Totals(NamedTuple):
    """Of one model: all words, unknown words among them, the size of the vocabulary, and the scale of counts."""

    words: int
    unknown: int
    vocabulary: int
    scale: float = 1.0


def _repeats(owners: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each place, how often its document holds the same value."""
    keys = owners * (int(values.max(initial=0)) + 1) + values
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[place]


class Places(NamedTuple):
    """Words of some documents in order, with what their own document holds of them."""

    owners: np.ndarray
    words: np.ndarray
    own_words: np.ndarray
    after: np.ndarray  # places with a word before them in their text
    pairs: np.ndarray  # at these places: the pair that they end
    own_pairs: np.ndarray


def losses(places: Places, counts: np.ndarray, known: np.ndarray, totals: Totals, counted: np.ndarray) -> np.ndarray:
    """Bits for each word; ``counted`` tells which documents are in the model, and are left out of it here.

    Half of a word's probability is its share of all words (with one added to
    each count), half its share of the words after the one before it. The share
    of all words stands for both where a text begins, where either word is
    unknown, and where the model never saw the word before.
    """
    is_known, own = known[places.words], counted[places.owners]
    words = counts[places.words] - places.own_words * own
    sizes = np.bincount(places.owners, minlength=len(counted)) * counted
    unknown = totals.unknown - np.bincount(places.owners, ~is_known, len(counted)) * counted
    top = np.where(is_known, words, unknown[places.owners]) * totals.scale + 1
    chance = top / ((totals.words - sizes[places.owners]) * totals.scale + totals.vocabulary + 1)
    at, before = places.after, places.after - 1
    usable = is_known[before] & is_known[at] & (words[before] > 0)
    pairs = counts[len(known) + places.pairs] - places.own_pairs * own[at]
    pair = np.where(usable, pairs / np.maximum(words[before], 1), chance[at])
    chance[at] = PAIR_WEIGHT * pair + (1 - PAIR_WEIGHT) * chance[at]
    return -np.log2(chance)


# Documents with about so many words are scored together.
SCORED_WORDS = 1 << 18


def _document_losses(grams: Grams, sizes: np.ndarray, target: np.ndarray, counts: np.ndarray, known: np.ndarray, models: tuple[Totals, Totals]) -> np.ndarray:
    """Mean losses of a block's documents: a row for the target model and one for the background."""
    ends, out = np.cumsum(sizes), np.zeros((2, len(sizes)))
    pair_ends = np.cumsum(np.maximum(sizes - 1, 0))
    for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(ends // SCORED_WORDS)) + 1):
        if not len(part) or not (n := int(sizes[part].sum())):
            continue
        begin, last = int(ends[part[0]] - sizes[part[0]]), part[-1]
        owners, words = np.repeat(np.arange(len(part)), sizes[part]), grams.tokens[begin : begin + n]
        after = np.flatnonzero(grams.follows[begin : begin + n])
        pairs = grams.pairs[pair_ends[last] - len(after) : pair_ends[last]]
        places = Places(owners, words, _repeats(owners, words), after, pairs, _repeats(owners[after], pairs))
        for row, counted in enumerate((target[part], np.ones(len(part), bool))):
            bits = losses(places, counts[row], known, models[row], counted)
            out[row, part] = np.bincount(owners, bits, len(part)) / np.maximum(sizes[part], 1)
    return out


def _scores(shards: int, target: Totals, background: Totals) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A block and the answers to it, to the scores of its documents."""

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        sizes = np.array(block["sizes"], np.int64)
        grams = grams_of(block["words"], block["tokens"], sizes)
        order, _ = _by_shard(grams.hashes, shards)
        answers, counts = answers.sort_by("shard"), np.zeros((2, len(order)))
        for row, name in enumerate(("target", "n")):
            if len(order):
                counts[row, order] = _unpacked(answers.column(name), np.float32)
        known = counts[1, : len(order) - len(grams.before)] >= MIN_COUNT
        means = _document_losses(grams, sizes, np.array(block["target"], bool), counts, known, (target, background))
        columns = [pa.array(block["doc_ids"], pa.int64()), *map(pa.array, (sizes, *means, means[1] - means[0]))]
        return pa.Table.from_arrays(columns, schema=_arrow(_SCORES))

    return score


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, both mean losses, and ``score`` (background less target; higher: closer to the target).

    ``target`` lists the ``doc_id`` of target documents. NULL and empty texts
    have no words and score 0. A row's own words don't count in its models; those
    of its copies do. Repeated rows are counted and scored each, a NULL
    id is never a target, and other columns are ignored.
    """
    ids = target.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    ids = materialize(ids.withColumn("_target", F.lit(True)), "target-ids")
    texts = join_documents(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ids, "left")
    texts = texts.select("doc_id", "text", F.coalesce("_target", F.lit(False)).alias("target"))
    blocks = materialize(texts.mapInArrow(_blocks, _BLOCKS), "word-blocks")

    sized = F.explode(F.arrays_zip("sizes", "target")).alias("doc")
    of_target = blocks.select(sized).where("doc.target").agg(F.sum("doc.sizes")).first()[0] or 0
    of_all = blocks.agg(F.sum("n")).first()[0] or 0
    shards = -(-of_all // SHARD_WORDS) or 1
    requests = blocks.mapInArrow(_requests(shards), _REQUESTS)
    answers = materialize(requests.groupBy("shard").applyInArrow(_answers, _ANSWERS), "word-counts")
    known, unknown, unknown_target = (total or 0 for total in answers.agg(F.sum("known"), F.sum("unknown"), F.sum("unknown_target")).first())
    models = Totals(of_target, unknown_target, known), Totals(of_all, unknown, known, of_target / of_all if of_target else 1.0)
    answers = answers.select("shard", "block", "n", "target").groupBy("block")
    return blocks.drop("n").groupBy("block").cogroup(answers).applyInArrow(_scores(shards, *models), _SCORES)
