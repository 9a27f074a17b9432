"""Score toxicity with boosted trees over a few dense features of a text.

The lexicon is learned: word beginnings that labelled toxic documents hold far
more often than others. Features are its density, how close its words stand to
a second-person pronoun, and the shares of capitals, punctuation and obfuscated
words. Isotonic regression turns the trees' output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardseg.llm.linededup import join_documents
from rewardseg.llm.words import ALPHANUMERIC, NOT_SPACE, portions, span_hashes, texts_of, word_hashes
from rewardseg.settings import materialize

FOLDS = 5
# Labelled documents to learn from, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
LEXICON_SIZE = 2000
# Bytes of a word that can make a lexicon entry; 255 stands for whole words.
BEGINNINGS = (4, 5, 6, 7, 8, 255)
PRONOUNS = b"you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre usted tienes eres"
NEAR_WORDS = 5
FEATURES = ["hit_share", "hits", "near_share", "capitals", "punctuation", "obfuscated", "log_words"]

_MARK = np.zeros(256, bool)
_MARK[[*b"!?*$#@%&|<>.,;:"]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = ALPHANUMERIC.copy()
_LETTER[48:58] = False


def fold(doc_id: Column) -> Column:
    """Fold of a document; fold 0 is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(0))


def _beginnings(words) -> Iterator[np.ndarray]:
    """Hashes of word beginnings, one array per length; the length is part of the hash."""
    for length in BEGINNINGS:
        ends = np.minimum(words.starts + length, words.ends)
        hashes = span_hashes(words.data, words.starts, ends, fold=True) if len(ends) else np.zeros(0, np.uint64)
        yield np.where((words.ends - words.starts >= length) | (length == 255), hashes + np.uint64(length), np.uint64(0))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, toxic) to the number of documents of each label with each word beginning."""
    for batch in batches:
        texts, toxic = texts_of(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
        for part in portions(texts):
            words = word_hashes(texts[part], ALPHANUMERIC, fold=True)
            owners = words.owners()
            for hashes in _beginnings(words):
                found = np.unique(np.column_stack([hashes, owners.astype(np.uint64)]), axis=0)
                values, place = np.unique(found[:, 0], return_inverse=True)
                bad = np.bincount(place, toxic[part][found[:, 1].astype(int)], len(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(bad), pa.array(np.bincount(place, minlength=len(values)))], ["entry", "toxic", "n"])


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of word beginnings that mark toxic documents, from ``text`` and ``toxic``."""
    sizes = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    counted = labelled.select("text", "toxic").mapInArrow(_count, "entry long, toxic long, n long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("n") - F.col("toxic") + 0.5) / (clean + 1))
    marked = counted.where((F.col("entry") != 0) & (F.col("toxic") >= max(3, toxic // 100)) & (ratio >= 10))
    return np.sort(np.array([row.entry for row in marked.orderBy(F.desc("toxic"), "entry").limit(LEXICON_SIZE).collect()], np.int64).view(np.uint64))


def features(texts: list[bytes], lexicon: np.ndarray) -> np.ndarray:
    """A row of ``FEATURES`` for each text of a portion."""
    words = word_hashes(texts, ALPHANUMERIC, fold=True)
    owners, n = words.owners(), len(texts)
    sizes = np.maximum(np.diff(words.first), 1)
    hit = np.zeros(len(owners), bool)
    for hashes in _beginnings(words):
        hit |= np.isin(hashes, lexicon)
    pronouns = np.flatnonzero(np.isin(words.hashes, word_hashes([PRONOUNS], ALPHANUMERIC, fold=True).hashes))
    at = np.flatnonzero(hit)
    place = np.searchsorted(pronouns, at)
    padded = np.r_[-(10**9), pronouns, 10**12]
    near = at[np.minimum(at - padded[place], padded[place + 1] - at) <= NEAR_WORDS] if len(at) else at
    of = np.repeat(np.arange(n), np.diff(words.offsets))
    chars = np.maximum(np.bincount(of[NOT_SPACE[words.data]], minlength=n), 1)
    # Obfuscated: a digit or mark between two letters.
    letter = _LETTER[words.data]
    odd = np.zeros(len(letter), bool)
    odd[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & NOT_SPACE[words.data][1:-1]
    hits = np.bincount(owners[hit], minlength=n)
    columns = [
        hits / sizes, hits, np.bincount(owners[near], minlength=n) / np.maximum(hits, 1), np.bincount(of[_CAPITAL[words.data]], minlength=n) / chars,
        np.bincount(of[_MARK[words.data]], minlength=n) / chars, np.bincount(of[odd], minlength=n) / sizes, np.log1p(np.diff(words.first)),
    ]
    return np.column_stack(columns).astype(float)


def _with_features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Replace ``text``, the last column, by an array of features."""
    names = docs.columns[:-1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(batch.num_columns - 1))
            rows = [row for part in portions(texts) for row in features(texts[part], lexicon).tolist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rows, pa.list_(pa.float64()))], [*names, "features"])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(scan, ", ".join([*(f"{name} {kinds[name]}" for name in names), "features array<double>"]))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; NULL rows are ignored).
    Held-out documents are never learned from; the last fold calibrates. NULL
    and empty texts get the score of texts without words. Without labels of
    both kinds every score is the mean label, or 0. Repeated rows are scored alike.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where(fold(F.col("doc_id")) != 0).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = join_documents(texts, materialize(known, "toxic-labels"), "inner").select("doc_id", "toxic", "text")
    sample = materialize(sample.repartition(16), "toxic-sample")
    calibrating = fold(F.col("doc_id")) == FOLDS - 1
    lexicon = learn_lexicon(sample.where(~calibrating))
    learned = materialize(_with_features(sample, lexicon).select("doc_id", F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features")), "toxic-features")
    scored = _with_features(texts, lexicon)
    held_out = (fold(F.col("doc_id")) == 0).alias("held_out")
    kinds = learned.where(~calibrating).agg(F.countDistinct("label"), F.avg("label")).first()
    if kinds[0] < 2:
        score = F.lit(float(kinds[1] or 0))
        return scored.select("doc_id", held_out, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, seed=1).fit(learned.where(~calibrating))
    raw = F.round(vector_to_array("probability")[1], 3)
    # Equal outputs are merged, so the regression gets 1,001 rows at most.
    merged = trees.transform(learned.where(calibrating)).groupBy(raw.alias("raw")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    levels = materialize(merged, "toxic-levels")
    judged = trees.transform(scored.select("doc_id", array_to_vector("features").alias("features"))).select("doc_id", raw.alias("raw"))
    if levels.isEmpty():
        judged = judged.withColumn("score", F.col("raw"))
    else:
        judged = IsotonicRegression(featuresCol="raw", weightCol="weight", predictionCol="score").fit(levels).transform(judged)
    return judged.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
