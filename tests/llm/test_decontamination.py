"""Benchmark search against a direct search through word lists."""

import hashlib
import re
import tracemalloc

import numpy as np
import pytest

from rewardseg.llm import decontamination
from rewardseg.llm.decontamination import contamination, remove_contaminated, suffix_array
from rewardseg.llm.words import ALPHANUMERIC, portions, word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
BENCHMARK = [(1, ITEM), (10, "Short item, É!"), (2, ITEM.upper()), (3, None), (4, "..."), (None, "no name at all")]
DOCS = [
    (1, "zero " + ITEM.replace(" ", ", ") + " sixteen", "a"),
    (2, " ".join(ITEM.split()[:12]), "a"),
    (3, "x short\nITEM é " * 3 + "short item É " * 2, "b"),
    (4, None, None), (5, "", "a"), (6, "clean text " * 500, "a"),
    (7, "filler " * 600 + ITEM, "a"), (1, "zero " + ITEM.replace(" ", ", ") + " sixteen", "a"), (None, "no name at all", "c"),
]


def brute_force(docs, benchmark, window=13):
    for doc_id, text, *_ in docs:
        words = WORD.findall((text or "").translate(FOLD))
        hit, items = set(), set()
        for item_id, item in benchmark:
            own = WORD.findall((item or "").translate(FOLD))
            size = min(window, len(own))
            for begin in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[begin : begin + size]:
                        hit.update(range(at, at + size))
                        items.add(item_id)
        names = sorted(str(item) for item in items - {None})
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        yield doc_id, len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 20])
def test_same_as_direct_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    found = contamination(docs, benchmark)
    assert sorted(map(str, map(tuple, found.select(found.columns[:6]).collect()))) == sorted(map(str, brute_force(DOCS, BENCHMARK)))
    longest = {row.doc_id: (row.longest_match, row.longest_match_start) for row in found.collect()}
    assert longest[7] == (15, 600) and longest[6] == (0, -1)
    clean = remove_contaminated(docs, benchmark)
    assert clean.schema == docs.schema
    assert sorted(row.doc_id for row in clean.collect()) == [2, 4, 5, 6, 7]


def test_plan_holds_one_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 20)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    plan = contamination(docs, benchmark)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1  # the search for the last block, together with the verdicts


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, hits string")
    benchmark = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    assert contamination(docs.limit(0), benchmark).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(DOCS)


def test_suffix_array_orders_suffixes():
    random = np.random.default_rng(1)
    texts = [" ".join(random.choice(list("abc"), size)).encode() for size in (40, 1, 0, 300)]
    words = word_hashes(texts, ALPHANUMERIC, fold=True)
    order, left = suffix_array(words, 13), words.left()
    suffixes = [tuple(words.hashes[at : at + min(13, left[at])]) for at in order]
    assert sorted(order) == list(range(341)) and suffixes == sorted(suffixes)


def test_memory_of_a_search_is_bounded():
    text = b" ".join(b"word%d" % (k * k % 9973) for k in range(20000))
    test = decontamination.TestWindows.of(["one"], [text[:500]], 13)
    texts = [text] * 30
    tracemalloc.start()
    found = [row for part in portions(texts, decontamination.SHARD_BYTES) for row in decontamination._found(texts[part], test)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(row[1] == ["one"] for row in found)
    assert peak < 80 << 20
