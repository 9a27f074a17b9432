"""Token blocks give back the ids that went in."""

import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from rewardseg.llm import binary
from rewardseg.llm.binary import Grammar, compress, decompress, write_and_read


def test_round_trip_and_random_access():
    random = np.random.default_rng(1)
    copies = np.tile(random.integers(0, 49408, 300), 20)
    large = random.integers(0, 9, 3000) + 4_000_000_000
    few = random.integers(0, 5, 5000)
    for ids in (np.zeros(0), np.zeros(1), np.full(1001, 7), few, random.integers(0, 49408, 3000), copies, large):
        ids = ids.astype(np.uint32)
        grammar = compress(ids)
        assert np.array_equal(decompress(grammar), ids)
        for start in range(0, len(ids), 97):
            assert np.array_equal(decompress(grammar, start, 50), ids[start : start + 50])
        left = Counter(zip(grammar.symbols[:-1].tolist(), grammar.symbols[1:].tolist(), strict=True))
        assert max(left.values(), default=0) < binary.MIN_PAIRS  # no frequent pair remains
        for rule, length in enumerate(grammar.lengths):
            one = Grammar(grammar.first_rule, grammar.rules, grammar.lengths, np.array([grammar.first_rule + rule], np.uint32))
            assert len(decompress(one)) == length
    assert len(compress(copies).symbols) < 50


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(binary, "BLOCK_IDS", 500)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = [((k * 7919) % 301, f"text number {k} " * (k % 40), k) for k in range(301)] + [(400, None, 0), (401, "", 0)]
    expected, start = [], 0
    for doc_id, text, _ in sorted(docs, key=lambda row: row[0]):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    table = spark.createDataFrame(docs, "doc_id long, text string, start int").repartition(5)
    assert sorted(map(tuple, write_and_read(table).collect())) == expected
    assert write_and_read(table.limit(0)).count() == 0


def test_pairs_are_not_counted_again_in_every_round(monkeypatch):
    counted, count = [], binary.pair_counters

    def counting(*symbols):
        counted.append(len(symbols[0]))
        return count(*symbols)

    monkeypatch.setattr(binary, "pair_counters", counting)
    random = np.random.default_rng(2)
    passages = [random.integers(0, 49408, size) for size in random.integers(2, 90, 300)]
    ids = np.concatenate([passages[k] for k in random.integers(0, 300, 4000)]).astype(np.uint32)
    grammar = compress(ids)
    assert np.array_equal(decompress(grammar), ids)
    assert max(Counter(zip(grammar.symbols[:-1].tolist(), grammar.symbols[1:].tolist(), strict=True)).values()) < 2 * binary.MIN_PAIRS
    assert sum(counted) < 3 * len(ids)


def test_pairs_that_share_a_counter(monkeypatch):
    ids = np.tile(np.random.default_rng(3).integers(0, 49408, 500), 30).astype(np.uint32)
    alone = compress(ids)
    monkeypatch.setattr(binary, "COUNTER_BITS", 3)
    shared = compress(ids)
    assert np.array_equal(decompress(shared), ids)
    assert len(shared.symbols) < 2 * len(alone.symbols)
