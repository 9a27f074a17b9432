"""Packed sequences hold every token once, in few sequences."""

import os
import zlib
from random import Random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rewardseg.llm import packing
from rewardseg.llm.packing import best_fit, crossover, evolve, pack_documents, packed
from rewardseg.llm.tokens import TextEncoder, tokenizer_path

ODD = [
    "", " ", "Hello, World! it's they'LL 12345 a<|endoftext|>b <|startoftext|>", "İstanbul ΣΑΣ naïve é ́x ﬁ ½ ²x",
    "tab\there\x1cfs\x85nel ls　ideo  nbsp 日本語 текст 🙂🙂", "Größe ÀÉÎ÷×ÿß ªº µ", "a" * 3000, "'s 's's x'd''", "\x00\x7f\xad soft",
]


def test_word_cache_gives_the_ids_of_whole_texts():
    with open(tokenizer_path(), encoding="utf-8") as file:
        encoder, whole = TextEncoder(definition := file.read()), Tokenizer.from_str(definition)
    random = Random(1)
    letters = "aAbé' \n!#1<|>ß́ıİ²日\tſK"
    for text in [*ODD, *("".join(random.choices(letters, k=random.randint(1, 40))) for _ in range(3000))]:
        ids = b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids)
        assert encoder.encode(text) == ids, text


def test_operators_keep_every_item():
    random = Random(2)
    sizes = [random.randint(1, 100) for _ in range(200)]
    one = best_fit([], list(range(200)), sizes, 100)
    other = best_fit([[k] for k in range(0, 200, 40)], [k for k in range(200) if k % 40], sizes, 100)
    for bins in (one, other, crossover(one, other, sizes, 100, random), packing.mutated(one, sizes, 100, random)):
        assert sorted(item for members in bins for item in members) == list(range(200))
        assert all(sum(sizes[i] for i in members) <= 100 for members in bins)


def test_evolution_improves_on_best_fit():
    sizes = [6, 6, 5, 5, 5, 4, 4, 4, 4, 4, 3] * 3  # sums to 150: ten bins of 15
    start = len(best_fit([], list(range(len(sizes))), sizes, 15))
    assert len(evolve(sizes, [], 15, seed=5)) <= start


def check(rows, capacity):
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_lots_come_close_to_the_bound(spark, monkeypatch):
    monkeypatch.setattr(packing, "LOT_PIECES", 50)
    random = Random(3)
    items = [(k, random.choice([1, 5, 2048, random.randint(1, 2047)])) for k in range(600)]
    table = spark.createDataFrame(items, "item long, length long")
    rows = packed(table).join(table, "item").collect()
    assert sorted(row.item for row in rows) == list(range(600))
    assert check(rows, 2048) <= 1.05 * sum(length for _, length in items) / 2048 + 1


def test_very_short_pieces_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "LOT_PIECES", 50)
    table = spark.range(4000).select(F.col("id").alias("item"), F.lit(1).cast("long").alias("length"))
    rows = packed(table, 100).join(table, "item").collect()
    assert sorted(row.item for row in rows) == list(range(4000))
    assert check(rows, 100) == 40


def test_documents(spark):
    texts = [None, *ODD, "word " * 5000, "word " * 5000]
    docs = spark.createDataFrame([(k if k else None, text, 0) for k, text in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs).collect()
    check(rows, 2048)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for k, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected.append((k, piece, start, len(part), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))))
    assert sorted((row.doc_id or 0, *row[1:5]) for row in rows) == expected
    assert pack_documents(docs.limit(0)).count() == 0
