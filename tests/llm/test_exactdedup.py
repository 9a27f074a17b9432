"""Groups of exact copies against a comparison of all texts."""

import hashlib
import re
from random import Random

import pytest

from rewardseg.llm.exactdedup import exact_copies, normalised, remove_exact_copies

SPACES = [" ", "\n", "\t ", "\r\n", "\x0b", "\x0c  ", "\x1c", " "]


def slow(docs):
    """The same by a group per text; ``docs`` are (doc_id, text)."""
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), keep is None or i == keep, digest) for i in ids]
    return sorted(out, key=str)


def made_up(random, count):
    """Short texts of few words, so that many are copies up to their white space."""
    docs = [(k, "".join(random.choice("abé") + random.choice(SPACES) for _ in range(random.randrange(5)))) for k in range(count)]
    random.shuffle(docs)
    return docs


@pytest.mark.parametrize("table_bytes", [128 << 20, 60])
def test_same_as_comparing_all_texts(spark, table_bytes):
    """Small tables make buckets overflow, so texts are dealt again and again."""
    docs = made_up(Random(table_bytes), 200) + [(1000 + k, "one very frequent text") for k in range(200)]
    found = exact_copies(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), table_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == slow(docs)


def test_odd_rows(spark):
    long = "word " * 300_000
    docs = [(3, None, 1), (2, "", 2), (5, " \n", 3), (None, "a b", 4), (7, "a\tb", None), (7, "a b", 5), (9, long, 6), (8, long[:-1] + "\n", 7)]
    docs += [(None, "no id", 8), (None, "no id", 9), (7, "other", 10)]
    table = spark.createDataFrame(docs, "doc_id long, text string, part int")
    assert sorted(map(tuple, exact_copies(table).collect()), key=str) == slow([row[:2] for row in docs])
    kept = remove_exact_copies(table)
    assert kept.schema == table.schema
    assert sorted(row.part or 0 for row in kept.collect()) == [0, 2, 3, 5, 7, 8, 9, 10]
    assert exact_copies(table.limit(0)).count() == remove_exact_copies(table.limit(0)).count() == 0


def test_white_space():
    assert normalised(b"\n a \t\x0b b\x0c") == b" a b "
    assert normalised(b"\r\n") == b" "
    assert normalised("a  b\x1cc".encode()) == "a  b\x1cc".encode()
