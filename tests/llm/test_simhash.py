"""Fingerprints by their definition, and components against all pairs."""

import numpy as np
import xxhash

from rewardseg.llm import simhash
from rewardseg.llm.simhash import fingerprint, keep_one_per_component, near_duplicates, near_links


def slow_fingerprint(text):
    words = text.lower().split() if text else []
    runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def slow_components(values, distance=4):
    root = {value: value for value in values}

    def find(value):
        while root[value] != value:
            value = root[value]
        return value

    for one in values:
        for other in values:
            if (one ^ other).bit_count() <= distance:
                low, high = sorted((find(one), find(other)))
                root[high] = low
    return {value: find(value) for value in values}


def test_fingerprint_definition():
    for text in ("", "One", "one two\tthree", "a b c d e f g a b c d", "A\n\nB c  d E " * 30):
        assert fingerprint(text.encode()) == slow_fingerprint(text)


def clusters(random, number, near):
    """Made-up fingerprints: random ones, and chains around one of them."""
    values = [int(value) for value in random.integers(0, 2**64, number, dtype=np.uint64)]
    for _ in range(near):
        value = values[random.integers(max(0, len(values) - 50), len(values))]
        for bit in random.choice(64, random.integers(1, 7), replace=False):
            value ^= 1 << int(bit)
        values.append(value)
    return sorted(set(values))


def test_links_connect_all_near_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 32)  # so that groups are cut into blocks
    values = clusters(np.random.default_rng(3), 200, 400)
    signed = [(value - 2**64 if value >= 2**63 else value,) for value in values]
    rows = near_links(spark.createDataFrame(signed, "bits long")).collect()
    links = [(row.one % 2**64, row.other % 2**64) for row in rows]
    assert all((one ^ other).bit_count() <= 4 for one, other in links)
    root = {value: value for value in values}

    def find(value):
        while root[value] != value:
            value = root[value]
        return value

    for one, other in links:
        low, high = sorted((find(one), find(other)))
        root[high] = low
    assert {value: find(value) for value in values} == slow_components(values)


def test_documents(spark):
    base = " ".join(f"word{k}" for k in range(400))
    docs = [(5, base, 1), (3, base + " end", 1), (9, base.upper(), 2), (4, None, 3), (7, " \n", 3), (2, "alone here", None), (2, "alone here", None), (None, base, 4)]
    table = spark.createDataFrame(docs, "doc_id long, text string, bits int")
    rows = near_duplicates(table).collect()
    values = {slow_fingerprint(text) for _, text, _ in docs}
    roots = slow_components(sorted(values))
    expected = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            root = roots[slow_fingerprint(text)]
            expected[root] = min(doc_id, expected.get(root, doc_id))
    want = sorted((doc_id or 0, f"{slow_fingerprint(text):016x}", expected[roots[slow_fingerprint(text)]]) for doc_id, text, _ in docs)
    assert sorted((row.doc_id or 0, row.fingerprint, row.component_id) for row in rows) == want
    kept = keep_one_per_component(table)
    assert kept.schema == table.schema
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 2, 2, 3, 4]
    assert near_duplicates(table.limit(0)).count() == 0
