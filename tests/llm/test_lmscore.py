"""Documents like the target score higher, by exact counts of words and pairs."""

from collections import Counter
from math import log2
from random import Random

import pytest

from rewardseg.llm import lmscore
from rewardseg.llm.lmscore import score_documents


def test_target_like_documents_score_higher(spark):
    random = Random(1)
    cooks, pilots = [f"cook{k}" for k in range(50)], [f"pilot{k}" for k in range(50)]
    docs = [(k, " ".join(random.choices(cooks if k % 2 else pilots, k=80)), 0) for k in range(200)]
    docs += [(None, None, 1), (500, "", 1), (501, "...", None), (7, docs[7][1], 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, target int")
    target = spark.createDataFrame([(k,) for k in range(1, 100, 2)] + [(None,), (1,)], "doc_id long")
    scores = {row.doc_id: row.score for row in score_documents(table, target).collect()}
    assert min(scores[k] for k in range(101, 200, 2)) > max(scores[k] for k in range(0, 200, 2))
    assert scores[None] == scores[500] == scores[501] == 0
    assert score_documents(table.limit(0), target).count() == 0


def expected_losses(docs: dict[int, list[str]], target: set[int]) -> dict[int, tuple[float, float]]:
    """Mean losses of each document in both models, word by word, from all other documents."""
    everything = Counter(word for words in docs.values() for word in words)
    known = {word for word, n in everything.items() if n >= lmscore.MIN_COUNT}
    scale = sum(len(docs[doc]) for doc in target) / everything.total()
    out = {doc: [] for doc in docs}
    for members, scaled in ((target, 1), (set(docs), scale)):
        for doc, text in docs.items():
            words = Counter(word for other in members - {doc} for word in docs[other])
            pairs = Counter(pair for other in members - {doc} for pair in zip(docs[other], docs[other][1:]))
            unknown = sum(n for word, n in words.items() if word not in known)
            bits = 0.0
            for before, word in zip([None, *text], text):
                single = ((words[word] if word in known else unknown) * scaled + 1) / (words.total() * scaled + len(known) + 1)
                seen = words[before] if before in known and word in known else 0
                bits -= log2((pairs[before, word] / seen + single) / 2 if seen else single)
            out[doc].append(bits / len(text))
    return out


def test_targets_score_like_others_of_their_source(spark):
    """Made-up documents of one source: being listed as a target makes no difference."""
    random = Random(4)
    words = [f"w{int(random.paretovariate(0.5))}" for _ in range(3000)]
    docs = [(k, " ".join(random.choices(words, k=100))) for k in range(600)]
    target = spark.createDataFrame([(k,) for k in range(0, 600, 6)], "doc_id long")
    scores = {row.doc_id: row.score for row in score_documents(spark.createDataFrame(docs, "doc_id long, text string"), target).collect()}
    listed, others = [scores[k] for k in range(0, 600, 6)], [scores[k] for k in range(600) if k % 6]
    assert abs(sum(listed) / len(listed) - sum(others) / len(others)) < 0.5 * (max(others) - min(others)) / 6


def test_losses_equal_those_from_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lmscore, "SHARD_WORDS", 500)  # several shards
    monkeypatch.setattr(lmscore, "SCORED_WORDS", 100)
    random = Random(2)
    vocabulary = [f"w{int(random.paretovariate(0.7))}" for _ in range(400)]
    docs = {k: random.choices(vocabulary, k=random.randint(1, 60)) for k in range(150)}
    target = set(range(0, 150, 4))
    table = spark.createDataFrame([(k, " ".join(words)) for k, words in docs.items()], "doc_id long, text string").repartition(5)
    rows = score_documents(table, spark.createDataFrame([(k,) for k in target], "doc_id long")).collect()
    expected = expected_losses(docs, target)
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.target_loss, row.background_loss) == pytest.approx(expected[row.doc_id])
        assert row.n_words == len(docs[row.doc_id])
