"""Differences of sources against a comparison term by term."""

import re
from collections import Counter
from itertools import groupby
from random import Random

import pytest

from rewardseg.llm import divergence
from rewardseg.llm.divergence import source_divergence, terms_of


def terms(text):
    words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), word) for word in words]


def slow(docs, min_documents, top):
    """Rows for (lang, source, text) documents."""
    out = []
    docs = [(lang or "", source or "", terms(text)) for lang, source, text in docs]
    for lang in {row[0] for row in docs}:
        own = [row[1:] for row in docs if row[0] == lang]
        within = Counter(term for _, words in own for term in set(words))
        kept = [term for term, number in within.items() if number >= min_documents]
        counts = {source: Counter() for source, _ in own}
        for source, words in own:
            counts[source].update(word for word in words if within[word] >= min_documents)

        def share(count, size):
            return 1 + 1_000_000_000 * (count + 5) // (size + 5 * len(kept))

        p = {source: {term: share(count[term], count.total()) for term in kept} for source, count in counts.items()}
        whole = sum(counts.values(), Counter())
        q = {term: share(whole[term], whole.total()) for term in kept}
        for source in counts:
            pairs = [(sum(abs(p[source][t] - p[other][t]) for t in kept), other) for other in counts if other != source]
            above = [(p[source][t] - q[t], t) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", above, top)):
                found = sorted(found, key=lambda row: (-row[0], row[1].encode()))[:limit]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_up(random, count):
    words = [f"{a}{b}" for a in "aBcdeféñ" for b in ["", *"xyzéß漢"]] + [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    return [
        (
            random.choice(["en", "fr", None]),
            random.choice(["s1", "s2", "s3", "é", None]),
            random.choice([" ", "-7", "\n"]).join(words[min(int(random.expovariate(0.02)), len(words) - 1)] for _ in range(random.randrange(60))),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(("held", "documents"), [(400_000, 3), (50, 9)])
def test_same_as_comparing_term_by_term(spark, monkeypatch, held, documents):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    docs = made_up(Random(held), 400) + [("en", "empty", ""), ("de", "one", "Wort"), ("de", "two", None), ("it", "alone", "a")]
    found = source_divergence(spark.createDataFrame(docs, "lang string, source string, text string").repartition(5), documents, 7)
    assert sorted(map(tuple, found.collect())) == slow(docs, documents, 7)


def test_odd_rows(spark):
    docs = [("en", "a", "x y " * 50_000, 1), ("en", "a", "x y", None), ("en", "b", None, 2), ("en", "b", "y", 2), ("en", "b", "y", 2)]
    table = spark.createDataFrame(docs, "lang string, source string, text string, value int")
    assert sorted(map(tuple, source_divergence(table, 2, 5).collect())) == slow([row[:3] for row in docs], 2, 5)
    assert source_divergence(table.limit(0)).count() == 0


def test_terms_of_long_texts(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE_BYTES", 4)
    text = "One,Two threefourfive\x00é  É9x"
    assert [term.decode() for part in terms_of(text.encode()) for term in part] == terms(text)
    assert [len(list(rows)) for _, rows in groupby(terms_of(b""))] == []
