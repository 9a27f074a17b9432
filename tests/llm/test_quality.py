"""Verdicts on tables, and the language references against plain counts."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from rewardseg.llm.quality import QualityLimits, keep_good_documents, language_references, quality_verdicts
from rewardseg.llm.words import NOT_SPACE, word_hashes


def made_up(random, count):
    """Documents of invented words of two languages; many are short and lie in small partitions."""
    words = {lang: [f"{lang}{k}" for k in range(400)] for lang in ("en", "fr")}
    out = []
    for k in range(count):
        lang = random.choice(["en", "en", "fr"])
        size = random.choice([3, 12, 80])
        out.append((k, " ".join(words[lang][min(int(random.expovariate(0.05)), 399)] for _ in range(size)), lang))
    return out


def test_references_count_all_common_words(spark):
    docs = made_up(Random(3), 600)
    limits = QualityLimits(common_share=0.01)
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(40)
    found = language_references(table, limits)
    common, shares = set(), {}
    for lang in ("en", "fr"):
        counts = Counter(word for _, text, own in docs if own == lang for word in text.split())
        shares[lang] = {word: n / counts.total() for word, n in counts.items()}
        common |= {word for word, share in shares[lang].items() if share >= limits.common_share}
    hashes = {int(word_hashes([word.encode()], NOT_SPACE, fold=True).hashes[0]): word for word in common}
    assert set(hashes) == set(map(int, found.words))
    want = [[shares[lang].get(hashes[int(h)], 0) for h in found.words] for lang in ("en", "fr")]
    assert np.allclose(sorted(found.word_shares[:, :-1].tolist()), sorted(want))
    assert np.allclose(found.word_shares.sum(1), 1)


def test_odd_rows(spark):
    """Text unlike its language goes; NULL and empty texts fail; repeated rows are judged alike."""
    docs = [(k, text, lang, k) for k, text, lang in made_up(Random(4), 300) if len(text.split()) == 80]
    strange = "".join(Random(5).choices("#|%&<>0123456789", k=900))
    docs += [(1000, " ".join(re.findall(".{1,9}", strange)), "en", None), (1001, None, "en", 1), (1002, "", None, 2), (1003, docs[0][1], None, 3)]
    docs += [(None, docs[0][1], "en", 4)] * 2
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, kept int")
    kept = {(row.doc_id, row.kept) for row in quality_verdicts(table).collect()}
    assert {(1000, False), (1001, False), (1002, False), (1003, True), (None, True)} <= kept
    good = keep_good_documents(table)
    assert good.schema == table.schema
    assert good.count() == quality_verdicts(table).where("kept").count()
    assert good.where("doc_id IS NULL").count() == 2
    assert quality_verdicts(table.limit(0)).count() == keep_good_documents(table.limit(0)).count() == 0


@pytest.mark.parametrize("languages", [300])
def test_words_of_many_small_languages_stay_in_tasks(spark, languages):
    """Only words common in a main language reach the references."""
    docs = [(k, f"word{k} other{k} more{k}", f"l{k}") for k in range(languages)] + [(k, "same words here", "en") for k in range(2000)]
    found = language_references(spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(60))
    assert len(found.words) == 3
