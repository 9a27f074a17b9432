"""Toxicity scores: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import random
import zlib

from rewardseg.llm.toxicity import score_toxicity


def test_held_out_documents_and_odd_rows(spark):
    # All texts are made up for this test; invented words stand for insults.
    draw = random.Random(5)
    plain = "the river runs past old mills where people bake bread and mend their boats in spring".split()
    insults = ["grobnak", "flozzit", "snarvik"]
    rows, toxic = [], {}
    for doc_id in range(400):
        words = draw.choices(plain, k=30)
        toxic[doc_id] = int(doc_id % 3 == 0)
        if toxic[doc_id]:
            words[10:12] = ["you", draw.choice(insults)]
        rows.append((doc_id, " ".join(words), 0))
    odd = [(1000, None, 1), (1001, "", 1), (3, rows[3][1], 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([*toxic.items(), (None, 1), (7, None)], "doc_id long, toxic int")

    scores = score_toxicity(docs, labels).collect()
    assert len(scores) == len(rows) + len(odd)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores)
    known = [row for row in scores if row.doc_id in toxic]
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in known)
    held_out = [row for row in known if row.held_out]
    right = sum(row.predicted == toxic[row.doc_id] for row in held_out)
    assert len(held_out) > 50 and right >= 0.95 * len(held_out)
