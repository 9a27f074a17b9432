"""Removed lines against a comparison of all lines."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rewardseg.llm import linededup
from rewardseg.llm.linededup import line_runs, remove_repeated_lines


def runs(line):
    words = line.lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def slow(docs):
    """Texts that remain, with every line compared to every earlier one."""
    earlier, out = [], []
    for doc_id, text in sorted(docs):
        kept = []
        for line in text.split("\n"):
            own = runs(line)
            if not own or not any(5 * len(own & other) >= 4 * len(own | other) for other in earlier):
                kept.append(line)
            if own:
                earlier.append(own)
        out.append((doc_id, "\n".join(kept)))
    return out


def made_up(random, count):
    """Documents of invented words, with exact and near copies of lines."""
    lines = []
    for _ in range(count * 4):
        if lines and random.random() < 0.6:
            words = random.choice(lines).split()
            for _ in range(random.randint(0, 2)):
                words[random.randrange(len(words))] = f"new{random.randrange(99)}"
        else:
            words = [f"w{random.randrange(400)}" for _ in range(random.choice([3, 5, 9, 30, 60]))]
        lines.append(" ".join(words))
    return [(k, "\n".join(lines[4 * k : 4 * k + 4])) for k in range(count)]


@pytest.mark.parametrize(("block", "broadcast"), [(256, "10m"), (16, "-1")])
def test_same_as_comparing_all_lines(spark, monkeypatch, block, broadcast):
    monkeypatch.setattr(linededup, "BLOCK_LINES", block)
    docs = made_up(Random(block), 150)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        kept = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
        assert sorted(map(tuple, kept.collect())) == slow(docs)
        # Tables over the limit in bytes must not be sent to every task, however few rows they have.
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == (broadcast != "-1")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_odd_rows(spark):
    line = "this line has more than five words"
    docs = [(1, line, 1), (2, f"{line.upper()}\n\nshort\nshort\n", 2), (3, None, 3), (4, "", None), (None, line, 5), (6, line, 6), (6, line, 6)]
    table = spark.createDataFrame(docs, "doc_id long, text string, line int")
    kept = remove_repeated_lines(table)
    assert kept.schema == table.schema
    want = [(1, line, 1), (2, "\nshort\n", 2), (3, None, 3), (4, "", None), (None, line, 5), (6, "", 6), (6, "", 6)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))
    assert remove_repeated_lines(table.limit(0)).count() == 0


def test_repeats_of_short_lines(spark):
    docs = [(1, "All rights reserved.\n\none"), (2, "new\nall  RIGHTS reserved.\n\nrights all reserved."), (3, "one\nAll rights\nnew")]
    kept = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    want = [(1, "All rights reserved.\n\none"), (2, "new\n\nrights all reserved."), (3, "All rights")]
    assert sorted(map(tuple, kept.collect())) == want


def test_more_than_a_million_lines():
    """Lines of a very long text have the same runs as they have alone."""
    lines = [f"a{k} b c d e{k % 7} f" for k in range(1 << 20)]
    frequency = np.arange(linededup.COUNTERS) % 64
    found = line_runs(["\n".join(lines).encode()], frequency)
    assert len(found.line) == 1 << 20
    for k in (0, 5, (1 << 20) - 1):
        alone = line_runs([lines[k].encode()], frequency)
        assert list(found.runs[found.begins[k] : found.begins[k + 1]]) == list(alone.runs)
        assert found.line[k] == alone.line[0]


def test_text_of_many_removed_lines(spark):
    docs = [(1, "one line of five words"), (2, "\n".join(["one line of five words"] * 200_000 + ["last"]))]
    kept = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), removed="gone")
    assert sorted((row.doc_id, row.text, len(row.gone)) for row in kept.collect()) == [(1, docs[0][1], 0), (2, "last", 200_000)]


def test_runs_are_read_for_wanted_lines_only(spark):
    """Lines to compare are found again by a filter, without a shuffle of the texts."""
    texts = ["\n".join([f"a{k} b c d e{n} f g" for n in range(20)] + ["", "short"]) for k in range(50)]
    wanted = {(k, k % 20) for k in range(0, 50, 5)}
    bitmap = linededup._line_filter(spark.createDataFrame(sorted(wanted), "doc_id long, number int"))
    frequency = np.arange(linededup.COUNTERS) % 64
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "text": texts})
    rows = [row for found in linededup._selected_runs(frequency, bitmap)(iter([batch])) for row in found.to_pylist()]
    found = {(row["doc_id"], row["number"]): row["runs"] for row in rows}
    assert found.keys() >= wanted and len(found) < 30
    for k, number in wanted:
        assert found[k, number] == line_runs([texts[k].split("\n")[number].encode()], frequency).runs.view(np.int64).tolist()


@pytest.mark.parametrize("listed", [linededup.LISTED_LINES, 3])
def test_texts_are_not_shuffled(spark, monkeypatch, capsys, listed):
    monkeypatch.setattr(linededup, "JOINED_LINES", 0)
    monkeypatch.setattr(linededup, "LISTED_LINES", listed)  # 3: several filters, one after the other
    docs = made_up(Random(8), 150)
    kept = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == slow(docs)
    kept.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan and "Join" not in plan


def test_removed_lines_are_told_apart_by_several_filters(spark, monkeypatch):
    monkeypatch.setattr(linededup, "JOINED_LINES", 0)
    monkeypatch.setattr(linededup, "LISTED_LINES", 5)
    lines = [(k % 999, k // 999, k % 7 < 2) for k in range(20000)]
    table = spark.createDataFrame(lines, "doc_id long, number int, removed boolean")
    found = linededup._removed_set(table)
    ids, numbers, removed = (np.array(column) for column in zip(*lines, strict=True))
    assert len(found.filters) > 2
    assert (found.removed(linededup._place_keys(ids, numbers)) == removed).all()
    monkeypatch.setattr(linededup, "FILTER_BITS", 10)
    assert linededup._removed_set(table) is None
