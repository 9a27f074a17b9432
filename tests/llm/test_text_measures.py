"""Measures of single texts against their plain definitions; all texts and secrets are made up."""

import re
from random import Random

import numpy as np
import pyarrow as pa

from rewardseg.llm import secrets
from rewardseg.llm.quality import LanguageReferences, QualityLimits, _judged, jensen_shannon
from rewardseg.llm.secrets import CharacterNetwork, base_spans, candidates, find_secrets, windows

NO_REFERENCE = LanguageReferences(np.zeros(0, np.uint64), np.zeros((0, 7)), np.zeros((0, 1)))


def slow_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for k in range(len(words) - 4):
        places.setdefault(tuple(words[k : k + 5]), []).append(k)
    repeated = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures():
    random = Random(1)
    texts = ["", " \n", "é# ü\n\né# ü\n x", "a " * 30]
    texts += ["".join(random.choices(["a", "b", "É", " ", " ", "\n", "|", " "], k=random.randint(1, 300))) for _ in range(200)]
    columns = _judged([text.encode() for text in texts], NO_REFERENCE, QualityLimits())
    assert [tuple(row) for row in zip(*(column.tolist() for column in columns[:6]), strict=True)] == [slow_measures(text) for text in texts]


def test_distance_limits():
    shares = np.array([[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]])
    assert np.allclose(jensen_shannon(shares, np.array([1.0, 0.0]))[:2], [0, 1])


def test_secret_patterns():
    text = 'é Password = "hunter22" token: abc AKIA' + "A1" * 8 + " " + "0f" * 12 + " ſecret=abcdef"
    assert [(kind, text[start:end]) for start, kind, end in base_spans(text)] == [
        (0, 'Password = "hunter22'), (1, "AKIA" + "A1" * 8), (2, "0f" * 12),
    ]


def test_assignments_are_searched_only_in_texts_with_a_keyword(monkeypatch):
    """Made-up secrets in all spellings of the keywords, some next to letters that change their length in lower case."""
    pattern, searched = secrets._ASSIGN, []

    class Counted:
        def finditer(self, text):
            searched.append(text)
            return pattern.finditer(text)

    monkeypatch.setattr(secrets, "_ASSIGN", Counted())
    texts = [f"İé {word}: abcdef12" for word in ("PassWord", "PASSWD", "my_secret", "Token", "apikey", "API_KEY")]
    assert [base_spans(text) for text in texts] == [[(m.start(), 0, m.end()) for m in pattern.finditer(text)] for text in texts]
    assert all(map(base_spans, texts))
    assert base_spans("plain words: abcdef12") == base_spans("") == []
    assert searched == 2 * texts


def network_rows(texts):
    """Rows of the only candidate of each text, and each text's first row."""
    rows = [windows(text, candidates(text, []))[0] for text in texts]
    return np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])


def made_up_findings(random, count):
    secret = ["".join(random.choices("0123456789abcdef", k=30)) for _ in range(count)]
    plain = ["".join(random.choices(["tion", "er", "ing", "th", "on"], k=12)) for _ in range(count)]
    return [f"some words {word} more" for word in secret + plain], np.repeat([1.0, 0.0], count)


def test_network_separates_held_out_findings():
    texts, labels = made_up_findings(Random(2), 600)
    own = np.arange(1200) % 3 > 0
    network = CharacterNetwork()
    network.fit(*network_rows([text for text, is_own in zip(texts, own, strict=True) if is_own]), labels[own])
    found = network.scores(*network_rows([text for text, is_own in zip(texts, own, strict=True) if not is_own])) >= network.threshold
    assert (found == labels[~own]).mean() > 0.9


def test_network_reads_all_of_a_long_candidate():
    random = Random(4)
    texts, labels = made_up_findings(random, 600)
    network = CharacterNetwork()
    network.fit(*network_rows(texts), labels)
    plain = "".join(random.choices(["tion", "er", "ing", "th", "on"], k=60))
    secret = "".join(random.choices("0123456789abcdef", k=36))  # made up
    scores = network.scores(*network_rows([f"words {plain} more", f"words {plain}/{secret} more", f"words {secret}/{plain} more"]))
    assert (scores >= network.threshold).tolist() == [False, True, True]


def test_threshold_keeps_recall_when_secrets_look_like_other_text():
    random = Random(5)
    texts = ["words " + "".join(random.choices("0123456789abcdef", k=30)) + " more" for _ in range(1000)]
    labels = (np.arange(1000) % 4 == 0).astype(float)
    network = CharacterNetwork()
    network.fit(*network_rows(texts), labels, epochs=1)
    held = np.random.default_rng(0).permutation(1000)[:200]
    found, secret = network.scores(*network_rows(texts))[held] >= network.threshold, labels[held] == 1
    assert found[secret].mean() >= 0.95
    assert np.isclose(network.precision, secret[found].mean())


def test_keys_without_a_keyword_are_found(spark):
    """Made-up documents: some teach what secrets look like, others hold random keys, paths or nothing."""
    random = Random(6)
    syllables = ["tion", "er", "ing", "the", "on", "da", "ri"]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def words(count):
        return " ".join("".join(random.choices(syllables, k=random.randint(1, 3))) for _ in range(count))

    docs = [(k, words(40)) for k in range(600)]
    for k in range(100):
        docs[k] = (k, f"{words(9)} token={''.join(random.choices('0123456789abcdef', k=32))} {words(9)}")
    for k in range(100, 200):
        docs[k] = (k, f"{words(9)} {''.join(random.choices(letters, k=40))} {words(9)}")
    for k in range(200, 300):
        docs[k] = (k, f"{words(9)} https://site.example/{words(5).replace(' ', random.choice('-/_'))}/2024 {words(9)}")
    docs += [(None, None), (600, ""), (600, ""), (601, words(100_000))]
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, spans string")
    found = {row.doc_id: row for row in find_secrets(table).collect()}
    assert all(found[k].n_assign == 1 for k in range(100))
    assert sum(found[k].n_learned for k in range(100, 200)) >= 90
    assert sum(found[k].n_learned for k in [*range(200, 602), None]) <= 4
    assert find_secrets(table.limit(0)).count() == 0


def test_network_is_trained_on_all_findings(spark, monkeypatch):
    """Made-up tokens and words; they fill several shards."""
    monkeypatch.setattr(secrets, "SHARD_FINDINGS", 2000)
    random = Random(7)
    texts = [f"{' '.join(random.choices(['some', 'plain', 'words', 'here'], k=9))} token={random.randbytes(16).hex()}" for _ in range(800)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    keys = {key for found in secrets._findings(iter([batch])) for key in found.column("key").to_pylist()}
    network = secrets.train_network(spark.createDataFrame([(text,) for text in texts], "text string"))
    assert network.findings == len(keys) > 3 * 2000
    assert network.recall >= 0.95 and network.precision >= 0.95
