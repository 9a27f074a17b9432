"""Find secrets: known forms by pattern, others by a character network.

Three patterns find assigned passwords and tokens, access keys and long hex
strings. Every other long run of token characters is a candidate: a small
convolutional network slides over it and its surroundings and adds it if any part looks like
what the patterns find. The network is trained on such findings, also respelled in
other alphabets that keys are written in, against paths and names made of the
documents' own words. Candidates are no counterexamples:
some of them are secrets. All findings are used: tasks train copies of the network
on their shares, and the mean of the copies starts the next round.
"""

from __future__ import annotations

import base64
import copy
import hashlib
import logging
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.settings import materialize

_LOG = logging.getLogger(__name__)

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIN_ASSIGNED = 6

# Rounds of training, and how many labelled findings a copy of the network reads in each, at least.
ROUNDS, SHARD_FINDINGS = 4, 8192
# Random keys made from each secret that a pattern finds.
RESPELLED = 8
# Share of held-out secrets that must reach the threshold.
RECALL = 0.95
# Characters that the network reads at a time, those between two readings, and those around a candidate.
WIDTH, STEP, AROUND = 48, 12, 12
# Longer findings are cut into pieces for training, so that each has a bounded size.
TRAINING_CHARACTERS = 480
CLASSES, FILTERS, KERNEL = 10, 16, 5

Span = tuple[int, int, int]  # start, kind, end


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind; places are code points.

    Few texts have a keyword, and looking for one is much faster than the pattern.
    """
    lowered = text.lower()
    assigned = _ASSIGN.finditer(text) if any(word in lowered for word in _KEYWORDS) else ()
    spans = [(m.start(), 0, m.end()) for m in assigned if len(m[1]) >= MIN_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    return sorted(spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def candidates(text: str, found: list[Span]) -> list[tuple[int, int]]:
    """Long runs of token characters that no span touches."""
    starts, ends = [start for start, _, _ in found], [0, *accumulate((end for _, _, end in found), max)]
    return [m.span() for m in _CANDIDATE.finditer(text) if ends[bisect_left(starts, m.end())] <= m.start()]


# Character classes: other, a-f, g-z vowels, other g-z, A-Z, digits, white space, quotes, = and :, other marks.
_CLASS = np.zeros(128, np.int64)
for _number, _letters in enumerate(["abcdef", "iou", "ghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\n", "\"'`", "=:", "+/_-.,;*#$%&|<>()!?"], 1):
    _CLASS[[*_letters.encode()]] = _number


def windows(text: str, spans: list[tuple[int, int]], context: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the characters in and around each span, -1 past the text; and each span's first row.

    A span has as many rows as it takes to read all of it and its surroundings.
    """
    rows = [np.zeros((0, WIDTH), np.int8)]
    for start, end in spans:
        steps = max(0, -(-(end - start + 2 * AROUND - WIDTH) // STEP))
        classes = np.full(WIDTH + steps * STEP, -1, np.int8)
        begin, stop = (max(0, start - AROUND), start - AROUND + len(classes)) if context else (start, end)
        codes = np.frombuffer(text[begin:stop].encode("utf-32-le", "surrogatepass"), np.uint32)
        at = AROUND - (start - begin)
        classes[at : at + len(codes)] = np.where(codes < 127, _CLASS[np.minimum(codes, 127)], 0)
        rows.append(np.lib.stride_tricks.sliding_window_view(classes, WIDTH)[::STEP] if steps else classes[None])
    return np.concatenate(rows), np.cumsum([0, *map(len, rows[1:-1])])[: len(spans)]


class CharacterNetwork:
    """One convolution over one-hot characters, the maximum and mean of each filter, and a logistic output."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.3, (KERNEL * CLASSES, FILTERS))
        self.output = random.normal(0, 0.1, 2 * FILTERS + 1)
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5
        self.recall = self.precision = float("nan")  # at the threshold, on held-out findings
        self.findings = 0  # that it was trained, calibrated and tested on

    def _layers(self, rows: np.ndarray):
        hot = (rows[:, :, None] == np.arange(CLASSES)).astype(np.float32)
        patches = np.lib.stride_tricks.sliding_window_view(hot, KERNEL, axis=1).transpose(0, 1, 3, 2).reshape(len(rows), -1, KERNEL * CLASSES)
        active = np.maximum(patches @ self.filters, 0)
        pooled = np.concatenate([active.max(1), active.mean(1), np.ones((len(rows), 1))], axis=1)
        return patches, active, pooled

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self._layers(rows[k : k + 1024])[2] @ self.output for k in range(0, len(rows), 1024))])

    def scores(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Calibrated probability of a secret, by the row of each finding that looks most like one."""
        return self._calibrated(self._highest(rows, first))

    def _highest(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(self.logits(rows), first) if len(first) else np.zeros(0)

    def _calibrated(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * logits + self.shift)))

    def fit(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 0) -> None:
        """Train on four fifths of the findings; calibrate and choose the threshold on the rest."""
        held = np.zeros(len(first), bool)
        held[np.random.default_rng(seed).permutation(len(first))[: len(first) // 5]] = True
        finding = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(rows)]))
        own = ~held[finding]
        self.learn(rows[own], labels[finding[own]], np.ones(own.sum()), epochs, rate, seed)
        self.calibrate(self._highest(rows, first)[held], labels[held], np.ones(held.sum()))
        self.findings = len(first)

    def learn(self, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, epochs: int, rate: float = 0.01, seed: int = 0) -> None:
        """Train on labelled and weighted rows by Adam."""
        own = np.random.default_rng(seed).permutation(len(rows))
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.filters, self.output)]
        step = 0
        for _ in range(epochs):
            for begin in range(0, len(own), 128):
                part, step = own[begin : begin + 128], step + 1
                patches, active, pooled = self._layers(rows[part])
                error = weights[part] * (1 / (1 + np.exp(-pooled @ self.output)) - labels[part]) / len(part)
                back = error[:, None] * self.output[:-1]
                spread = np.repeat(back[:, None, FILTERS:] / active.shape[1], active.shape[1], axis=1)
                peaks = active.argmax(1)
                np.add.at(spread, (np.arange(len(part))[:, None], peaks, np.arange(FILTERS)), back[:, :FILTERS])
                gradients = (np.tensordot(patches, spread * (active > 0), ([0, 1], [0, 1])), pooled.T @ error)
                for values, gradient, (mean, square) in zip((self.filters, self.output), gradients, moments, strict=True):
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient**2 - square)
                    values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, logits: np.ndarray, truth: np.ndarray, weights: np.ndarray) -> None:
        """Logistic calibration and the threshold, by weighted findings that the network wasn't trained on."""
        share = weights / max(1, weights.sum())
        for _ in range(500):
            error = share * (self._calibrated(logits) - truth)
            self.scale -= 0.05 * float(np.sum(error * logits))
            self.shift -= 0.05 * float(np.sum(error))
        scores, secret = self._calibrated(logits), truth == 1
        if secret.any():
            order = np.flatnonzero(secret)[np.argsort(scores[secret])]
            reached = np.cumsum(weights[order]) / weights[order].sum()
            # Where a secret is likelier than not, or lower if too few held-out secrets reach that.
            self.threshold = min(0.5, float(scores[order[np.searchsorted(reached, 1 - RECALL, side="right")]]))
            found = scores >= self.threshold
            self.recall = float(weights[secret & found].sum() / weights[secret].sum())
            self.precision = float(weights[secret & found].sum() / weights[found].sum())


def _pieces(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Spans, with long ones cut into equal pieces."""
    for start, end in spans:
        count = -(-(end - start) // TRAINING_CHARACTERS)
        limits = [start + (end - start) * k // count for k in range(count + 1)]
        yield from zip(limits, limits[1:], strict=False)


_WORDS = re.compile(r"[^\W\d_]{2,}(?: [^\W\d_]{2,}){2,7}")
_JOINTS = ("-", "/", "_", "+", "", "=", "-", "/")


def harmless(text: str) -> tuple[str, tuple[int, int]] | None:
    """A made-up path or name of neighbouring words, in their place in the text, and where it stands.

    How words are joined, written and numbered depends on their place, so that
    all usual forms occur. None if the text has no such words.
    """
    found = list(islice(_WORDS.finditer(text), 64))
    if not found:
        return None
    place = found[len(text) % len(found)]
    start, words, form = place.start(), place[0].split(" "), len(text) // 7
    if form % 5 == 0:
        words = [word.capitalize() for word in words]
    elif form % 5 == 1:
        words = [word.upper() for word in words]
    if form % 3 == 0:
        words.insert(len(text) % len(words), str(1 + len(text) % 2999))
    name = _JOINTS[form % len(_JOINTS)].join(words)
    return text[max(0, start - 2 * AROUND) : start] + name + text[place.end() : place.end() + WIDTH], (min(start, 2 * AROUND), min(start, 2 * AROUND) + len(name))


def respelled(value: str) -> str:
    """A random key of 20 to 43 characters that takes the place of a secret: base64, its form for URLs, or base32."""
    digest = hashlib.sha256(value.encode()).digest()
    encode = (base64.b64encode, base64.urlsafe_b64encode, base64.b64encode, base64.b32encode)[digest[0] % 4]
    return encode(digest).decode().rstrip("=")[: 20 + digest[1] % 24]


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled windows; half of the secrets come without their surroundings."""
    for batch in batches:
        rows, labels = [], []
        for text in filter(None, batch.column(0).to_pylist()):
            base = base_spans(text)
            values = [_ASSIGN.match(text, s).span(1) for s, kind, _ in base if not kind] + [(s, e) for s, kind, e in base if kind]
            for index, span in enumerate(_pieces(values)):
                rows.append(windows(text, [span], context=(index + span[0]) % 2 == 0)[0])
                before, after = text[max(0, span[0] - AROUND) : span[0]], text[span[1] : span[1] + WIDTH]
                for number in range(RESPELLED):
                    key = respelled(f"{number}{text[slice(*span)]}")
                    rows.append(windows(before + key + after, [(len(before), len(before) + len(key))], context=number % 2 == 0)[0])
                labels += [1] * (1 + RESPELLED)
            if made := harmless(text):
                rows += [windows(made[0], [span])[0] for span in _pieces([made[1]])]
                labels += [0] * (len(rows) - len(labels))
        keys = [hashlib.md5(row.tobytes()).hexdigest() for row in rows]
        columns = [pa.array(keys, pa.string()), pa.array(labels, pa.int32()), pa.array([row.tobytes() for row in rows], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "label", "windows"])


def _joined(saved: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Saved windows as rows, and each finding's first row."""
    saved = saved.to_pylist()
    sizes = np.array([len(value) // WIDTH for value in saved], np.int64)
    return np.frombuffer(b"".join(saved), np.int8).reshape(-1, WIDTH), np.cumsum(sizes) - sizes


def _trained_copy(network: CharacterNetwork, weights: np.ndarray, seed: int) -> Callable[[pa.Table], pa.Table]:
    """A shard of findings to the values of a network that has learned from them, and the number of findings."""

    def train(found: pa.Table) -> pa.Table:
        own, found = copy.deepcopy(network), found.sort_by("key")
        rows, first = _joined(found.column("windows"))
        labels = np.repeat(found.column("label").to_numpy(), np.diff(np.r_[first, len(rows)]))
        own.learn(rows, labels, weights[labels], epochs=-(-SHARD_FINDINGS // len(first)), seed=seed)
        values = np.r_[own.filters.ravel(), own.output]
        return pa.table({"place": np.arange(len(values), dtype=np.int32), "value": values, "n": np.full(len(values), len(first))})

    return train


def _logits(network: CharacterNetwork) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Findings to their labels and logits in hundredths, rounded down."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.floor(100 * np.clip(network._highest(*_joined(batch.column(1))), -50, 50))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(logits.astype(np.int32))], ["label", "logit"])

    return scan


def train_network(docs: DataFrame) -> CharacterNetwork | None:
    """A network trained on all findings; None if either label is missing.

    A fifth of them is held out to calibrate it and to choose the threshold. Both
    labels have the same weight, however many findings they have.
    """
    found = docs.select("text").mapInArrow(_findings, "key string, label int, windows binary").dropDuplicates(["key"])
    found = materialize(found.withColumn("held", F.crc32("key") % 5 == 0), "labelled-findings")
    counts = {row.label: row["count"] for row in found.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    total = sum(counts.values())
    weights = np.array([total / (2 * counts[label]) for label in (0, 1)])
    shards = max(1, total // SHARD_FINDINGS)
    own = found.where("NOT held").withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))).drop("held")
    own = own.repartition(shards, "shard")
    network = CharacterNetwork()
    for number in range(ROUNDS):
        copies = own.groupBy("shard").applyInArrow(_trained_copy(network, weights, number), "place int, value double, n long")
        mean = F.round(F.sum(F.col("value") * F.col("n")) / F.sum("n"), 9)
        values = copies.groupBy("place").agg(mean.alias("value"), F.sum("n").alias("n")).orderBy("place").toArrow()
        if not values.num_rows:
            return None
        filters, network.output = np.split(values.column("value").to_numpy().copy(), [network.filters.size])
        network.filters = filters.reshape(network.filters.shape)
    logits = found.where("held").select("label", "windows").mapInArrow(_logits(network), "label int, logit int")
    held = logits.groupBy("label", "logit").count().orderBy("label", "logit").toArrow()
    label, logit, n = (held.column(name).to_numpy() for name in ("label", "logit", "count"))
    network.calibrate(logit / 100, label.astype(float), n * weights[label])
    network.findings = int(values.column("n")[0].as_py() + n.sum())
    _LOG.warning("Network for secrets, on held-out findings: recall %.3f, precision %.3f", network.recall, network.precision)
    return network


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts per kind, a checksum of the patterns' spans, and all spans of every document.

    A span is ``kind:start:end`` in code points. NULL and empty texts have no
    spans; repeated rows are searched alike; other columns are ignored.
    """
    network = docs.sparkSession.sparkContext.broadcast(train_network(docs))
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_learned long"

    def joined(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = network.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                base, learned = base_spans(text or ""), []
                if model and (left := candidates(text or "", base)):
                    likely = model.scores(*windows(text, left)) >= model.threshold
                    learned = [(start, 3, end) for (start, end), secret in zip(left, likely, strict=True) if secret]
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                rows.append((doc_id, *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(sorted(base + learned)), len(learned)))
            if rows:
                types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
