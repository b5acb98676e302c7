"""Toxicity scores of texts whose insults may be disguised.

Insults are hidden by look-alike signs (``1d10t``), by letters set apart
(``i d i o t``) and by repetition (``idiooot``).  Such a stretch is read as a
noisy copy of ordinary writing: a lattice holds the letters that each sign may
stand for, and Viterbi decoding picks the reading that a character model of
the corpus finds likeliest.  The restored text is then scored by a logistic
model over its letter sequences.

The character model counts four-letter sequences over all texts; its table has
28^4 cells at any corpus size.  The classifier is fitted to at most
``sample_rows`` labelled documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionscope.llm.words import return_memory, text_blocks

# Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}

# Log-probabilities of the disguises in the noisy channel.
SUBSTITUTED, SET_APART, REPEATED, KEPT_SIGN = -1.0, -0.3, -0.3, -1.0

CLASSES = 28  # 0: no letter, 1-26: a-z without accents, 27: any other letter
LM_CELLS = CLASSES ** 4
GRAM = 5  # letters in a feature of the classifier
MAX_FEATURES = 4096
SAMPLE_ROWS = 20_000


def _letter_classes() -> np.ndarray:
    """Class of each code point below 0x250; the last cell stands for all others."""
    table = np.zeros(0x251, np.uint8)
    for cp in range(0x250):
        base = unicodedata.normalize("NFKD", chr(cp).lower())[:1]
        if chr(cp).isalpha():
            table[cp] = ord(base) - 96 if "a" <= base <= "z" else 27
    table[0xDF] = 19  # ß reads as s
    table[0x250] = 27
    return table


_CLASS = _letter_classes()
_SIGN = np.zeros(0x251, bool)
_SIGN[[min(ord(c), 0x250) for c in LOOKALIKES if ord(c) < 0x250]] = True
_SPACE = np.zeros(0x251, bool)
_SPACE[[ord(c) for c in " \t\n\v\f\r\xa0"]] = True


def _points(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 0x250)


def _grams(classes: np.ndarray, size: int) -> np.ndarray:
    """Codes of all runs of ``size`` letter classes, the text standing between gaps."""
    padded = np.zeros(len(classes) + 2 * (size - 1), np.int64)
    padded[size - 1:len(classes) + size - 1] = classes
    code = padded[:len(padded) - size + 1].copy()
    for k in range(1, size):
        code *= CLASSES
        code += padded[k:len(padded) - size + 1 + k]
    return code


def character_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each four-class sequence occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        total = np.zeros(LM_CELLS, np.int64)
        for batch in batches:
            for _, rows in text_blocks(batch.column(0)):
                total += np.bincount(_grams(_CLASS[_points("\n".join(rows.to_pylist()))], 4), minlength=LM_CELLS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    cells = docs.select(text).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = cells.toPandas()
    counts = np.zeros(LM_CELLS)
    counts[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    return counts


def character_model(counts: np.ndarray, weight: float = 5.0) -> np.ndarray:
    """Log-probability of a class after the three before it; each order leans on the next lower by ``weight``."""
    p = np.full(CLASSES, 1 / CLASSES)
    for order in range(1, 5):
        n = counts.reshape(-1, CLASSES ** order).sum(0).reshape(-1, CLASSES)
        p = (n + weight * np.tile(p.reshape(-1, CLASSES), (len(n) // (p.size // CLASSES), 1))) \
            / (n.sum(1, keepdims=True) + weight)
    return np.log(p).astype(np.float32).ravel()


def noisy_spans(text: str) -> list[tuple[int, int]]:
    """Stretches with more than one reading: signs inside words, tripled letters, letters set apart."""
    points = _points(text)
    if len(points) < 2:
        return []
    space, letter, sign = _SPACE[points], _CLASS[points], _SIGN[points]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).astype(np.int8)))
    starts, stops = edge[::2], edge[1::2]
    odd = np.zeros(len(points) + 1, bool)
    odd[:-2] |= sign[:-1] & (letter[1:] > 0)
    odd[1:-1] |= sign[1:] & (letter[:-1] > 0) & (points[1:] != ord("!"))
    odd[2:-1] |= (letter[2:] > 0) & (letter[2:] == letter[1:-1]) & (letter[2:] == letter[:-2])
    inner = np.flatnonzero(odd[:-1] | ((letter == 0) & ~space & ~sign & _between_single_letters(letter)))
    noisy = np.zeros(len(starts), bool)
    noisy[np.searchsorted(starts, inner, "right") - 1] = True
    second = np.minimum(starts + 1, len(points) - 1)
    single = ((letter[starts] > 0) | sign[starts]) \
        & ((stops - starts == 1) | ((stops - starts == 2) & (letter[second] == 0) & ~sign[second]))
    spans = [(int(starts[i]), int(stops[i])) for i in np.flatnonzero(noisy & ~single)]
    runs = np.flatnonzero(np.diff(np.concatenate(([False], single, [False])).astype(np.int8)))
    spans += [(int(starts[a]), int(starts[b - 1]) + 1) for a, b in zip(runs[::2], runs[1::2]) if b - a >= 3]
    return sorted(spans)


def _between_single_letters(letter: np.ndarray) -> np.ndarray:
    """Signs with one letter on each side and another sign beyond it, as in i.d.i.o.t."""
    p = np.concatenate(([0, 0], letter, [0, 0])) > 0
    return p[1:-3] & ~p[:-4] & p[3:-1] & ~p[4:]


def decode(span: str, model: np.ndarray) -> str:
    """The likeliest reading of a noisy stretch, by Viterbi decoding over its letter lattice."""
    states = {0: (0.0, None)}  # the last three classes -> (log-probability, reading as a linked list)
    before, run = "", 0
    for ch in span:
        low = ch.lower()
        run = run + 1 if low == before else 1
        before = low
        cls = int(_CLASS[min(ord(ch), 0x250)])
        arcs = [(cls, ch, 0.0 if cls or ch.isspace() else KEPT_SIGN)]
        arcs += [(ord(c) - 96, c, SUBSTITUTED) for c in LOOKALIKES.get(ch, "")]
        skip = REPEATED if run > 1 and (cls or ch in LOOKALIKES) else None if cls or ch in LOOKALIKES else SET_APART
        reached: dict[int, tuple] = {}
        for state, (score, path) in states.items():
            for cls, out, cost in arcs:
                cell = state * CLASSES + cls
                total = score + cost + float(model[cell])
                key = cell % CLASSES ** 3
                if key not in reached or total > reached[key][0]:
                    reached[key] = (total, (path, out))
            if skip is not None and (state not in reached or score + skip > reached[state][0]):
                reached[state] = (score + skip, path)
        states = reached
    path = max(((score + float(model[state * CLASSES]), path) for state, (score, path) in states.items()),
               key=lambda x: x[0])[1]
    letters = []
    while path:
        path, out = path
        letters.append(out)
    return "".join(reversed(letters))


class Restorer:
    """Restores texts; readings already found are remembered."""

    def __init__(self, model: np.ndarray, memory: int = 50_000):
        self.model, self.memory, self.known = model, memory, {}

    def __call__(self, text: str) -> str:
        parts, at = [], 0
        for start, stop in noisy_spans(text):
            span = text[start:stop]
            if span not in self.known:
                if len(self.known) >= self.memory:
                    self.known.clear()
                self.known[span] = decode(span, self.model)
            parts += (text[at:start], self.known[span])
            at = stop
        return "".join(parts) + text[at:] if parts else text


@dataclass
class ToxicityModel:
    """Character model and classifier; a few megabytes at any corpus size."""

    characters: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _feature_table(features: np.ndarray) -> np.ndarray:
    table = np.full(CLASSES ** GRAM, -1, np.int16)
    table[features] = np.arange(len(features))
    return table


def _found(text: str, table: np.ndarray) -> np.ndarray:
    hits = table[_grams(_CLASS[_points(text)], GRAM)]
    return np.unique(hits[hits >= 0])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn the character model from all of ``docs`` and the classifier from labelled ones.

    ``labels`` holds the keys to learn from with their label 0 or 1; other
    labels and null keys are left out, and a key labelled both ways counts as
    1.  The ``sample_rows`` keys with the lowest hashes are used.  Without any
    labelled text, every score is 0.5 or less.
    """
    spark = docs.sparkSession
    characters = character_model(character_counts(docs, text))
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(sample_rows))
    sample = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "key").groupBy("key", "label").agg(F.min("text").alias("text")))
    shared = spark.sparkContext.broadcast(characters)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        restorer = Restorer(shared.value)
        for batch in batches:
            texts = [restorer(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["label", "text"])

    restored = sample.select("label", "text").mapInArrow(restore, "label int, text string").persist()

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            found: list[list[np.ndarray]] = [[], []]
            for y, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[y].append(np.unique(_grams(_CLASS[_points(t)], GRAM)))
            for y in (0, 1):
                codes, n = np.unique(np.concatenate(found[y] or [np.zeros(0, np.int64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n * (y == 0)), pa.array(n * (y == 1))],
                                                 ["gram", "n0", "n1"])

    sizes = {r["label"]: r["count"] for r in restored.groupBy("label").count().collect()}
    total = [sizes.get(0, 0), sizes.get(1, 0)]
    if not all(total):
        restored.unpersist()
        none = np.zeros(0)
        return ToxicityModel(characters, none.astype(np.int64), none, -4.0 if total[0] else 4.0 if total[1] else 0.0)
    p0, p1 = F.col("n0") / total[0], F.col("n1") / total[1]
    pooled = (F.col("n0") + F.col("n1")) / sum(total)
    z = F.abs(p1 - p0) / F.sqrt(pooled * (1 - pooled + 1e-9) * (1 / total[0] + 1 / total[1]))
    best = (restored.mapInArrow(sequences, "gram long, n0 long, n1 long").groupBy("gram")
            .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).select("gram", z.alias("z"))
            .where("z >= 4").orderBy(F.desc("z"), "gram").limit(MAX_FEATURES).toPandas())
    features = np.sort(best["gram"].to_numpy(np.int64))
    chosen_features = spark.sparkContext.broadcast(features)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        table = _feature_table(chosen_features.value)
        for batch in batches:
            rows = [_found(t, table) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int16()))],
                                             ["label", "found"])

    seen = restored.mapInArrow(present, "label int, found array<short>").toPandas()
    restored.unpersist()
    weights, bias = _logistic(seen["found"].tolist(), seen["label"].to_numpy(float), len(features))
    return ToxicityModel(characters, features, weights, bias)


def _logistic(rows: list[np.ndarray], y: np.ndarray, width: int, steps: int = 500,
              penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of present features.

    Accelerated gradient descent; each weight's step is bounded by the
    curvature of the rows that hold its feature, so rare features learn as
    fast as frequent ones.
    """
    size = np.array([len(r) for r in rows])
    feature = np.concatenate(rows).astype(np.int64) if size.sum() else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(rows)), size)
    step = 1 / (np.bincount(feature, size[row] + 1.0, width) / 4 / len(y) + penalty)
    step_b = 4 * len(y) / (size + 1.0).sum()
    w, b = np.zeros(width), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    v, vb = w.copy(), b
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, v[feature], len(rows)) + vb, -30, 30)))
        error = (p - y) / len(y)
        new = v - step * (np.bincount(feature, error[row], width) + penalty * v)
        new_b = vb - step_b * error.sum()
        v, vb = new + k / (k + 3) * (new - w), new_b + k / (k + 3) * (new_b - b)
        w, b = new, new_b
    return w, b


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; a null text scores like an empty one.

    ``keep`` names the columns to return besides the score (all by default).
    A column already named like the score is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != score]
    columns = list(dict.fromkeys([*keep, text]))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.select(keep).schema.fields, T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        m = shared.value
        restorer, table = Restorer(m.characters), _feature_table(m.features)
        for batch in batches:
            logit = [m.bias + m.weights[_found(restorer(t or ""), table)].sum()
                     for t in batch.column(columns.index(text)).to_pylist()]
            p = 1 / (1 + np.exp(-np.clip(np.array(logit, float), -700, 700)))
            yield pa.RecordBatch.from_arrays([*(batch.column(columns.index(c)) for c in keep), pa.array(p)],
                                             [*keep, score])

    return docs.select(columns).mapInArrow(run, schema)


def restore_texts(docs: DataFrame, model: ToxicityModel, text: str = "text", restored: str = "restored") -> DataFrame:
    """``docs`` with disguised stretches read as ordinary writing in column ``restored``; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(model.characters)

    @F.pandas_udf(T.StringType())
    def read(batches: Iterator) -> Iterator:
        restorer = Restorer(shared.value)
        for texts in batches:
            yield texts.map(restorer, na_action="ignore")

    return docs.withColumn(restored, read(F.col(text)))
