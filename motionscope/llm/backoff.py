"""Katz backoff language model over word pairs, trained and evaluated over whole corpora.

The probability of a word after another is its discounted pair count over the
count of the first word.  Pairs seen up to ``RELIABLE`` times are discounted
by Good-Turing, more frequent ones by half a count.  What the discounts free
goes to the words not seen there, in proportion to their probability alone:
log p = log weight(history) + log p(word).  The weight makes the
probabilities of all words after a history sum to exactly 1.

Words are 64-bit hashes.  Each task packs the pairs of many documents into a
few arrays per range of word hashes, so a pair costs some eight bytes on its
way.  The counts and the backoff weights are kept as tables of such arrays,
one row per range; a document's score is gathered range by range and summed.

A word that fills several ranges is dealt over as many, by the word before it,
and so frequent a pair by documents.  Their counts are taken beforehand, as no
task sees all their uses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionscope.llm.tables import stored
from motionscope.llm.words import mix, return_memory, text_blocks, word_hashes

RELIABLE = 5  # counts above it are trusted but for half a count
FLOOR = 0.1  # added to every count of a word alone
RANGE_BYTES = 8 << 20  # text per range of word hashes
SPLIT_RANGES = 4  # words and pairs with the uses of more ranges are dealt over several
SAMPLE_BYTES = 64 << 20  # text in which such words and pairs are looked for
CHUNK_WORDS, CHUNK_DOCS = 1_000_000, 60_000  # what one task packs at a time; documents have 16-bit numbers
READ_DOCS = 10_000  # rows looked at before a pack may close

END, BEGIN = np.uint64(0xA5A5A5A5A5A5A5A5), np.uint64(0x5A5A5A5A5A5A5A5A)
_NO_ID = -2 ** 63

_PAIRS = "part int, chunk long, trained int, ids binary, words binary, pairs binary, befores binary, uses binary, docs binary"
_COUNTED = "kind string, part int, chunk long, trained int, ids binary, a binary, b binary, c binary, d binary"
# Counts kept per document: tokens, known tokens, and tokens whose pair was seen 0, 1, 2, ... RELIABLE times.
_COUNTS = 3 + RELIABLE


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Range of each hash; ranges follow the order of the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _short(hashes: np.ndarray) -> np.ndarray:
    """The upper six bytes of each hash."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).reshape(-1)


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view("<u8")


def _pair_counts(counts: bytes, befores: bytes) -> np.ndarray:
    """Counts of pairs: 32 bits each, or 64 where frequent pairs are stored."""
    wide = len(counts) * 6 == len(befores) * 8
    return np.frombuffer(counts, np.uint64 if wide else np.uint32).astype(np.int64)


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


@dataclass
class Frequent:
    """Words or pairs to deal over several ranges: sorted hashes, how many ranges, and uses in the texts to learn from."""

    keys: np.ndarray
    ranges: np.ndarray
    total: np.ndarray

    def find(self, keys: np.ndarray, values: np.ndarray, others: np.ndarray | int) -> np.ndarray:
        """The entry of ``values`` for each of ``keys`` that is frequent, that of ``others`` for the rest."""
        if not len(self.keys):
            return np.broadcast_to(others, len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, values[at], others)


def _joint(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(word + mix(before))


def _tokens(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of some documents, the upper six bytes of what stands before each, and tokens per document."""
    size = np.array([len(w) + 1 for w in words])
    ends = np.cumsum(size) - 1
    word = np.empty(size.sum(), np.uint64)
    inner = np.ones(len(word), bool)
    inner[ends] = False
    word[ends], word[inner] = END, np.concatenate(words)
    before = np.empty_like(word)
    before[1:], before[ends - size + 1] = word[:-1], BEGIN
    before &= np.uint64(0xFFFFFFFFFFFF0000)
    return word, before, size


def _block_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for _, block in text_blocks(batch.column(0)):
            found, bounds = word_hashes(block)
            yield _tokens([found[a:b] for a, b in zip(bounds, bounds[1:])])[:2]


def _frequent(rows: DataFrame, size: int, parts: int) -> tuple[Frequent, Frequent, list[tuple]]:
    """Frequent words, frequent pairs, and the counts of the pairs as rows of the table of counts."""
    share = SPLIT_RANGES / parts

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, before in _block_tokens(batches):
            by = np.lexsort((before, word))
            word, before = word[by], before[by]
            found = [(None, None, len(word))]
            for keys in ((word,), (word, before)):
                first = _firsts(*keys)
                n = np.diff(np.append(first, len(word)))
                many = n > share * len(word) / 4
                at = first[many]
                found += zip(word[at].view(np.int64).tolist(),
                             before[at].view(np.int64).tolist() if len(keys) > 1 else [None] * len(at), n[many].tolist())
            yield _batch(found, "word long, before long, n long")

    part = rows.sample(min(1.0, SAMPLE_BYTES / size), seed=7) if size > SAMPLE_BYTES else rows
    seen = {(r.word, r.before): r.n for r in part.select("text").mapInArrow(often, "word long, before long, n long")
            .groupBy("word", "before").agg(F.sum("n").alias("n")).collect()}
    tokens = seen.pop((None, None), 0)
    chosen = sorted((k for k, n in seen.items() if n > share * tokens), key=lambda k: (k[1] is not None, k))
    tables = []
    for pairs in (False, True):
        own = [k for k in chosen if (k[1] is not None) == pairs]
        word, before = (np.array([k[i] or 0 for k in own], np.int64).view(np.uint64) for i in (0, 1))
        keys = _joint(word, before) if pairs else word
        by = np.argsort(keys)
        ranges = np.array([-(-seen[k] * parts // (SPLIT_RANGES * tokens)) for k in own], np.int64)
        tables.append((Frequent(keys[by], ranges[by], np.zeros(len(own), np.int64)), word[by], before[by]))
    (words, *_), (pairs, pair_word, pair_before) = tables
    if not chosen:
        return words, pairs, []

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(words.keys) + len(pairs.keys), np.int64)
        for word, before in _block_tokens(batches):
            at = words.find(word, np.arange(len(words.keys)), -1)
            word, before, at = word[at >= 0], before[at >= 0], at[at >= 0]
            n[:len(words.keys)] += np.bincount(at, minlength=len(words.keys))
            at = pairs.find(_joint(word, before), np.arange(len(pairs.keys)), -1)
            n[len(words.keys):] += np.bincount(at[at >= 0], minlength=len(pairs.keys))
        yield _batch(list(enumerate(n.tolist())), "at long, n long")

    for r in (rows.where("train").select("text").mapInArrow(uses, "at long, n long")
              .groupBy("at").agg(F.sum("n").alias("n")).collect()):
        table, at = (words, r["at"]) if r["at"] < len(words.keys) else (pairs, r["at"] - len(words.keys))
        table.total[at] = r["n"]
    one = np.ones(1, np.uint32).tobytes()
    return words, pairs, [("counts", 0, 0, 0, None, pair_word[i:i + 1].tobytes(), one, _short(pair_before[i:i + 1]).tobytes(),
                           pairs.total[i:i + 1].astype(np.uint64).tobytes()) for i in np.flatnonzero(pairs.total)]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64(),
             "boolean": pa.bool_()}
    names, types = zip(*(f.split() for f in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[t]) for i, t in enumerate(types)], list(names))


def _pack(words: list[np.ndarray], ids: np.ndarray, trained: np.ndarray, parts: int, chunk: int,
          frequent: tuple[Frequent, Frequent]) -> pa.RecordBatch:
    """All pairs of a chunk of documents, those to learn from first, by range of the second word."""
    word, before, size = _tokens(words)
    order = np.argsort(~trained, kind="stable")
    number = np.empty(len(order), np.uint16)
    number[order] = np.arange(len(order))
    doc = np.repeat(number, size)
    by = np.lexsort((before, word))
    word, before, doc = word[by], before[by], doc[by]
    pair = _firsts(word, before)
    uses = np.diff(np.append(pair, len(word))).astype(np.uint32)
    pair_word, pair_before = word[pair], before[pair]
    place, salt = _part(pair_word, parts), int(mix(np.array([chunk], np.uint64))[0] >> np.uint64(32))
    if len(frequent[0].keys):
        joint = _joint(pair_word, pair_before)
        place += (joint >> np.uint64(32)).astype(np.int64) % frequent[0].find(pair_word, frequent[0].ranges, 1)
        place = (place + salt % frequent[1].find(joint, frequent[1].ranges, 1)) % parts
        by = np.argsort(place, kind="stable")
        begin, uses = pair[by], uses[by]
        pair = np.cumsum(uses, dtype=np.int64) - uses
        doc = doc[np.repeat(begin - pair, uses) + np.arange(len(doc))]
        place, pair_word, pair_before = place[by], pair_word[by], pair_before[by]
    bounds = np.searchsorted(place, np.arange(parts + 1))
    filled = np.flatnonzero(np.diff(bounds))
    names = {int(filled[salt % len(filled)]): ids[order].tobytes()}
    rows = []
    for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            first = _firsts(pair_word[a:b])
            stop = pair[b] if b < len(pair) else len(doc)
            rows.append((part, chunk, int(trained.sum()), names.get(part), pair_word[a:b][first].tobytes(),
                         np.diff(np.append(first, b - a)).astype(np.uint32).tobytes(), _short(pair_before[a:b]).tobytes(),
                         uses[a:b].tobytes(), doc[pair[a]:stop].tobytes()))
    return _batch(rows, _PAIRS)


def _count(table: pa.Table, frequent: tuple[Frequent, Frequent]) -> pa.Table:
    """Pair counts of one range of words, and what its tokens add to each document."""
    return_memory()
    rows = table.to_pylist()
    part = rows[0]["part"]
    word = np.concatenate([np.repeat(np.frombuffer(r["words"], np.uint64), np.frombuffer(r["pairs"], np.uint32)) for r in rows])
    before = np.concatenate([_long(r["befores"]) for r in rows])
    seen = []
    for r in rows:
        uses = np.frombuffer(r["uses"], np.uint32).astype(np.int64)
        seen.append(np.add.reduceat(np.frombuffer(r["docs"], np.uint16) < r["trained"], np.cumsum(uses) - uses, dtype=np.int64))
    seen = np.concatenate(seen)
    by = np.lexsort((before, word))
    word, before = word[by], before[by]
    pair, first = _firsts(word, before), _firsts(word)
    pair_count = np.add.reduceat(seen[by], pair)
    word_count = np.add.reduceat(seen[by], first)
    joint = _joint(word[pair], before[pair])
    pair_count = frequent[1].find(joint, frequent[1].total, pair_count)
    word_count = frequent[0].find(word[first], frequent[0].total, word_count)
    back = np.empty((2, len(by)), np.int64)
    back[0][by] = np.repeat(pair_count, np.diff(np.append(pair, len(by))))
    back[1][by] = np.repeat(word_count, np.diff(np.append(first, len(by))))
    known = (pair_count > 0) & (frequent[1].find(joint, frequent[1].ranges, 0) == 0)
    kept = word[pair][known]
    first = _firsts(kept) if len(kept) else np.zeros(0, np.int64)
    out = [("counts", part, 0, 0, None, kept[first].tobytes(),
            np.diff(np.append(first, len(kept))).astype(np.uint32).tobytes(),
            _short(before[pair][known]).tobytes(), pair_count[known].astype(np.uint32).tobytes())]
    del word, before, by, seen
    at, asked = 0, []
    for r in rows:
        uses = np.frombuffer(r["uses"], np.uint32)
        doc = np.frombuffer(r["docs"], np.uint16)
        per_word = np.frombuffer(r["pairs"], np.uint32)
        n_pair, n_word = (np.repeat(b[at:at + len(uses)], uses) for b in back)
        is_word = np.repeat(np.repeat(np.frombuffer(r["words"], np.uint64) != END, per_word), uses)
        base = np.log10(n_word + FLOOR)
        score = np.where(n_pair > RELIABLE, np.log10(np.maximum(n_pair, 1) - 0.5), np.where(n_pair == 0, base, 0))
        score -= np.where(is_word, np.log10(np.maximum(n_word, 1)), 0)
        present, doc = np.unique(doc, return_inverse=True)
        docs = len(present)
        counts = np.empty((_COUNTS, docs), np.uint32)
        counts[0] = np.bincount(doc, minlength=docs)
        counts[1] = np.bincount(doc[n_word > 0], minlength=docs)
        counts[2:] = np.bincount(doc + docs * np.minimum(n_pair, RELIABLE + 1), minlength=docs * (RELIABLE + 2)) \
            .reshape(-1, docs)[:RELIABLE + 1]
        logs = np.array([np.bincount(doc, x, docs) for x in (base, score)], np.float32)
        out.append(("sums", part, r["chunk"], r["trained"], r["ids"], present.tobytes(), counts.tobytes(), logs.tobytes(), None))
        new = n_pair == 0
        asked.append((np.repeat(_long(r["befores"]), uses)[new], present[doc[new]], np.full(new.sum(), r["chunk"])))
        at += len(uses)
    before, doc, chunk = map(np.concatenate, zip(*asked))
    out.append(("asked", part, 0, 0, None, _short(before).tobytes(), doc.tobytes(), chunk.tobytes(), None))
    return pa.Table.from_batches([_batch(out, _COUNTED)])


def discounted(frequency: np.ndarray) -> np.ndarray:
    """Discounted counts 0 to ``RELIABLE``, from how many pairs occur 0, 1, 2, ... ``RELIABLE`` + 1 times.

    Where too few pairs make the Good-Turing estimate leave (0, 1), half a
    count is taken off instead.
    """
    r = np.arange(1, RELIABLE + 1)
    half = np.concatenate(([0.0], r - 0.5))
    if (frequency[1:] == 0).any():
        return half
    spare = (RELIABLE + 1) * frequency[-1] / frequency[1]
    if spare >= 1:
        return half
    share = ((r + 1) * frequency[2:] / frequency[1:-1] / r - spare) / (1 - spare)
    return np.concatenate(([0.0], share * r)) if ((share > 0) & (share < 1)).all() else half


def backoff_scores(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows where ``train`` holds.

    Tokens are the words in lower case and one end; a null text has only the
    end.  Columns: key, trained, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (words alone, ``FLOOR`` added to each count) and
    score (the backoff model).  Words never seen in training count as one
    unknown word.  There is one row per row of ``docs``.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_ID)).alias("id"),
                       F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text"))
    total, texts = rows.agg(F.sum(F.octet_length("text")), F.count_if("train")).first()
    parts = (total or 0) // RANGE_BYTES + 4
    *frequent, frequent_pairs = _frequent(rows, total or 0, parts)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        chunk = TaskContext.get().partitionId() << 32
        words, ids, trained, n = [], [], [], 0
        for batch in (b.slice(at, READ_DOCS) for b in batches for at in range(0, len(b), READ_DOCS)):
            for begin, block in text_blocks(batch.column(2)):
                found, bounds = word_hashes(block)
                for row, (a, b) in enumerate(zip(bounds, bounds[1:]), begin):
                    words.append(found[a:b])
                ids.append(batch.column(0).slice(begin, len(block)).to_numpy())
                trained.append(batch.column(1).slice(begin, len(block)).to_numpy(zero_copy_only=False))
                n += len(found)
                if n >= CHUNK_WORDS or len(words) > CHUNK_DOCS - READ_DOCS:
                    yield _pack(words, np.concatenate(ids), np.concatenate(trained), parts, chunk, frequent)
                    chunk, words, ids, trained, n = chunk + 1, [], [], [], 0
        if words:
            yield _pack(words, np.concatenate(ids), np.concatenate(trained), parts, chunk, frequent)

    def count(table: pa.Table) -> pa.Table:
        return _count(table, frequent)

    counted = stored(rows.mapInArrow(pairs, _PAIRS).repartition(parts, "part").groupBy("part").applyInArrow(count, _COUNTED),
                     "pair-counts")
    if frequent_pairs:
        counted = counted.union(docs.sparkSession.createDataFrame(frequent_pairs, _COUNTED))
    counts = counted.where("kind = 'counts'")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, befores, n in zip(*batch.columns):
                n = _pair_counts(n.as_py(), befores.as_py())
                words = np.frombuffer(words.as_py(), np.uint64)
                rare = np.count_nonzero(frequent[0].find(words, frequent[0].ranges, 0) == 0)
                often = np.bincount(np.minimum(n, RELIABLE + 2), minlength=RELIABLE + 3)[:-1]
                yield pa.RecordBatch.from_arrays([pa.array([*range(len(often)), -1, -2]),
                                                  pa.array([*often, n.sum(), rare], pa.int64())], ["r", "n"])

    found = {r["r"]: r["n"] for r in counts.select("a", "c", "d").mapInArrow(frequencies, "r long, n long")
             .groupBy("r").agg(F.sum("n").alias("n")).collect()}
    tokens, vocabulary = found.get(-1, 0), found.get(-2, 0) + np.count_nonzero(frequent[0].total)
    less = discounted(np.array([found.get(r, 0) for r in range(RELIABLE + 2)], float))
    whole = tokens + FLOOR * (vocabulary + 1)

    def freed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per history of a range: its count, what discounts free, and the base counts of the words after it."""
        for batch in batches:
            for kind, chunk, ids, a, b, c, d in zip(*(col.to_pylist() for col in batch.columns)):
                before = _long(c if kind == "counts" else a)
                if not len(before):
                    continue
                by = np.argsort(before, kind="stable")
                before = before[by]
                if kind == "counts":
                    n, per_word = _pair_counts(d, c), np.frombuffer(b, np.uint32).astype(np.int64)
                    alone = np.add.reduceat(n, np.cumsum(per_word) - per_word)
                    alone = np.repeat(frequent[0].find(np.frombuffer(a, np.uint64), frequent[0].total, alone), per_word) + FLOOR
                    off = np.where(n > RELIABLE, 0.5, n - less[np.minimum(n, RELIABLE)])
                    first = _firsts(before)
                    columns = [np.add.reduceat(x[by], first).astype(t) for x, t in ((n, np.uint64), (off, np.float32), (alone, np.float64))]
                    before = before[first]
                else:
                    columns = [np.frombuffer(b, np.uint16)[by], np.frombuffer(c, np.int64)[by]]
                bounds = np.searchsorted(_part(before, parts), np.arange(parts + 1))
                yield _batch([(kind, p, chunk, 0, ids, _short(before[i:j]).tobytes(), *(x[i:j].tobytes() for x in columns),
                               *[None] * (3 - len(columns))) for p, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j], _COUNTED)

    def weigh(table: pa.Table) -> pa.Table:
        """Backoff weights of one range of histories, and what they add to the documents that asked."""
        rows = table.to_pylist()
        learned = [r for r in rows if r["kind"] == "counts"]
        before = np.concatenate([_long(r["a"]) for r in learned] or [np.zeros(0, np.uint64)])
        by = np.argsort(before, kind="stable")
        first = _firsts(before[by]) if len(by) else by
        n, off, alone = (np.add.reduceat(np.concatenate([np.frombuffer(r[c], t) for r in learned])[by].astype(float), first)
                         if len(by) else np.zeros(0) for c, t in (("b", np.uint64), ("c", np.float32), ("d", np.float64)))
        before = before[by][first]
        weight = np.log10(off / n) - np.log10(1 - alone / whole)
        out = [("weights", rows[0]["part"], 0, 0, None, _short(before).tobytes(), weight.astype(np.float32).tobytes(), None, None)]
        if len(before) and (asking := [r for r in rows if r["kind"] == "asked"]):
            asked = np.concatenate([_long(r["a"]) for r in asking])
            doc = np.concatenate([np.frombuffer(r["b"], np.uint16) for r in asking])
            chunk = np.concatenate([np.frombuffer(r["c"], np.int64) for r in asking])
            at = np.minimum(np.searchsorted(before, asked), len(before) - 1)
            hit = before[at] == asked
            add, doc, chunk = (weight + np.log10(n))[at[hit]], doc[hit], chunk[hit]
            by = np.lexsort((doc, chunk))
            add, doc, chunk = add[by], doc[by], chunk[by]
            first = _firsts(chunk, doc)
            if len(first):
                add, doc, chunk = np.add.reduceat(add, first), doc[first], chunk[first]
            bounds = np.append(_firsts(chunk), len(chunk))
            out += [("added", rows[0]["part"], int(chunk[i]), 0, None, doc[i:j].tobytes(), add[i:j].tobytes(), None, None)
                    for i, j in zip(bounds, bounds[1:])]
        return pa.Table.from_batches([_batch(out, _COUNTED)])

    weighed = stored(counted.where("kind <> 'sums'").select("kind", "chunk", "ids", "a", "b", "c", "d")
                     .mapInArrow(freed, _COUNTED)
                     .repartition(parts, "part").groupBy("part").applyInArrow(weigh, _COUNTED), "backoff-weights")
    result = "id long, trained boolean, n_tokens long, n_known long, base_score double, score double"

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = [r for r in rows if r["kind"] == "sums"]
        ids = np.frombuffer(next(r["ids"] for r in own if r["ids"]), np.int64)
        counts, logs = np.zeros((_COUNTS, len(ids)), np.int64), np.zeros((2, len(ids)))
        for r in own:
            docs = np.frombuffer(r["a"], np.uint16)
            counts[:, docs] += np.frombuffer(r["b"], np.uint32).reshape(_COUNTS, -1)
            logs[:, docs] += np.frombuffer(r["c"], np.float32).reshape(2, -1)
        score = logs[1] - counts[2] * np.log10(whole) + np.log10(less[1:]) @ counts[3:]
        score -= np.log10(max(texts, 1))
        for r in rows:
            if r["kind"] == "added":
                score[np.frombuffer(r["a"], np.uint16)] += np.frombuffer(r["b"])
        return pa.table([ids, np.arange(len(ids)) < own[0]["trained"], counts[0], counts[1],
                         logs[0] - counts[0] * np.log10(whole), score], names=[f.split()[0] for f in result.split(", ")])

    scores = (counted.where("kind = 'sums'").union(weighed.where("kind = 'added'"))
              .groupBy("chunk").applyInArrow(add_up, result))
    return scores.select(F.when(F.col("id") != _NO_ID, F.col("id")).alias(key), "trained", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
