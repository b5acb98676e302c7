"""Phrases whose words belong together, mined from all texts of each language.

Word sequences are counted in a burst trie: a shallow trie over word ids whose
leaves are hash containers.  A full container bursts into one per next word's
lowest bits, and when the trie holds too much, whole subtrees leave it as
sorted runs.  Runs are merged per partition of phrase prefixes.  The prefixes of
very frequent words are one or two words longer, so no partition grows with them.

A phrase can't be more frequent than its words and word pairs, so only those
that reach the least count enter the trie.  A bit filter of fixed length tells
them; the few others that it lets pass are dropped when runs are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionscope.llm.rolling import ByteHashes, byte_values, cut_ranges
from motionscope.llm.tables import even_keys, stored
from motionscope.llm.words import mix, return_memory, text_blocks

LONGEST = 4  # words in a phrase
FILTER_BITS = 27  # the filter of frequent words and word pairs has two to this power bits
PART_WORDS = 1 << 21  # words of text for each partition of prefixes
FREQUENT_WORDS = 1000  # a word above this share of all words has longer prefixes
BURST_ROWS, TRIE_ROWS = 1 << 16, 1 << 20
PENDING_WORDS = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = byte_values()
_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_BETWEEN = _BREAK | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))


def _language_id(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest())


class _Words:
    """The words of a block of texts: ids that differ between languages, and the piece each belongs to."""

    def __init__(self, texts: pa.Array, languages: np.ndarray, powers: dict):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        bounds = offsets - offsets[0]
        self.data = _LOWER[data]
        inside = ~_BETWEEN[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before, after = np.concatenate(([False], inside)), np.append(inside, False)
        self.start = np.flatnonzero(after & (~before | edge))
        self.end = np.flatnonzero(before & (~after | edge))
        self.row = np.searchsorted(bounds, self.start, "right") - 1
        self.piece = np.cumsum(_BREAK[data])[self.start] + self.row if len(data) else self.start
        self.id = mix(ByteHashes(self.data, _VALUES, powers)(self.start, self.end) + languages[self.row])


def _language_ids(languages: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    coded = languages.dictionary_encode()
    ids = np.array([_language_id(x) for x in coded.dictionary.to_pylist()], np.uint64)
    return coded.dictionary, coded.indices.to_numpy(), ids


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their ids and counts per language; the word '' counts all words of its language."""
    return_memory()
    powers: dict = {}
    pending: list[pa.Table] = []

    def flush() -> list[pa.RecordBatch]:
        table = pa.concat_tables(pending).group_by(["lang", "id", "word"]).aggregate([("n", "sum")])
        pending.clear()
        return table.rename_columns(["lang", "id", "word", "n"]).to_batches()

    for batch in batches:
        names, codes, ids = _language_ids(batch.column(0))
        for first, block in text_blocks(batch.column(1)):
            code = codes[first:first + len(block)]
            words = _Words(block, ids[code], powers)
            found, at, n = np.unique(words.id, return_index=True, return_counts=True)
            spelled, ends = cut_ranges(words.data, words.start[at], words.end[at])
            total = np.bincount(code[words.row], minlength=len(names))
            pending.append(pa.table({
                "lang": pa.concat_arrays([names.take(pa.array(code[words.row[at]])), names]),
                "id": np.concatenate((found.view(np.int64), np.zeros(len(names), np.int64))),
                "word": pa.concat_arrays([pa.StringArray.from_buffers(
                    len(at), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(spelled)), pa.array([""] * len(names))]),
                "n": np.concatenate((n, total))}))
            if sum(map(len, pending)) > PENDING_WORDS:
                yield from flush()
    if pending:
        yield from flush()


def _phrase_ids(rows: np.ndarray, words: int) -> np.ndarray:
    """One 64-bit id for the first ``words`` words of each row."""
    out = np.full(len(rows), words, np.uint64)
    for k in range(words):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + rows[:, k])
    return out


def _add_up(rows: np.ndarray, counts: np.ndarray, words: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """Rows that differ in their first ``words`` words, with the sum of their counts."""
    _, at, group = np.unique(_phrase_ids(rows, words), return_index=True, return_inverse=True)
    return rows[at], np.bincount(group, counts, len(at)).astype(np.int64)


def _add_up_ids(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of several lists in order, each once, with the sum of their counts."""
    ids, counts = (np.concatenate(x) for x in zip(*counted))
    order = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.concatenate((np.ones(min(len(ids), 1), bool), np.diff(ids[order]) != 0)))
    return ids[order][first], np.add.reduceat(counts[order], first) if len(first) else counts


def _mark(known: np.ndarray, ids: DataFrame) -> None:
    """Set the filter's bits for a table of ids; what reaches the driver has the filter's fixed length."""
    slot = F.col("id").bitwiseAND((1 << FILTER_BITS) - 1)
    for row in ids.groupBy(F.shiftright(slot, 15).alias("at")) \
            .agg(F.bitmap_construct_agg(slot.bitwiseAND(32767)).alias("bits")).toLocalIterator():
        known[row["at"] * 4096:(row["at"] + 1) * 4096] |= np.frombuffer(row["bits"], np.uint8)


class BurstTrie:
    """Counts of word sequences, kept in containers that burst by the next word when they are full."""

    def __init__(self, level: int = 0):
        self.level, self.size = level, 0
        self.children: list[BurstTrie] = []
        self.held: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, rows: np.ndarray, counts: np.ndarray) -> None:
        if self.children:
            digit = (rows[:, self.level] & np.uint64(15)).astype(np.uint8)
            order = np.argsort(digit, kind="stable")
            bounds = np.searchsorted(digit[order], np.arange(17))
            for child, low, high in zip(self.children, bounds[:-1], bounds[1:]):
                if high > low:
                    child.add(rows[order[low:high]], counts[order[low:high]])
            self.size = sum(c.size for c in self.children)
            return
        self.held.append((rows, counts))
        self.size += len(rows)
        if self.size > BURST_ROWS:
            rows, counts = self.take()
            self.held, self.size = [(rows, counts)], len(rows)
            if self.size > BURST_ROWS // 2 and self.level < LONGEST:
                self.held, self.children = [], [BurstTrie(self.level + 1) for _ in range(16)]
                self.add(rows, counts)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """Empty the subtree and return its rows, each once, with their counts."""
        parts = [c.take() for c in self.children if c.size] or self.held
        self.held, self.children, self.size = [], [], 0
        rows, counts = (np.concatenate(x) for x in zip(*parts))
        return _add_up(rows, counts)

    def spill(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take the largest subtrees out until at most ``most`` rows are left."""
        while self.size > most:
            largest = max(self.children, key=lambda c: c.size, default=self)
            yield largest.take()
            self.size = sum(c.size for c in self.children)


def _pass(known: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = ids & np.uint64((1 << FILTER_BITS) - 1)
    return (known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _pairs(words: _Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a known word is followed by another one in its piece, and the ids of these pairs."""
    fits = _pass(known, words.id)
    at = np.flatnonzero(fits[:-1] & fits[1:] & (words.piece[1:] == words.piece[:-1]))
    return at, _phrase_ids(np.stack((words.id[at], words.id[at + 1]), axis=1), 2)


def _sequences(words: _Words, known: np.ndarray) -> np.ndarray:
    """From each word on the next ones, up to four, as long as all pairs are known; 0 where none follows."""
    at, pairs = _pairs(words, known)
    joined = np.zeros(len(words.id) + LONGEST, bool)
    joined[at[_pass(known, pairs)]] = True
    first = np.flatnonzero(joined)
    rows = np.zeros((len(first), LONGEST), np.uint64)
    rows[:, 0] = words.id[first]
    fits = np.ones(len(first), bool)
    for k in range(1, LONGEST):
        fits &= joined[first + k - 1]
        rows[fits, k] = words.id[first[fits] + k]
    return rows


def _prefixes(rows: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Ids of the first two words; of three or four where all words before the last one are very frequent."""
    often = np.isin(rows, frequent)
    out = _phrase_ids(rows, 2)
    for k in (3, 4):
        deeper = np.flatnonzero(often[:, :k - 1].all(axis=1))
        out[deeper] = _phrase_ids(rows[deeper], k)
    return out


def _narrow(values: np.ndarray) -> bytes:
    """Numbers from 0 on in the fewest bytes each, after one byte that tells how many."""
    size = next(n for n in (1, 2, 4, 8) if not len(values) or values.max() < 1 << 8 * n)
    return bytes([size]) + values.astype(f"u{size}").tobytes()


def _widen(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside_percent: int = 80, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """The phrases of two to four words that hold together best, ``top`` per language.

    Texts are cut into pieces at . , ; : ! ? and line ends, and those into words
    at spaces and tabs; A-Z count as a-z.  A phrase needs ``least`` occurrences
    within pieces.  Cut after its first k words, it scores 2,000,000 times its
    count over the sum of the counts of both parts, rounded down; the lowest
    score of all cuts counts, with the smallest k on ties.  A phrase goes if
    a longer one that holds it reaches ``inside_percent`` of its count.

    Columns: lang, rank, phrase, a, l, r (counts of the phrase and of its two
    parts), n (words of the language), score; ordered by score, a and phrase.
    Null texts count as empty, a null language as ``und``; repeated rows count
    again.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    words = stored(rows.mapInArrow(_count_words, "lang string, id long, word string, n long")
                   .groupBy("lang", "id", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("id") == 0)),
                   "words")
    sizes = words.where("id = 0").select("lang", "n")
    words = words.where("id <> 0")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    parts = total // PART_WORDS + 4
    share = total // max(FREQUENT_WORDS, min(parts, 100 * FREQUENT_WORDS))
    frequent = np.array([r.id for r in words.where(F.col("n") > share).select("id").collect()], np.int64).view(np.uint64)
    known = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    _mark(known, words.select("id"))
    shared_words = spark.sparkContext.broadcast(known)
    keys = even_keys(spark, parts)

    def part_of(ids: np.ndarray) -> np.ndarray:
        return (ids >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        powers: dict = {}
        held, size = [], 0

        def write() -> pa.RecordBatch:
            pairs, n = _add_up_ids(held)
            held.clear()
            part = part_of(pairs).astype(np.int64)
            bounds = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
            low = pairs.astype(np.uint32)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys[part[bounds[:-1]]]),
                 *(pa.array([f(x[i:j]) for i, j in zip(bounds[:-1], bounds[1:])], pa.binary())
                   for f, x in ((np.ndarray.tobytes, low), (_narrow, n)))], ["part", "pairs", "counts"])

        for batch in batches:
            _, codes, ids = _language_ids(batch.column(0))
            for first, block in text_blocks(batch.column(1)):
                found = _pairs(_Words(block, ids[codes[first:first + len(block)]], powers), shared_words.value)[1]
                held.append(np.unique(found, return_counts=True))
                size += len(held[-1][0])
                if size > 2 * TRIE_ROWS:
                    yield write()
                    size = 0
        if size:
            yield write()

    def frequent_pairs(table: pa.Table) -> pa.Table:
        """Pairs that reach the least count; the lower half of an id tells pairs of one part apart, or adds them up."""
        return_memory()
        pairs, n = _add_up_ids([(np.frombuffer(p, np.uint32), _widen(c)) for p, c in
                                zip(table.column("pairs").to_pylist(), table.column("counts").to_pylist())])
        return pa.table({"id": pairs[n >= least].astype(np.int64)})

    _mark(known, rows.mapInArrow(count_pairs, "part int, pairs binary, counts binary")
          .repartition(parts, "part").groupBy("part").applyInArrow(frequent_pairs, "id long"))
    shared = spark.sparkContext.broadcast((known, frequent))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        known, frequent = shared.value
        powers: dict = {}
        trie = BurstTrie()

        def write(rows: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            prefix = _prefixes(rows, frequent)
            order = np.argsort(prefix)
            part = part_of(prefix[order]).astype(np.int64)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            out = []
            for at in np.split(order, first[1:]):
                ids, place = np.unique(rows[at], return_inverse=True)
                out.append((ids.tobytes(), _narrow(place.ravel()), _narrow(counts[at])))
            return pa.RecordBatch.from_arrays([pa.array(keys[part[first]]), *(pa.array(x, pa.binary()) for x in zip(*out))],
                                              ["part", "ids", "place", "counts"])

        for batch in batches:
            _, codes, ids = _language_ids(batch.column(0))
            for first, block in text_blocks(batch.column(1)):
                found = _sequences(_Words(block, ids[codes[first:first + len(block)]], powers), known)
                if len(found):
                    trie.add(*_add_up(found, np.ones(len(found), np.int64)))
                for run in trie.spill(TRIE_ROWS):
                    yield write(*run)
        for run in trie.spill(0):
            yield write(*run)

    def merge(table: pa.Table) -> pa.Table:
        return_memory()
        frequent, read = shared.value[1], []
        for ids, place, counts in zip(*(table.column(c).to_pylist() for c in ("ids", "place", "counts"))):
            read.append((np.frombuffer(ids, np.uint64)[_widen(place)].reshape(-1, LONGEST), _widen(counts)))
        rows, counts = _add_up(*(np.concatenate(x) for x in zip(*read)))
        phrases, sums = [], []
        for size in range(LONGEST, 1, -1):
            long_enough = rows[:, size - 1] != 0
            found, n = _add_up(rows[long_enough], counts[long_enough], size)
            # Phrases of very frequent words only may go on in other partitions.
            keep = (n >= least) | (np.isin(found[:, :size], frequent).all(axis=1) & (size < LONGEST))
            phrases += [pa.array(found[keep, :size].view(np.int64).tolist(), pa.list_(pa.int64()))]
            sums.append(n[keep])
        return pa.table({"words": pa.concat_arrays(phrases), "a": np.concatenate(sums)})

    phrases = stored(rows.mapInArrow(runs, "part int, ids binary, place binary, counts binary")
                     .repartition(parts, "part").groupBy("part").applyInArrow(merge, "words array<long>, a long")
                     .groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= least), "phrases")
    return _ranked(phrases, words, sizes, top, inside_percent)


def _ranked(phrases: DataFrame, words: DataFrame, sizes: DataFrame, top: int, inside_percent: int) -> DataFrame:
    """Score, thin out and rank phrases given as arrays of word ids."""
    wide = "decimal(20,0)"
    known = phrases.select("words", F.col("a").alias("n"), F.lit(None).cast("string").alias("lang")) \
        .union(words.select(F.array("id"), "n", "lang"))
    cuts = phrases.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    left = known.select(F.col("words").alias("_left"), F.col("n").alias("l"), "lang")
    right = known.select(F.col("words").alias("_right"), F.col("n").alias("r"))
    scored = cuts.withColumn("_left", F.expr("slice(words, 1, k)")).withColumn("_right", F.expr("slice(words, k + 1, 9)")) \
        .join(left, "_left").join(right, "_right") \
        .withColumn("score", F.expr(f"cast(2000000 * cast(a as {wide}) div (cast(l as {wide}) + r) as long)")) \
        .groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max("lang").alias("lang"))
    inner = phrases.where(F.size("words") > 2) \
        .select("a", F.explode(F.expr("flatten(transform(sequence(2, size(words) - 1), n -> "
                                      "transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"))
                .alias("words")).groupBy("words").agg(F.max("a").alias("_longer"))
    held = scored.join(inner, "words", "left") \
        .where(F.expr(f"_longer is null or 100 * cast(_longer as {wide}) < {inside_percent} * cast(a as {wide})")) \
        .select("words", "lang", "a", "cut.l", "cut.r", "cut.score")
    # The best of each share of a language first, so that no task ranks a whole one.
    best = [F.desc("score"), F.desc("a")]
    for keys in (["lang", F.pmod(F.xxhash64("words"), F.lit(64))], ["lang"]):
        held = held.withColumn("_place", F.rank().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("_place") <= top)
    held = stored(held.drop("_place"), "best-phrases")
    spelled = held.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id") \
        .groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("w")) \
        .select("words", F.array_join("w.word", " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(*best, "phrase")
    return held.join(spelled, "words").join(sizes, "lang") \
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
