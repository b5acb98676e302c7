"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges.  Where both end a token at the
same byte, a group ends; two tokens are linked where their ranges overlap.
The two lists of token ends of a block of texts are merged by merge paths:
binary searches on evenly spaced diagonals cut the merge into pieces of equal
work, each piece finds its links alone, and groups that cross a cut are put
together from the group ends that the pieces found.

A link counts for a pair of ids once per document.  The most frequent pairs, a
list of fixed length, go to every task; the rest are joined.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from motionscope.llm.pieces import BYTE, MARK, PieceModel
from motionscope.llm.tables import stored
from motionscope.llm.words import return_memory, text_blocks

BLOCK_BYTES = 4 << 20
PIECE_ENDS = 1 << 18  # token ends merged in one piece
CACHED_WORDS = 400_000  # distinct words whose tokens a task keeps
COMMON_PAIRS = 1_000_000  # pairs of ids whose counts are sent to every task

# Texts in which a space touches other white space, the ends of the text or the mark are encoded whole.
_WHOLE = rf"^ | $|^$|{MARK}|[\x09-\x0D\x1C-\x20\x{{85}}\p{{Z}}] | [\x09-\x0D\x1C-\x20\x{{85}}\p{{Z}}]"


def merge_path_cuts(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two ascending arrays so that the parts merge alone, ``step`` items each; equal items of a go first."""
    diagonals = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        at_a = a[np.minimum(middle, len(a) - 1)]
        take = open_ & (at_a <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low = np.where(take, middle + 1, low)
        high = np.where(open_ & ~take, middle, high)
    return low, diagonals - low


def piece_links(a: np.ndarray, b: np.ndarray, cut: tuple[int, int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of one piece as token numbers of a and of b in text order, and the ends that both share.

    ``cut`` holds the piece's bounds in ``a`` and in ``b``.  Every distinct end
    closes one overlap: that of the two tokens which hold the byte before it.
    """
    a0, a1, b0, b1 = cut
    ends_a, ends_b = a[a0:a1], b[b0:b1]
    over_b = b0 + np.searchsorted(ends_b, ends_a)
    over_a = a0 + np.searchsorted(ends_a, ends_b)
    # An end of b equals one of a in this piece or the last one before it.
    shared = a[np.minimum(over_a, len(a) - 1)] == ends_b
    if a0:
        shared |= ends_b == a[a0 - 1]
    own = np.flatnonzero(~shared)
    links_a = np.concatenate((np.arange(a0, a1), over_a[own]))
    links_b = np.concatenate((over_b, b0 + own))
    order = np.lexsort((links_b, links_a))
    return links_a[order], links_b[order], ends_b[shared]


def align_ends(a: np.ndarray, b: np.ndarray, step: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links between tokens ending at ``a`` and at ``b``, and the ends of all groups, piece by piece."""
    cuts_a, cuts_b = merge_path_cuts(a, b, step)
    pieces = [piece_links(a, b, cut) for cut in zip(cuts_a[:-1], cuts_a[1:], cuts_b[:-1], cuts_b[1:])]
    if not pieces:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*pieces))


def _byte_level() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [x for x in range(256) if x not in visible]
    return {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(hidden)}


class _Side:
    """One tokenizer's ids of whole units, and the bytes behind each id."""

    def __init__(self, encode, table: list[bytes]):
        self.encode = encode
        self.bytes = pa.array(table, pa.large_binary())
        self.length = np.array([len(x) for x in table], np.int64)

    def __call__(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in one array, and how many each has; none where their bytes differ from the unit's."""
        found = self.encode(units)
        size = np.array([len(x) for x in found], np.int64)
        flat = np.fromiter((i for x in found for i in x), np.int64, int(size.sum()))
        same = np.array([spelled == f" {unit}".encode() for spelled, unit in zip(self._spelled(flat, size), units)], bool)
        return flat[np.repeat(same, size)], np.where(same, size, -1)

    def _spelled(self, flat: np.ndarray, size: np.ndarray) -> Iterator[bytes]:
        if not len(flat):
            yield from [b""] * len(size)
            return
        spelled = self.bytes.take(pa.array(flat))
        offsets = np.concatenate(([0], np.cumsum(size)))
        ends = np.frombuffer(spelled.buffers()[1], np.int64)[:len(flat) + 1]
        data = spelled.buffers()[2].to_pybytes()
        for low, high in zip(ends[offsets[:-1]].tolist(), ends[offsets[1:]].tolist()):
            yield data[low:high]


def _byte_side(content: str) -> _Side:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    known = _byte_level()
    table = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        table[i] = bytes(known[c] for c in token) if all(c in known for c in token) else token.encode()
    return _Side(lambda units: [e.ids for e in tokenizer.encode_batch_fast([f" {u}" for u in units],
                                                                         add_special_tokens=False)], table)


def _piece_side(model: bytes) -> _Side:
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(MARK, " ").encode()
             for p, _, kind in PieceModel.parse(model).pieces]
    return _Side(lambda units: own.encode(units, num_threads=1), table)


class BlockAligner:
    """Encodes blocks of texts with both tokenizers and aligns their tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.sides = [_byte_side(byte_tokenizer), _piece_side(piece_model)]
        self.apart = PieceModel.parse(piece_model).words_apart()
        self.pairs = len(self.sides[1].length)  # a pair of ids is a * pairs + b
        most = max(len(s.length) for s in self.sides)
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], pa.large_string())
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
        self.size = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]

    def _learn(self, words: list[str]) -> np.ndarray:
        """Numbers of words in the kept lists, after encoding the new ones."""
        if len(self.known) + len(words) > CACHED_WORDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            for k, side in enumerate(self.sides):
                flat, size = side(new)
                self.flat[k] = [np.concatenate((*self.flat[k], flat))]
                self.size[k] = [np.concatenate((*self.size[k], size))]
        return np.fromiter((self.known[w] for w in words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per tokenizer the ids of all texts and each text's bounds in them; texts that don't agree have none."""
        whole = pc.match_substring_regex(texts, _WHOLE) if self.apart else pa.array([True] * len(texts))
        whole = whole.to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        coded = split.flatten().dictionary_encode()
        units = self._learn(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        rest = np.flatnonzero(whole & (pc.binary_length(texts).to_numpy() > 0))
        rest_texts = texts.take(pa.array(rest)).to_pylist()
        found, agree = [], np.ones(len(texts), bool)
        for k, side in enumerate(self.sides):
            flat, size = self.flat[k][0], self.size[k][0]
            used = np.maximum(size, 0)
            first = np.cumsum(used) - used
            count = used[units]
            ends = np.concatenate(([0], np.cumsum(count)))
            ids = flat[np.arange(ends[-1]) + np.repeat(first[units] - ends[:-1], count)]
            bad = np.concatenate(([0], np.cumsum(size[units] < 0)))
            agree &= whole | (bad[bounds[1:]] == bad[bounds[:-1]])
            sizes = np.diff(ends[bounds])
            sizes[whole] = 0
            ids = ids[np.repeat(~whole, np.diff(ends[bounds]))]
            if len(rest):
                whole_ids, whole_size = side(rest_texts)
                agree[rest] &= whole_size >= 0
                at = np.concatenate(([0], np.cumsum(sizes)))[rest]
                whole_size = np.maximum(whole_size, 0)
                ids = np.insert(ids, np.repeat(at, whole_size), whole_ids)
                sizes[rest] = whole_size
            found.append((ids, sizes))
        out = []
        for ids, sizes in found:
            ids = ids[np.repeat(agree, sizes)]
            out.append((ids, np.concatenate(([0], np.cumsum(np.where(agree, sizes, 0))))))
        return out

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        (ids_a, rows_a), (ids_b, rows_b) = self.encode(texts)
        ends_a, ends_b = (np.cumsum(side.length[ids]) for side, ids in zip(self.sides, (ids_a, ids_b)))
        links_a, links_b, groups = align_ends(ends_a, ends_b)
        row = np.searchsorted(rows_a, links_a, "right") - 1
        sums = [np.diff(rows_a), np.diff(rows_b), np.zeros(len(texts), np.int64), np.bincount(row, minlength=len(texts))]
        text = self._groups(ids_a, ends_a, ids_b, ends_b, groups)
        row_ends = np.concatenate(([0], ends_a))[rows_a]
        sums[2] = np.diff(np.searchsorted(groups, row_ends, "right"))
        digests = [hashlib.sha256(text[0][low:high - 1]).hexdigest() if high > low else ""
                   for low, high in zip(text[1][rows_a + rows_b][:-1].tolist(), text[1][rows_a + rows_b][1:].tolist())]
        many = len(self.sides[0].length) * self.pairs
        pair, times = np.unique(row * many + ids_a[links_a] * self.pairs + ids_b[links_b], return_counts=True)
        at = np.searchsorted(pair, np.arange(len(texts) + 1) * many)
        lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x)) for x in
                 (pair % many, times.astype(np.int32))]
        return dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, sums))) | {
            "groups_sha256": pa.array(digests, pa.string()), "_pairs": lists[0], "_times": lists[1]}

    def _groups(self, ids_a, ends_a, ids_b, ends_b, groups) -> tuple[bytes, np.ndarray]:
        """All groups written as ``a1,a2|b1;``, and where each token's text begins in them, in that order."""
        group_a, group_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
        last_a, last_b = groups[group_a] == ends_a, groups[group_b] == ends_b
        token = np.empty(len(ids_a) + len(ids_b), np.int64)
        token[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = ids_a + self.most * last_a
        token[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = ids_b + 2 * self.most * last_b
        if not len(token):
            return b"", np.zeros(1, np.int64)
        text = self.written.take(pa.array(token))
        return text.buffers()[2].to_pybytes(), np.frombuffer(text.buffers()[1], np.int64)[:len(token) + 1]


_FOUND = [("n_a", T.LongType()), ("n_b", T.LongType()), ("n_groups", T.LongType()), ("n_links", T.LongType()),
          ("groups_sha256", T.StringType()), ("_pairs", T.ArrayType(T.LongType())), ("_times", T.ArrayType(T.IntegerType()))]


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, key: str = "doc_id",
                     text: str = "text", common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers lie over each text: one row per row of ``docs``, with its key.

    ``byte_tokenizer`` is the content of a byte-level tokenizer's JSON file and
    ``piece_model`` that of a SentencePiece model.  Both read the text after
    one space; special tokens' names are plain text.  Columns: ``n_a``, ``n_b``
    tokens, ``n_groups``, ``n_links``; ``groups_sha256``, the digest of all
    groups written as ``a1,a2|b1;a3|b2,b3``; ``n_best``, links whose pair of
    ids is found in as many documents as any other pair of its first id; and
    ``count_sum``, the sum of those document counts over all links.

    Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have zeros and an empty digest.  Repeated rows count as documents of
    their own.  ``common_pairs`` changes the work, not the result.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_tokenizer, piece_model))
    schema = T.StructType([T.StructField("_row", T.LongType()), T.StructField("_key", docs.schema[key].dataType),
                           *(T.StructField(name, kind) for name, kind in _FOUND)])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        aligner, row = BlockAligner(*shared.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, block in text_blocks(batch.column(1), BLOCK_BYTES):
                found = aligner(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(block))), batch.column(0).slice(start, len(block)), *found.values()],
                    ["_row", "_key", *found])
                row += len(block)

    aligned = stored(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(align, schema), "aligned")
    counts = stored(aligned.select(F.explode("_pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")),
                    "pair-counts")
    pairs = len(PieceModel.parse(piece_model).pieces)
    best = counts.groupBy(F.expr(f"pair div {pairs}").alias("a")).agg(F.max("docs").alias("docs")).toArrow()
    level = F.floor(F.log2("docs") * 16)
    common, total = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > common_pairs:
            break
        common = row["level"]
    common = counts.where(level >= common if common is not None else F.lit(False)).toArrow().sort_by("pair")
    tables = [t.column(c).to_numpy() for t in (best.sort_by("a"), common) for c in t.column_names]
    sent = spark.sparkContext.broadcast(tables)
    weighed = T.StructType([*(f for f in schema if f.name not in ("_pairs", "_times")),
                            T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()),
                            T.StructField("_pairs", T.ArrayType(T.LongType())),
                            T.StructField("_times", T.ArrayType(T.IntegerType())),
                            T.StructField("_best", T.ArrayType(T.LongType()))])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_ids, most, known, docs_of = sent.value
        for batch in batches:
            links, rows = batch.column("_pairs"), len(batch)
            pair, times = links.flatten().to_numpy(), batch.column("_times").flatten().to_numpy()
            row = np.repeat(np.arange(rows), pc.list_value_length(links).to_numpy())
            top = most[np.searchsorted(first_ids, pair // pairs)] if len(pair) else pair
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            count = docs_of[at[hit]]
            sums = []
            for value in ((count == top[hit]) * times[hit], count * times[hit]):
                total = np.concatenate(([0], np.cumsum(value, dtype=np.int64)))
                sums.append(np.diff(total[np.searchsorted(row[hit], np.arange(rows + 1))]))
            bounds = pa.array(np.searchsorted(row[~hit], np.arange(rows + 1)), pa.int32())
            rest = [pa.ListArray.from_arrays(bounds, pa.array(x[~hit])) for x in (pair, times, top)]
            kept = [batch.column(f.name) for f in weighed.fields[:-5]]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), *rest], weighed.names)

    found = aligned.mapInArrow(weigh, weighed)
    if total > common_pairs:
        found = stored(found, "weighed")
        rare = found.select("_row", F.explode(F.arrays_zip("_pairs", "_times", "_best")).alias("p")) \
            .select("_row", F.col("p._pairs").alias("pair"), F.col("p._times").alias("times"), F.col("p._best").alias("top"))
        more = rare.join(counts, "pair").groupBy("_row").agg(
            F.sum(F.when(F.col("docs") == F.col("top"), F.col("times")).otherwise(0)).alias("_n"),
            F.sum(F.col("docs") * F.col("times")).alias("_sum"))
        found = found.join(more, "_row", "left") \
            .withColumn("n_best", F.col("n_best") + F.coalesce("_n", F.lit(0))) \
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("_sum", F.lit(0)))
    return found.select(F.col("_key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        "groups_sha256")
