"""Encoding and decoding with SentencePiece models, run by the tokenizers library.

The model file is parsed and rebuilt as a tokenizers pipeline: its normaliser,
the white space marker, unigram scores or merge order, and the fallback to
bytes.  Pieces never join a word with the next one, so a block of texts is
encoded as its distinct words, several threads at a time, and the ids are put
back in place.  Every encoding is compared with SentencePiece's own and
decoded again.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from motionscope.llm.words import return_memory, text_blocks

MARK = "▁"  # stands for a space in pieces
BLOCK_BYTES = 16 << 20

# Field numbers of the model file and the values of its piece and model types.
PIECE, TRAINER, NORMALISER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
MODEL_TYPE, BYTE_FALLBACK, UNIGRAM, BPE = 3, 35, 1, 2
CHARSMAP, ADD_PREFIX, STRIP_SPACES = 2, 3, 4


def _fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Field numbers and values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        value = data[at:at + size]
        at += size
        yield tag >> 3, struct.unpack("<f", value)[0] if kind == 5 else value


@dataclass
class PieceModel:
    """What a SentencePiece model file holds."""

    pieces: list[tuple[str, float, int]]  # text, score, type
    kind: int
    byte_fallback: bool
    charsmap: bytes
    add_prefix: bool
    strip_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        pieces, trainer, normaliser = [], {}, {}
        for field, value in _fields(data):
            if field == PIECE:
                piece = dict(_fields(value))
                pieces.append((piece[PIECE_TEXT].decode(), piece.get(PIECE_SCORE, 0.0), piece.get(PIECE_TYPE, NORMAL)))
            elif field == TRAINER:
                trainer = dict(_fields(value))
            elif field == NORMALISER:
                normaliser = dict(_fields(value))
        return cls(pieces, trainer.get(MODEL_TYPE, UNIGRAM), bool(trainer.get(BYTE_FALLBACK, 0)),
                   normaliser.get(CHARSMAP, b""), bool(normaliser.get(ADD_PREFIX, 1)),
                   bool(normaliser.get(STRIP_SPACES, 1)))

    def words_apart(self) -> bool:
        """Whether texts can be cut before each space without changing their ids."""
        return self.add_prefix and not self.charsmap and not self.strip_spaces \
            and not any(re.search(f"[^{MARK}]{MARK}", p) or kind == USER_DEFINED for p, _, kind in self.pieces)

    def tokenizer(self) -> Tokenizer:
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        if self.kind == UNIGRAM:
            model = models.Unigram([p[:2] for p in self.pieces], unknown, self.byte_fallback)
        elif self.kind == BPE:
            model = models.BPE({p: i for i, (p, _, _) in enumerate(self.pieces)}, self._merges(),
                               unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            raise ValueError(f"models of type {self.kind} are not supported")
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.strip_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(MARK)] if self.add_prefix else []
        out = Tokenizer(model)
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                         *[decoders.Strip(" ", 1, 0)] * self.add_prefix])
        return out

    def _merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces that join to a piece, best score first."""
        known = {p: i for i, (p, _, _) in enumerate(self.pieces)}
        pairs = [(-score, i, known[p[:k]], p[:k], p[k:]) for i, (p, score, kind) in enumerate(self.pieces)
                 if kind == NORMAL for k in range(1, len(p)) if p[:k] in known and p[k:] in known]
        return [pair[3:] for pair in sorted(pairs)]


class BlockEncoder:
    """Encodes blocks of texts in one Spark task."""

    def __init__(self, data: bytes, threads: int):
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        model = PieceModel.parse(data)
        self.apart, self.tokenizer = model.words_apart(), model.tokenizer()
        self.own = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.threads = threads

    def texts(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """Ids of each text, and whether SentencePiece agrees and the ids lead back to what it decodes."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        own = self.own.encode(texts, num_threads=self.threads)
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        plain = texts if self.apart else self.own.decode(own)
        return ids, [a == b and c == d for a, b, c, d in zip(ids, own, back, plain)]

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        if not self.apart:
            ids, same = self.texts(texts.to_pylist())
            return pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())
        whole = pc.match_substring_regex(texts, f"^ |  | $|{MARK}|^$")
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        ids, same = self.texts(distinct)
        size = np.array([len(x) for x in ids], np.int64)
        flat = np.fromiter((i for x in ids for i in x), np.int32, int(size.sum()))
        first = np.cumsum(size) - size
        word = coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(size[word])))
        places = np.arange(ends[-1]) + np.repeat(first[word] - ends[:-1], size[word])
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        good = np.concatenate(([0], np.cumsum(np.array(same, bool)[word])))
        fits = good[bounds[1:]] - good[bounds[:-1]] == np.diff(bounds)
        out = pa.LargeListArray.from_arrays(ends[bounds], flat[places])
        rest = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(rest):
            whole_ids, whole_same = self.texts(texts.take(rest).to_pylist())
            fits[rest] = whole_same
            order = np.arange(len(texts))
            order[rest] = len(texts) + np.arange(len(rest))
            out = pa.concat_arrays([out, pa.array(whole_ids, out.type)]).take(pa.array(order))
        return out.cast(pa.list_(pa.int32())), pa.array(fits)


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids", parity: str = "parity",
                  keep: list[str] | None = None, threads: int = 1) -> DataFrame:
    """``docs`` with the token ids of each text, without begin and end marks.

    ``model`` is the content of a SentencePiece model file.  ``parity`` tells
    whether SentencePiece gives the same ids and they decode to the text
    again.  A null text has null ids and null parity, an empty one no ids.
    ``keep`` names the columns to return (all by default); columns already
    named like the new ones are replaced.  Give ``threads`` as many as each
    task has cores.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in (ids, parity)]
    columns = list(dict.fromkeys([*keep, text]))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.select(keep).schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())),
                           T.StructField(parity, T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        encode = BlockEncoder(shared.value, threads)
        for batch in batches:
            texts = batch.column(columns.index(text))
            for start, block in text_blocks(texts, BLOCK_BYTES):
                rows = batch.slice(start, len(block))
                null = texts.slice(start, len(block)).is_null()
                found = [pc.if_else(null, pa.scalar(None, a.type), a) for a in encode(block)]
                yield pa.RecordBatch.from_arrays([*(rows.column(columns.index(c)) for c in keep), *found],
                                                 [*keep, ids, parity])

    return docs.select(columns).mapInArrow(run, schema)


def decode_pieces(tokens: DataFrame, model: bytes, ids: str = "token_ids", text: str = "decoded",
                  threads: int = 1) -> DataFrame:
    """``tokens`` with the text that each array of ids stands for; null ids give null."""
    kept = [c for c in tokens.columns if c != text]
    shared = tokens.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*tokens.select(kept).schema.fields, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        tokenizer = BlockEncoder(shared.value, threads).tokenizer
        for batch in batches:
            rows = batch.column(kept.index(ids)).to_pylist()
            out = tokenizer.decode_batch([r or [] for r in rows], skip_special_tokens=False)
            found = pa.array([None if r is None else t for r, t in zip(rows, out)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, text])

    return tokens.select(kept).mapInArrow(run, schema)
