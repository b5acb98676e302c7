"""Removal of every string that an earlier document holds, by prefix-free parsing.

A rolling hash picks triggers, short strings that end one phrase and begin the
next, so that every string of the given length holds at least one.  Equal strings
hold equal triggers at equal places; a phrase is a trigger with what lies
around it.  Phrases that recur whole are settled by their digests alone, which
is most of a repetitive corpus.

Where one trigger stands in different phrases, the phrases' suffixes up to the
trigger and the texts that follow it are each sorted once.  The two orders
together give the order of all strings of the corpus that hold the trigger, in
which equal strings are neighbours; these are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionscope.llm.rolling import ByteHashes, byte_values
from motionscope.llm.tables import even_keys, small_batches, stored
from motionscope.llm.words import mix, return_memory, text_blocks

TRIGGER = 16  # bytes
BLOCK_BYTES = 1 << 19
PART_BYTES = 8 << 20  # text for each partition of triggers
HELD_TRIGGERS = 1 << 18  # triggers that a task gathers before it sends them on

_VALUES = byte_values(13)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    out, size = values, 1
    while 2 * size <= width:
        out, size = pick(out[:-size], out[size:]), 2 * size
    return pick(out[:len(values) - width + 1], out[width - size:])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a block from ``text_blocks`` and its rows' bounds in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_triggers(data: np.ndarray, bounds: np.ndarray, length: int, powers: dict) -> tuple[np.ndarray, ...]:
    """Positions of all triggers, their rows, their hashes and the hashes of their phrases.

    A trigger has the lowest hash of all strings of its size in some string of
    ``length`` bytes within one row.  Its phrase reaches as far to both sides
    as such strings can.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes, span = ByteHashes(data, _VALUES, powers), length - TRIGGER
    at = hashes(slice(0, len(data) - TRIGGER + 1), slice(TRIGGER, len(data) + 1))
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    lowest = _sliding(at, span + 1, np.minimum)
    lowest[row[:len(lowest)] != row[length - 1:]] = 0
    edge = np.zeros(span, np.uint64)
    found = np.flatnonzero(_sliding(np.concatenate((edge, lowest, edge)), span + 1, np.maximum) == at)
    row = row[found]
    start, end = np.maximum(found - span, bounds[row]), np.minimum(found + length, bounds[row + 1])
    phrase = mix(hashes(start, end) + ((found - start) * length + end - start).astype(np.uint64))
    # Triggers have low hashes; mixed once more, they spread evenly over partitions.
    return found, row, mix(at[found] + np.uint64(1)), phrase


def _first_holders(trigger: np.ndarray, phrase: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by trigger, phrase and document, the number of each row's phrase in it, and its first document."""
    order = np.lexsort((doc, phrase, trigger))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(trigger[order]) != 0) | (np.diff(phrase[order]) != 0)
    group = np.cumsum(new) - 1
    return order, group, doc[order][new][group] if len(order) else doc


def _spans(position: np.ndarray, length: int) -> np.ndarray:
    """Whole phrases as start and end in one number; an end may lie behind the text's."""
    return np.maximum(position - length + TRIGGER, 0) << 32 | (position + length)


def _joined(doc: np.ndarray, spans: np.ndarray) -> tuple[bytes, bytes]:
    """Spans of equal length, joined where they overlap in one document, and their documents."""
    order = np.lexsort((spans, doc))
    doc, start, end = doc[order], spans[order] >> 32, spans[order] & 0xFFFFFFFF
    first = np.ones(len(doc), bool)
    first[1:] = (np.diff(doc) != 0) | (start[1:] > end[:-1])
    last = np.append(first[1:], True)[:len(doc)]
    return (start[first] << 32 | end[last]).tobytes(), doc[first].tobytes()


def repeated_windows(phrases: np.ndarray, before: np.ndarray, after: np.ndarray, doc: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the strings that an earlier document holds reach around each phrase's trigger.

    ``phrases`` has one row of bytes per phrase, with the trigger in the middle;
    ``before`` and ``after`` tell how many bytes on each side belong to the
    text.  Returns the most and the fewest bytes before the trigger at which
    such a string starts; -1 and ``length`` where there is none.
    """
    span, n = length - TRIGGER, len(phrases)
    places, shared = [], []
    for side in (phrases[:, :length][:, ::-1], phrases[:, span:]):
        side = np.ascontiguousarray(side)
        order = np.argsort(side.view(f"S{length}").ravel())
        differs = side[order[1:]] != side[order[:-1]]
        shared.append(np.concatenate(([0], np.where(differs.any(axis=1), differs.argmax(axis=1), length))))
        places.append(np.argsort(order))
    most, fewest = np.full(n, -1), np.full(n, length)
    for back in range(span + 1):
        fits = np.flatnonzero((before >= back) & (after >= span - back))
        if len(fits) < 2:
            continue
        suffix, rest = (np.cumsum(s < TRIGGER + depth)[p[fits]] for s, p, depth in
                        zip(shared, places, (back, span - back)))
        string = suffix * (n + 1) + rest
        order = np.lexsort((doc[fits], string))
        new = np.concatenate(([True], np.diff(string[order]) != 0))
        earliest = doc[fits][order][new][np.cumsum(new) - 1]
        again = fits[order[doc[fits][order] > earliest]]
        most[again] = back
        fewest[again] = np.minimum(fewest[again], back)
    return most, fewest


def remove_repeated_strings(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text without the bytes covered by ``length``-byte strings of documents with a lower id.

    Strings are judged on the texts as given and never cross documents; a string
    repeated only within one id stays.  One row per row of ``docs`` with its
    key (a long), n_bytes, n_removed, n_spans (unbroken removed runs) and
    kept (the bytes left, as binary).  Null texts count as empty.  Rows without
    a key stay whole and remove nothing.  Rows that share a key don't remove
    each other's strings.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Rows that share a key get numbers of their own in the lowest bits.
    most = rows.where("doc is not null").groupBy("doc").count().agg(F.max("count")).first()[0] or 1
    bits = (most - 1).bit_length()
    if bits:
        place = F.row_number().over(Window.partitionBy("doc").orderBy("text")) - 1
        rows = stored(rows.withColumn("doc", F.shiftleft("doc", bits) + place), "numbered")
    parts = total // PART_BYTES + 4
    keys = even_keys(spark, parts)
    span = length - TRIGGER

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        powers: dict = {}
        held, size, turn, task = [], 0, 0, 97 * TaskContext.get().partitionId()

        def write() -> pa.RecordBatch:
            nonlocal turn
            doc, position, trigger, phrase = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order, _, first = _first_holders(trigger, phrase, doc >> bits)
            later = np.zeros(len(doc), bool)
            later[order] = (doc[order] >> bits) > first
            part = ((trigger >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            out = [(keys[(task + turn) % parts], b"", *_joined(doc[later], _spans(position[later], length)), b"")]
            for p, at in _by_part(part, np.flatnonzero(~later), doc):
                out.append((keys[p], trigger[at].astype(np.uint32).tobytes(), phrase[at].tobytes(), doc[at].tobytes(),
                            position[at].astype(np.uint32).tobytes()))
            turn += 1
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), [pa.int32()] + [pa.binary()] * 4)],
                                              ["part", "triggers", "phrases", "docs", "positions"])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, block in text_blocks(batch.column(1), BLOCK_BYTES):
                data, bounds = _bytes(block)
                position, row, trigger, phrase = find_triggers(data, bounds, length, powers)
                held.append((ids[start + row], position - bounds[row], trigger, phrase))
                size += len(row)
                if size > HELD_TRIGGERS:
                    yield write()
                    size = 0
        if size:
            yield write()

    def settle(table: pa.Table) -> pa.Table:
        """Spans of phrases that an earlier document holds whole, and phrases that are still to be compared."""
        return_memory()
        rows = list(zip(*(table.column(c).to_pylist() for c in ("triggers", "phrases", "docs", "positions"))))
        at, of = (np.frombuffer(b"".join(r[i] for r in rows if not r[0]), np.int64) for i in (1, 2))
        whole = pa.table({"doc": of, "at": at, "open": np.zeros(len(of), bool)})
        trigger, phrase, doc, position = (np.frombuffer(b"".join(r[i] for r in rows if r[0]), kind) for i, kind in
                                          enumerate((np.uint32, np.uint64, np.int64, np.uint32)))
        position = position.astype(np.int64)
        order, group, first = _first_holders(trigger, phrase, doc >> bits)
        doc, position, trigger = doc[order], position[order], trigger[order]
        later = (doc >> bits) > first
        # Phrases around one trigger are compared if they come from several documents.
        new = np.flatnonzero(np.concatenate((np.ones(min(len(trigger), 1), bool), np.diff(trigger) != 0)))
        several = np.zeros(len(trigger), bool)
        if len(new):
            lowest, highest = np.minimum.reduceat(first, new), np.maximum.reduceat(first, new)
            several = np.repeat(lowest < highest, np.diff(np.append(new, len(trigger))))
        several &= ~later
        return pa.concat_tables([
            whole, pa.table({"doc": doc[later], "at": _spans(position[later], length), "open": np.zeros(later.sum(), bool)}),
            pa.table({"doc": doc[several], "at": position[several], "open": np.ones(several.sum(), bool)})])

    with small_batches(spark):
        found = stored(rows.where("doc is not null").mapInArrow(
            gather, "part int, triggers binary, phrases binary, docs binary, positions binary")
            .repartition(parts, "part").groupBy("part").applyInArrow(settle, "doc long, at long, open boolean"), "phrases")
    texts = rows.repartition(parts, "doc")

    def beside(places: DataFrame) -> DataFrame:
        """All texts with the places listed for them; the texts are shuffled once for both uses."""
        return texts.join(places.groupBy("doc").agg(F.collect_list("at").alias("at")), "doc", "left")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        weights = np.random.Generator(np.random.PCG64(17)).integers(1, 1 << 63, TRIGGER, dtype=np.uint64)
        for batch in batches:
            for start, block in text_blocks(batch.column("text"), BLOCK_BYTES):
                data, bounds = _bytes(block)
                places = batch.column("at").slice(start, len(block))
                row = np.repeat(np.arange(len(block)), pc.fill_null(pc.list_value_length(places), 0).to_numpy())
                if not len(row):
                    continue
                position = places.flatten().to_numpy()
                before = np.minimum(position, span)
                after = np.minimum(np.diff(bounds)[row] - position - TRIGGER, span)
                at = bounds[row][:, None] + position[:, None] + np.arange(-span, length)
                phrases = data[np.clip(at, 0, len(data) - 1)]
                trigger = mix((phrases[:, span:length].astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64))
                part = ((trigger >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                doc = batch.column("doc").slice(start, len(block)).to_numpy(zero_copy_only=False)[row].astype(np.int64)
                out = [(keys[p], *(x[i].tobytes() for x in (phrases, doc, position, before.astype(np.uint8),
                                                          after.astype(np.uint8)))) for p, i in
                       _by_part(part, np.arange(len(part)), doc)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), [pa.int32()] + [pa.binary()] * 5)],
                    ["part", "phrases", "docs", "positions", "before", "after"])

    def compare(table: pa.Table) -> pa.Table:
        return_memory()
        phrases, doc, position, before, after = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in
            (("phrases", np.uint8), ("docs", np.int64), ("positions", np.int64), ("before", np.uint8), ("after", np.uint8)))
        most, fewest = repeated_windows(phrases.reshape(len(doc), -1), before.astype(int), after.astype(int), doc >> bits,
                                        length)
        again = most >= 0
        return pa.table({"doc": doc[again], "at": (position - most)[again] << 32 | (position - fewest + length)[again]})

    compared = beside(found.where("open")).mapInArrow(
        spell, "part int, phrases binary, docs binary, positions binary, before binary, after binary") \
        .repartition(parts, "part").groupBy("part").applyInArrow(compare, "doc long, at long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            for start, block in text_blocks(batch.column("text"), BLOCK_BYTES):
                data, bounds = _bytes(block)
                places = batch.column("at").slice(start, len(block))
                row = np.repeat(np.arange(len(block)), pc.fill_null(pc.list_value_length(places), 0).to_numpy())
                at = places.flatten().to_numpy() if len(row) else np.zeros(0, np.int64)
                low, high = bounds[row] + (at >> 32), np.minimum(bounds[row] + (at & 0xFFFFFFFF), bounds[row + 1])
                depth = np.bincount(low, minlength=len(data) + 1) - np.bincount(high, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                begins[bounds[:-1][bounds[:-1] < len(data)]] = gone[bounds[:-1][bounds[:-1] < len(data)]]
                sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[bounds]) for x in (gone, begins)]
                left = np.concatenate(([0], np.cumsum(~gone)))[bounds]
                kept = pa.Array.from_buffers(pa.large_binary(), len(block), [
                    None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(start, len(block)), pa.array(np.diff(bounds)), *map(pa.array, sums),
                     kept.cast(pa.binary())], [key, "n_bytes", "n_removed", "n_spans", "kept"])

    out = beside(found.where("not open").select("doc", "at").union(compared)).mapInArrow(
        cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn(key, F.shiftright(key, bits)) if bits else out


def _by_part(part: np.ndarray, rows: np.ndarray, doc: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The given rows of each part, by document."""
    rows = rows[np.lexsort((doc[rows], part[rows]))]
    first = np.flatnonzero(np.diff(part[rows], prepend=-1))
    return list(zip(part[rows][first].tolist(), np.split(rows, first[1:]) if len(first) else []))
