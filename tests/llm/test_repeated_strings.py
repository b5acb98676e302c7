"""Removal of repeated strings against a plain search for every string."""

from __future__ import annotations

import random

import pytest

from motionscope.llm.repeated_strings import remove_repeated_strings


def plain(rows: list[tuple], length: int) -> list[tuple]:
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            if doc is not None:
                first[data[i:i + length]] = min(doc, first.get(data[i:i + length], doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data) + 1)
        for i in range(len(data) - length + 1):
            if doc is not None and first[data[i:i + length]] < doc:
                gone[i:i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(data, gone) if not g)
        out.append((doc, len(data), sum(gone), sum(g and not p for g, p in zip(gone, b"\0" + gone)), kept))
    return sorted(out, key=repr)


def texts() -> list[tuple]:
    """Made-up texts that share passages of all lengths, edited copies and long runs of one letter."""
    rng = random.Random(4)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (30, 48, 49, 50, 51, 70, 120, 400)]
    rows = [(1, None), (2, ""), (3, "x" * 49), (4, "x" * 50), (5, "x" * 51), (6, "y" + "x" * 200), (900, "\0" * 70),
            (901, "\0" * 60 + "a"), (None, passages[-1]), (7, "same " * 30), (8, "same " * 31)]
    for doc in range(10, 150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choice("abcdé ") for _ in range(60))
                 for _ in range(rng.randrange(6))]
        text = "".join(parts)
        if text and rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + "!" + text[at + 1:]
        rows.append((doc * 7 % 151, text))
    return rows


@pytest.mark.parametrize("repeat", [False, True])
def test_equals_a_plain_search(spark, repeat):
    rows = texts()
    if repeat:
        rows += rows[-9:] + [(doc, text[::-1]) for doc, text in rows[-5:]]
    docs = spark.createDataFrame([(text, doc, 0) for doc, text in rows], "text string, doc_id long, `at` int")
    found = [tuple(r[:4]) + (bytes(r[4]),) for r in remove_repeated_strings(docs.repartition(3)).collect()]
    assert sorted(found, key=repr) == plain(rows, 50)


def test_an_empty_table_gives_an_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
