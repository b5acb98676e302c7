"""Token alignment against a plain walk over both tokenizers' whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from motionscope.llm.alignment import align_ends, align_tokenizers, merge_path_cuts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

TEXTS = ["The café opened; naïve 日本語 words, 1234567 and <|endoftext|>.", None, "", " ", "  two  spaces ", "a\n \nb\t c",
         "the same words", "the same words", "a mark ▁ stays", "🙂 emoji🙂🙂 and ümlauts", "tabs\tand\r\nlines\n\n\nend",
         "nbsp  here   wide", "x", "trailing newline\n", "word " * 3000 + "end", "</s> <s> <unk> <0x41>"]


def plain(texts: list[str | None]) -> list[tuple]:
    byte_level = Tokenizer.from_file(BYTE_FILE)
    byte_level.encode_special_tokens = True
    own = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(
        x for x in range(256) if x not in visible)}
    rows, seen = [], Counter()
    for text in texts:
        a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = own.encode(text) if text else []
        spelled_a = [bytes(chars[c] for c in byte_level.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(own.id_to_piece(i)[3:5], 16)]) if own.is_byte(i)
                     else own.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(spelled_a) != f" {text}".encode() or b"".join(spelled_b) != f" {text}".encode():
            rows.append(([], [], [], []))
            continue
        links, groups, i, j, at_a, at_b = [], [([], [])], 0, 0, 0, 0
        groups[0][0].append(a[0])
        groups[0][1].append(b[0])
        while i < len(a):
            links.append((a[i], b[j]))
            end_a, end_b = at_a + len(spelled_a[i]), at_b + len(spelled_b[j])
            both = end_a == end_b
            if both and i + 1 < len(a):
                groups.append(([], []))
            if end_a <= end_b:
                i, at_a = i + 1, end_a
                if i < len(a):
                    groups[-1][0].append(a[i])
            if end_b <= end_a:
                j, at_b = j + 1, end_b
                if j < len(b):
                    groups[-1][1].append(b[j])
        seen.update(set(links))
        rows.append((a, b, links, groups))
    top = Counter()
    for (a, _), n in seen.items():
        top[a] = max(top[a], n)
    out = []
    for a, b, links, groups in rows:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((len(a), len(b), len(groups), len(links), sum(seen[x] == top[x[0]] for x in links),
                    sum(seen[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if a else ""))
    return out


@pytest.mark.parametrize("common", [0, 40, 1_000_000])
def test_equals_a_plain_walk(spark, common):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumnRenamed("doc_id", "_row")
    found = align_tokenizers(docs.repartition(3), Path(BYTE_FILE).read_text(), Path(PIECE_FILE).read_bytes(), key="_row",
                             common_pairs=common)
    assert [tuple(r)[1:] for r in found.orderBy("_row").collect()] == plain(TEXTS)


def test_an_empty_table_gives_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, Path(BYTE_FILE).read_text(), Path(PIECE_FILE).read_bytes()).count() == 0


def test_pieces_of_any_size_give_the_same_links():
    rng = np.random.default_rng(3)
    for _ in range(50):
        total = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(total - 1) < share) + 1, total) for share in rng.random(2))
        whole = align_ends(a, b, 1000)
        assert len(whole[0]) == len(np.union1d(a, b))
        assert whole[2].tolist() == np.intersect1d(a, b).tolist()
        for step in (1, 2, 7):
            assert all((x == y).all() for x, y in zip(whole, align_ends(a, b, step)))
            cuts = merge_path_cuts(a, b, step)
            assert set((np.diff(cuts[0]) + np.diff(cuts[1]))[:-1].tolist()) <= {step}
