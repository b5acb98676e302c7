"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from motionscope.llm import collocations as module
from motionscope.llm.collocations import collocations


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and p[i:j] in phrases and 100 * a >= 80 * phrases[p[i:j]]}
        kept = []
        for p, a in phrases.items():
            score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            if p not in inside:
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def texts() -> list[tuple]:
    rng = random.Random(5)
    common = ["The", "of", "new", "york", "city", "état", "x"]
    rows = [(None, None), ("en", ""), ("en", " \t\n.."), ("de", "nur einmal"), (None, "the new york city " * 40)]
    for _ in range(400):
        words = [rng.choice(common) if rng.random() < 0.8 else f"w{rng.randrange(500)}" for _ in range(rng.randrange(60))]
        if rng.random() < 0.3:
            words.insert(len(words) // 2, "same old story again")
        rows.append((rng.choice(["en", "fr", None]), "".join(w + rng.choice("   \t,.\n") for w in words)))
    return rows + rows[-3:]


@pytest.mark.parametrize("top", [2000, 7])
def test_equals_a_plain_count(spark, monkeypatch, top):
    rows = texts()
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, words int")
    found = collocations(docs.repartition(3), least=12, top=top)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 12, top)


def test_small_containers_burst_and_spill_without_losing_counts(monkeypatch):
    import numpy as np

    monkeypatch.setattr(module, "BURST_ROWS", 50)
    rng = np.random.default_rng(1)
    trie, expected, seen = module.BurstTrie(), Counter(), Counter()
    for _ in range(40):
        rows = rng.integers(1, 12, (60, 4)).astype(np.uint64)
        expected.update(map(tuple, rows.tolist()))
        trie.add(rows, np.ones(60, np.int64))
        for run, counts in trie.spill(300):
            seen.update(dict(zip(map(tuple, run.tolist()), counts.tolist())))
        assert trie.size <= 300
    for run, counts in trie.spill(0):
        seen.update(dict(zip(map(tuple, run.tolist()), counts.tolist())))
    assert seen == expected


def test_an_empty_table_gives_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
