"""Periodic runs of made-up texts, against trying every period at every place."""

from __future__ import annotations

import random

from dockline.llm.periodic_runs import collapse_runs, run_report, runs_of, without_repeats


def all_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            run = words[at:at + length]
            if end > at and length >= max(6, 4 * period) and all(run[p:] != run[:-p] for p in range(1, period)):
                found.append((at, length, period))
            at = end + (end == at)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_are_those_of_an_exhaustive_search():
    rng, seen = random.Random(6), set()
    for _ in range(1500):
        vocabulary = rng.choice([1, 2, 2, 3, 5, 50])
        some = lambda n: [b"%d" % rng.randrange(vocabulary) for _ in range(n)]
        words = []
        for _ in range(rng.randint(0, 4)):
            words += some(rng.choice([0, 1, 5, 20, 60]))
            period = rng.choice([1, 2, 3, 5, 8, 9, 10, 15, 16, 17, 24, 31, 32, 33, 40, 64])
            words += (some(period) * 8)[:int(period * rng.uniform(1.5, 6))]
        runs = runs_of(words)
        assert runs == all_runs(words)
        seen |= {period for _, _, period in runs}
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert without_repeats(words, runs).encode().split() == [w for i, w in enumerate(words) if i not in repeated]
    assert {1, 8, 9, 16, 17, 32, 33, 64} <= seen


def test_odd_rows_and_long_texts(documents):
    loop = " ".join(f"w{i}" for i in range(30_000))
    docs = documents([(1, None), (1, " \n"), (None, "a b c"), (4, "x " + "a b " * 3 + "c c"), (4, f"{loop} " * 5),
                      (6, "so " * 9 + "a b c " * 6)])
    found = {(r.doc_id, r.n_words): (r.runs, r.collapsed) for r in collapse_runs(docs).collect()}
    assert found[1, 0] == ([], "") and found[None, 3] == ([], "a b c")
    assert found[4, 9] == ([], "x a b a b a b c c")
    assert found[4, 150_000] == ([(0, 150_000, 30_000)], loop)
    assert found[6, 27] == ([(0, 9, 1), (9, 18, 3)], "so a b c")
    best = [tuple(r)[1:6] for r in run_report(docs).where("doc_id = 6 OR doc_id IS NULL").orderBy("doc_id").collect()]
    assert best == [(0, None, None, None, None), (2, 0, 9, 1, 9000)]
    assert run_report(docs.limit(0)).count() == 0
