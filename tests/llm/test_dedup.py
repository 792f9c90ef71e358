"""Exact, near and line deduplication against brute force over made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from dockline.llm import exact_dedup, jobs, line_dedup, near_dedup
from dockline.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu") for b in ("ra", "so", "ti", "ve", "zu", "é")]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_copies(seed=1):
    rng, rows = random.Random(seed), [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "ONE  two"), (5, "one")]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.choice([6, 60, 200]))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    return rows


def components(ids, linked):
    label = {i: i for i in ids}
    while True:
        lower = {i: min(label[j] for j in ids if i == j or linked(i, j)) for i in ids}
        if lower == label:
            return label
        label = lower


def test_near_duplicates_match_brute_force(spark, documents):
    rows = near_copies()
    sets = {i: shingles(t) for i, t in rows}
    link = {(i, j): bool(a and b) and 100 * len(a & b) >= 75 * len(a | b) for i, a in sets.items() for j, b in sets.items()}
    expected = components(list(sets), lambda i, j: link[i, j])
    docs = documents(rows + [(None, "no id here at all, none")])
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), expected[i]) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *expected.values()}


def test_near_duplicates_of_nothing(documents):
    assert near_dedup.near_duplicates(documents([]).limit(0)).count() == 0
    assert [r.component_id for r in near_dedup.near_duplicates(documents([(3, None), (5, "")])).orderBy("doc_id").collect()] == [3, 5]


def test_a_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (90, 90)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(90, 90), (91, 90)}


def test_exact_duplicates(documents):
    rows = [(7, "a b"), (3, "ab"), (4, "a  b\n"), (9, " a  b"), (5, None), (6, ""), (8, "A b"), (8, "A b"), (None, "ab")]
    docs = documents(rows)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        7: (4, 5, False), 3: (4, 5, False), 4: (4, 5, True), 9: (4, 5, False), None: (4, 5, False),
        5: (5, 2, True), 6: (5, 2, False), 8: (8, 2, True)}
    assert sorted(str(r.doc_id) for r in exact_dedup.drop_exact_duplicates(docs).collect()) == ["4", "5", "8", "None"]
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_copies_are_dropped_by_row(documents):
    docs = documents([(1, "first"), (2, "first"), (2, "only here"), (3, "twice"), (3, "twi  ce"), (3, "twice"), (None, "first")])
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "first"), (2, "only here"), (3, "twi  ce"), (None, "first")}
    assert kept.count() == 4


def test_merging_in_more_rounds_changes_nothing(documents):
    digests = exact_dedup.text_digests(documents([(i, "x" * (i % 7)) for i in range(100)]).repartition(9))
    rows = [sorted(map(tuple, exact_dedup.merge_runs(digests, runs, fan_in).collect())) for runs, fan_in in ((256, 16), (8, 2), (1, 2))]
    assert rows[0] == rows[1] == rows[2]
    assert len(rows[0]) == 7 and sum(r[3] for r in rows[0]) == 100


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


@pytest.mark.parametrize("least_chars", [1, 20])
def test_repeated_lines_match_brute_force(documents, least_chars):
    rng = random.Random(4)
    bases = ["".join(rng.choice("ab é") for _ in range(n)) for n in (20, 21, 22, 64, 65, 150, 300, 19, 1, 2, 3, 7)]
    rows = []
    for i in range(50):
        lines = []
        for _ in range(rng.randint(0, 5)):
            line = rng.choice(bases)
            for _ in range(rng.choice([0, 1, 1, 2])):
                k = rng.randrange(len(line) + 1)
                line = line[:k] + rng.choice(["", "a", "x"]) + line[k + rng.choice([0, 1]):]
            lines.append(line)
        rows.append((i, "\n".join(lines) if i % 9 else None))
    docs = documents(rows)
    lines = [((i, j), line) for i, text in rows if text is not None for j, line in enumerate(text.split("\n")) if line.strip() or len(line) >= max(least_chars, 1)]
    same = lambda a, b: a == b or min(len(a), len(b)) >= least_chars and one_edit(a, b)
    expected = {place: next(p for p, other in lines if same(line, other)) for place, line in lines}
    found = {(r.doc_id, r.line_no): ((r.keep_doc_id, r.keep_line_no), r.kept) for r in line_dedup.repeated_lines(docs, least_chars).collect()}
    assert found == {place: (keep, keep == place) for place, keep in expected.items()}
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, least_chars).collect()}
    assert texts == {i: text and "\n".join(line for j, line in enumerate(text.split("\n")) if expected.get((i, j), (i, j)) == (i, j))
                     for i, text in rows}


def test_short_lines_go_only_when_equal(documents):
    docs = documents([(1, "Part 1\n\nPart 2\n \nPart 1"), (2, "Part 2\n\n \n}\n}")])
    found = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no) for r in line_dedup.repeated_lines(docs, 20).collect()}
    assert found == {(1, 0): (1, 0), (1, 2): (1, 2), (1, 4): (1, 0), (2, 0): (1, 2), (2, 3): (2, 3), (2, 4): (2, 3)}
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, 20).collect()} == {1: "Part 1\n\nPart 2\n ", 2: "\n \n}"}


def test_report_of_repeated_lines(spark, documents, tmp_path):
    documents([(5, "b\n\n \nab"), (2, "a\nlong line"), (9, None), (7, "")]).write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.repeated_line_report(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(5, 1, "b", 2, 1), (5, 3, " ", 2, 1), (5, 4, "ab", 2, 1)}
    assert found[0].__fields__ == ["doc_id", "line_no", "line", "first_doc_id", "first_line_no"]
