"""License notices in made-up texts, against a plain search for exact phrases."""

from __future__ import annotations

import random
import re

from dockline.llm.jobs import license_notices
from dockline.llm.licenses import LICENSE_NAMES, NOTICES, NoticeSearch, find_notices


def exact_places(text):
    """Number of words, and every place where a notice stands as it is."""
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
    return len(words), sorted((i, p) for p in NOTICES for i in range(len(words)) if words[i:i + len(p.split())] == p.split())


def test_exact_places_are_those_of_a_plain_search():
    search, rng = NoticeSearch(NOTICES), random.Random(4)
    words = [w for p in LICENSE_NAMES for w in p.split()] * 3 + ["License", "MIT", "licence", "a", "é", "cc", "by", "nc", "x1", "genral"]
    for _ in range(4000):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "-", "\n", "", "  ", ". ", "é"]) for _ in range(rng.randint(0, 14)))
        n_words, notices = search.search(text)
        assert (n_words, sorted((n["first_word"], n["phrase"]) for n in notices if not n["edits"])) == exact_places(text)
        assert all(text[n["start"]:n["end"]] == n["text"] for n in notices)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_typos_within_the_bound_are_found():
    search, rng = NoticeSearch(NOTICES), random.Random(5)
    phrase = "redistribution and use in source and binary forms"
    for _ in range(300):
        typed = list(phrase)
        for _ in range(4):  # in long words only, without spaces
            at = rng.choice([i for i in range(1, len(typed) - 1) if i < 13 or typed[i] in "surcbinay" and 27 < i])
            typed[at] = rng.choice("qxz")
        typed = "".join(typed)
        found = [n for n in search.search(f"Made-up text. {typed}, with more")[1] if n["phrase"] == phrase]
        short_words_stand = all(f" {w} " in f" {typed} " for w in ("and", "use", "in"))
        assert bool(found) == short_words_stand, typed
        assert not found or found[0]["edits"] == edit_distance(phrase, typed)
    assert [n["label"] for n in search.search("under the MIT Licence")[1]] == ["mit"]
    assert search.search("a hit license, to limit license costs")[1] == []


def test_odd_rows_and_the_job(spark, documents, tmp_path):
    long_text = "word " * 200_000 + "MIT license " + "é " * 10
    docs = documents([(1, None), (1, ""), (None, "..."), (4, "The apache-license; MIT license. mit LICENSE"), (4, long_text), (5, "GNU Genral Public License")])
    found = {(r.doc_id, r.n_words): [n.label for n in r.notices] for r in find_notices(docs).collect()}
    assert found == {(1, 0): [], (None, 0): [], (4, 7): ["apache", "mit", "mit"], (4, 200_012): ["mit"], (5, 4): ["gpl"]}
    assert find_notices(docs.limit(0)).count() == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(tuple(r) for r in license_notices(spark, str(tmp_path)).where("n_words > 0").collect())
    assert rows == [(4, 7, 3, 1, 5, "apache,mit", "apache,mit", 1.0), (4, 200_012, 1, 200_000, 200_000, "mit", "mit", 1.0),
                    (5, 4, 0, None, None, "", "gpl", 1 - 1 / 22)]
