"""Find short license notices in texts, also where they hold a few typos.

A notice with room for ``k`` edits is cut into ``k + 1`` pieces.  Wherever it
stands with so few edits, one piece at least is intact, so an exact search for
all pieces at once finds every place to look at.  There the ``regex`` library
matches the whole notice with bounded errors, which settles the edits and the span.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licenses and the labels they give.
LICENSE_NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices to look for: those names, further ones, and opening words of license texts.
NOTICES = LICENSE_NAMES | {
    "bsd license": "bsd",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
#: Words of up to so many letters must stand as they are; longer ones have room
#: for one edit in so many letters.
SHORT_WORD, LETTERS_AN_EDIT = 4, 7
FOUND = "n_words long, notices array<struct<phrase:string,label:string,edits:int,first_word:long,start:long,end:long,text:string>>"

_IN_WORD = np.array([chr(c).isalnum() for c in range(128)])
_PLAIN = bytes(ord(chr(c).lower()) if c < 128 and _IN_WORD[c] else c if c > 127 else 32 for c in range(256))
_GAP = re.compile(rb"  +")


def plain_words(text: str) -> str:
    """The words of ``text`` with one space around each; A-Z become lower case.

    A word is a run of ASCII letters and digits and of any other characters
    beyond ASCII.
    """
    words = _GAP.sub(b" ", b" " + text.encode().translate(_PLAIN) + b" ").decode()
    return words if words != " " else ""


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of :func:`plain_words` start and end in ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = np.concatenate([[False], (codes > 127) | _IN_WORD[codes & 127], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def edits_allowed(phrase: str) -> int:
    return sum(len(word) for word in phrase.split() if len(word) > SHORT_WORD) // LETTERS_AN_EDIT


class NoticeSearch:
    """Searches texts for ``notices``, phrases of plain words with their labels."""

    def __init__(self, notices: Mapping[str, str]):
        self.labels = dict(notices)
        pieces = defaultdict(list)
        self.patterns = {}
        for phrase in notices:
            edits = edits_allowed(phrase)
            cuts = [len(phrase) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[phrase[start:end]].append((phrase, edits, end))
            short = [word for word in phrase.split() if len(word) <= SHORT_WORD]
            self.patterns[phrase] = regex.compile(f"(?b)(?<= )(?:{regex.escape(phrase, literal_spaces=True)}){{e<={edits}}}(?= )"), short
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, uses)
        if pieces:
            self.pieces.make_automaton()

    def matches(self, words: str) -> list[tuple[int, int, str, int]]:
        """``start, end, phrase, edits`` of all notices in :func:`plain_words`."""
        found = set()
        for last, uses in self.pieces.iter(words) if len(self.pieces) else ():
            for phrase, edits, piece_end in uses:
                start = last + 1 - piece_end
                first = max(start - edits - 1, 0)
                pattern, short = self.patterns[phrase]
                match = pattern.search(words[first:start + len(phrase) + edits + 1])
                if match and all(f" {word} " in f" {match[0]} " for word in short):
                    found.add((phrase, first + match.start(), first + match.end(), sum(match.fuzzy_counts)))
        kept = []
        for phrase, start, end, edits in sorted(found):
            if kept and kept[-1][2] == phrase and start < kept[-1][1]:
                if edits >= kept[-1][3]:
                    continue
                kept.pop()
            kept.append((start, end, phrase, edits))
        return sorted(kept)

    def search(self, text: str) -> tuple[int, list[dict]]:
        """The number of words, and the notices in order of their start."""
        words = plain_words(text)
        notices, at, word = [], 0, -1
        matches = self.matches(words)
        starts, ends = word_spans(text) if matches else (None, None)
        for start, end, phrase, edits in matches:
            word += words.count(" ", at, start)
            at, last = start, word + words.count(" ", start, end)
            span = int(starts[word]), int(ends[last])
            notices.append({"phrase": phrase, "label": self.labels[phrase], "edits": edits, "first_word": word,
                            "start": span[0], "end": span[1], "text": text[span[0]:span[1]]})
        return max(words.count(" ") - 1, 0), notices


def notices_in(text: Column | str, notices: Mapping[str, str] = NOTICES) -> Column:
    """A struct of :data:`FOUND` for each text; see :func:`find_notices`."""
    wanted = dict(notices)

    @F.pandas_udf(FOUND)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searcher = NoticeSearch(wanted)
        for batch in texts:
            yield pd.DataFrame([searcher.search(text or "") for text in batch], columns=["n_words", "notices"])

    return search(text)


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices`` for every row of ``docs``.

    ``notices`` maps phrases in lower case to labels.  Each place where one
    stands gives its phrase, label, number of edits, first word (from 0) and the
    span of characters it covers in the text, with that part of the text.  Of
    places of one phrase that overlap, the one with the fewest edits counts.
    A NULL or empty text has no words and no notices.  Ids may be NULL or
    repeat; each row is searched for itself.
    """
    return docs.select("doc_id", notices_in("text", notices).alias("of")).select("doc_id", "of.*")
