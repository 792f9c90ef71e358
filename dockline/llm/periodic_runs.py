"""Find stretches of a text that repeat the same few words over and over.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are
the same), at least :data:`LEAST_REPEATS` periods and :data:`LEAST_WORDS` words
long, that no word beside it continues.

Short periods are found by comparing each word with the one ``p`` before.  For
longer ones, every scale covers the periods from half its size up to it.  Each
window's least hash of as many words as the scale says is kept.  Inside a run,
windows a period apart hold the same words, so their least hashes are equal and
lie a period apart.  Such equal neighbours are the seeds, and comparing words
to both sides settles how far each run reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Periods up to this one are compared word by word.
SHORT_PERIOD = 8
#: Words compared at once when a run is followed; twice as many each further time.
STEP = 64
_FACTOR, _SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def split_words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, in UTF-8."""
    return text.encode().split()


def _numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word, the same for equal words."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.uint64, len(words))


def _follow(same: np.ndarray, other: np.ndarray) -> int:
    """How many leading entries of two arrays agree."""
    done, step = 0, STEP
    most = min(len(same), len(other))
    while done < most:
        differ = same[done:done + step] != other[done:done + step][:len(same) - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), step * 2
    return done


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch of two periods or more has no smaller period.

    A smaller one would divide ``period``, so its largest divisors suffice.
    """
    left, factor, cycle = period, 2, words[start:start + 2 * period]
    while left > 1:
        if left % factor == 0:
            part = period // factor
            if np.array_equal(cycle[part:], cycle[:-part]):
                return False
            while left % factor == 0:
                left //= factor
        factor = factor + 1 if factor * factor <= left else max(left, factor + 1)
    return True


def _short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT_PERIOD, len(words) // LEAST_REPEATS) + 1):
        same = words[period:] == words[:-period]
        if np.count_nonzero(same) < max(LEAST_WORDS, LEAST_REPEATS * period) - period:
            continue
        same = np.concatenate([[False], same, [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        for i in np.flatnonzero(lengths >= max(LEAST_WORDS, LEAST_REPEATS * period)):
            if _is_smallest(words, starts[i], period):
                yield int(starts[i]), int(lengths[i]), period


def _window_minima(hashes: np.ndarray, size: int) -> np.ndarray:
    """Places of the least hash in every window of ``size``, a power of two."""
    bits = np.uint64(len(hashes).bit_length())
    # The place in the low bits lets the first of equal hashes win, in any window.
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < size and len(least) > width:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    places = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places[np.concatenate([[True], places[1:] != places[:-1]])]


def _long_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    if len(words) <= LEAST_REPEATS * SHORT_PERIOD:
        return
    grams, size, factor = (words + np.uint64(1)) * _SPREAD, 1, _FACTOR
    while LEAST_REPEATS * (size + 1) <= len(words):
        # Hashes of 2 * size words from those of size words; a scale serves the periods between.
        grams = grams[:-size] * np.uint64(factor) + grams[size:]
        factor, size = factor * factor % 2**64, 2 * size
        if size <= SHORT_PERIOD:
            continue
        mixed = grams ^ (grams >> np.uint64(31))
        mixed = mixed * _SPREAD
        minima = _window_minima(mixed ^ (mixed >> np.uint64(29)), size // 2)
        by_hash = minima[np.lexsort((minima, grams[minima]))]
        repeated = grams[by_hash[1:]] == grams[by_hash[:-1]]
        if not repeated.any():
            return  # nor would longer periods, at any larger scale
        apart = by_hash[1:] - by_hash[:-1]
        seeds = repeated & (apart > size // 2) & (apart <= size)
        found, periods = by_hash[:-1][seeds], apart[seeds]
        reached: dict[int, int] = {}
        for i in np.argsort(found, kind="stable"):
            at, period = int(found[i]), int(periods[i])
            if at < reached.get(period, 0):
                continue
            after = _follow(words[at:-period], words[at + period:])
            reached[period] = at + after
            before = _follow(words[:at][::-1], words[period:at + period][::-1])
            start, length = at - before, before + after + period
            if length >= LEAST_REPEATS * period and _is_smallest(words, start, period):
                yield start, length, period


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, in that order of start and period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers = _numbered(words)
    return sorted({*_short_runs(numbers), *_long_runs(numbers)}, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, each run cut down to its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(change.cumsum()[:-1] == 0)]
    return b" ".join(words).decode()


def periodic_runs(text: Column | str) -> Column:
    """A struct of :data:`FOUND` for each text; see :func:`collapse_runs`."""
    @F.pandas_udf(FOUND)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words = split_words(text or "")
                runs = runs_of(words)
                found = [{"start": start, "length": length, "period": period} for start, length, period in runs]
                rows.append((len(words), found, without_repeats(words, runs)))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return find(text)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    ``runs`` holds start (a word number from 0), length and period of every run,
    by start, then period.  ``collapsed`` is the text's words joined by single
    spaces, without those that a run repeats from its second period on.  A NULL
    or blank text has no words, no runs and an empty ``collapsed``.  Ids may be
    NULL or repeat; each row is taken for itself.
    """
    return docs.select("doc_id", periodic_runs("text").alias("of")).select("doc_id", "of.*")


def run_report(docs: DataFrame) -> DataFrame:
    """What repeats most in every row of ``docs``, and digests of all runs.

    ``start, length, period, exponent_milli`` describe the run with the most
    repeats (of equals the first, then that of smallest period), all NULL
    without a run.  ``runs_sha256`` is over a line ``start,length,period`` for
    each run, ``collapsed_sha256`` over the text without its repeats.
    """
    # Cross products compare lengths relative to periods without rounding.
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.reduce("runs", F.get("runs", 0), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.*", F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
