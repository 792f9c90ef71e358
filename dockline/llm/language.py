"""Tell a text's language with a string kernel.

Two texts are as alike as the character n-grams they share (of one to four
characters, present or not), relative to how many each has.  A few landmark
texts of each language stand for all training texts (Nystroem), and a ridge
regression per language on those likenesses scores it against the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.sampling import per_class_sample

SLOTS = 1 << 15
LONGEST = 4
UNKNOWN = "und"
#: Windows in one matrix product, and characters in a window.  Longer texts would
#: have nearly every n-gram, and look alike in all languages.
ROWS, SPAN = 64, 1 << 13


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def mark_grams(window: str, present: np.ndarray) -> None:
    """Set the slots of all n-grams of ``window`` in ``present``."""
    codes = np.frombuffer(window.lower().encode("utf-32-le"), np.uint32)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(min(LONGEST, len(codes))):
        grams = (grams[:len(codes) - n] * np.uint32(0x01000193)) ^ (codes[n:] + np.uint32(n))
        present[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)] = 1


@dataclass
class LanguageModel:
    languages: list[str]
    slot_weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        # Every window of a text counts by the characters in it.
        windows = [(i, start) for i, text in enumerate(texts) for start in range(0, len(text), SPAN)]
        totals = np.zeros((len(texts), len(self.languages)))
        for first in range(0, len(windows), ROWS):
            some = windows[first:first + ROWS]
            present = np.zeros((len(some), SLOTS), np.float32)
            for (i, start), row in zip(some, present):
                mark_grams(texts[i][start:start + SPAN], row)
            # The product with the landmarks, then with their weights, is one
            # product with both multiplied beforehand.
            values = (present @ self.slot_weights) / np.sqrt(np.maximum(present.sum(1), 1))[:, None]
            shares = [min(SPAN, len(texts[i]) - start) / len(texts[i]) for i, start in some]
            np.add.at(totals, [i for i, _ in some], values * np.array(shares)[:, None])
        known = [bool(self.languages) and has_letter(text) for text in texts]
        best = totals.argmax(1) if self.languages else [0] * len(texts)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        scores = [float(np.clip((v[b] + 1) / 2, 0, 1)) if k else 0.0 for v, b, k in zip(totals, best, known)]
        return names, scores


def fit(texts: list[str], languages: list[str], landmarks_each: int = 24, ridge: float = 1e-2) -> LanguageModel:
    """One-versus-rest kernel ridge regression on landmark likenesses.

    A text longer than a window teaches by the window in its middle.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    present = np.zeros((len(texts), SLOTS), np.uint8)
    for text, row in zip(texts, present):
        middle = max(0, (len(text) - SPAN) // 2)
        mark_grams(text[middle:middle + SPAN], row)
    scale = 1 / np.sqrt(np.maximum(present.sum(1, dtype=np.int64), 1))
    chosen = [i for name in names for i in [j for j, x in enumerate(languages) if x == name][:landmarks_each]]
    marks = present[chosen].T.astype(np.float32) * scale[chosen].astype(np.float32)
    likeness = np.concatenate([present[i:i + 256].astype(np.float32) @ marks for i in range(0, len(texts), 256)])
    likeness = likeness.astype(np.float64) * scale[:, None]
    among = likeness[chosen]
    sides = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    share = 1 / (sides > 0).sum(0)[[names.index(x) for x in languages]]  # languages count alike
    left = (likeness * share[:, None]).T @ likeness + ridge * among + 1e-8 * np.eye(len(chosen))
    weights = np.linalg.solve(left, (likeness * share[:, None]).T @ sides)
    return LanguageModel(names, (marks @ weights).astype(np.float32))


def train(docs: DataFrame, most_per_language: int = 400) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of at most ``most_per_language`` documents of
    each language; rows with a NULL or without letters are left out."""
    # A few hundred ids a language are broadcast, so the texts stay where they are.
    sample = F.broadcast(per_class_sample(docs.where("text IS NOT NULL"), "lang", most_per_language).withColumnRenamed("lang", "of"))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").toPandas().sort_values(["doc_id", "text"])
    rows = rows[rows["text"].fillna("").map(has_letter).astype(bool)]
    return fit(rows["text"].tolist(), rows["of"].tolist())


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct ``lang_pred, score``: the likeliest language and how sure it is,
    from 0 to 1.  A text that is NULL or has no letter is ``und`` with score 0."""
    shared = model

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, scores = shared.predict(batch.fillna("").tolist())
            yield pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype="float64")})

    return predict(text)
