"""Score text quality with a factorisation machine.

A text becomes a sparse vector of hashed words and of statistics of its
structure and size.  The machine adds a weight per feature and an interaction
per pair of features.  Interactions are products of short vectors, so their sum
over all pairs is half of (square of the sum less sum of the squares), which
takes time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.sampling import per_class_sample
from dockline.llm.staging import limit_batches

WORD_SLOTS = 1 << 15
STEPS = 16
#: Classes of bytes: lower case, upper case, digits, white space, sentence marks,
#: other marks, and the bytes of characters outside ASCII.
_KINDS = np.array([6 if b > 127 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit()
                   else 3 if chr(b).isspace() else 4 if chr(b) in ".,;:'\"?-" else 5 for b in range(256)])
_STATISTICS = 7 + 4
SLOTS = WORD_SLOTS + _STATISTICS * STEPS


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text.  Every statistic lights one of its steps."""
    raw = text.encode()
    words = raw.split()
    distinct = set(words)
    kinds = np.bincount(_KINDS, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 7) / max(1, len(raw))
    lines = text.count("\n") + 1
    shares = [*np.sqrt(kinds), len(distinct) / max(1, len(words)), np.log2(1 + len(words)) / 20,
              len(raw) / max(1, len(words)) / 20, len(words) / lines / 100]
    steps = np.clip(np.array(shares) * STEPS, 0, STEPS - 1).astype(np.int32)
    slots = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % WORD_SLOTS
    return (np.concatenate([slots, WORD_SLOTS + np.arange(_STATISTICS) * STEPS + steps]).astype(np.int32),
            np.concatenate([np.full(len(slots), 1 / np.sqrt(max(1, len(slots)))), np.full(_STATISTICS, 0.3)]).astype(np.float32))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, slots: np.ndarray, values: np.ndarray) -> float:
        scaled = self.factors[slots] * values[:, None]
        pairs = ((scaled.sum(0) ** 2) - (scaled ** 2).sum(0)).sum() / 2
        return float(self.bias + self.weights[slots] @ values + pairs)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(*features(text)), -30, 30))))


def fit(texts: list[str], labels: list[int], rank: int = 6, passes: int = 12, rate: float = 0.1,
        shrink: float = 1e-4, seed: int = 5) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss.

    With no rows, or rows of one class, the score is the share of label 1 (with
    one row of each class added).
    """
    rng = np.random.default_rng(seed)
    good = sum(labels)
    prior = float(np.log((good + 1) / (len(labels) - good + 1)))
    model = FactorisationMachine(prior, np.zeros(SLOTS, np.float32), np.zeros((SLOTS, rank), np.float32))
    if not 0 < good < len(labels):
        return model
    model.factors = rng.normal(0, 0.05, (SLOTS, rank)).astype(np.float32)
    rows, target = [features(text) for text in texts], np.array(labels, np.float32)
    seen_w, seen_v, seen_b = np.full(SLOTS, 1e-2, np.float32), np.full((SLOTS, rank), 1e-2, np.float32), 1e-2
    for _ in range(passes):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 32)):
            slots, values = (np.concatenate([rows[i][part] for i in batch]) for part in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in batch])
            starts, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(batch)), sizes)
            scaled = model.factors[slots] * values[:, None]
            sums = np.add.reduceat(scaled, starts)
            margin = (model.bias + np.add.reduceat(model.weights[slots] * values, starts)
                      + (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(1) / 2)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target[batch]) / len(batch)
            used, place = np.unique(slots, return_inverse=True)
            each_w = error[row] * values
            each_v = each_w[:, None] * (sums[row] - scaled)
            step_w = np.bincount(place, each_w, len(used)) + shrink * model.weights[used]
            step_v = np.stack([np.bincount(place, c, len(used)) for c in each_v.T], 1) + shrink * model.factors[used]
            seen_w[used] += step_w ** 2
            seen_v[used] += step_v ** 2
            seen_b += error.sum() ** 2
            model.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            model.factors[used] -= rate * step_v / np.sqrt(seen_v[used])
            model.bias -= rate * float(error.sum() / np.sqrt(seen_b))
    return model


def train(docs: DataFrame, labels: DataFrame, most_per_class: int = 3000) -> FactorisationMachine:
    """Fit on at most ``most_per_class`` labelled documents of each class.

    ``labels`` has ``doc_id, quality``; rows other than 0 or 1 are left out.
    That bound is all that reaches the driver, whatever the corpus holds.
    """
    labels = labels.where("quality IN (0, 1)")
    counts = dict(labels.groupBy("quality").count().collect())
    # Twice the bound in ids is broadcast, so the texts stay where they are.
    sample = F.broadcast(per_class_sample(labels, "quality", most_per_class))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id")
            .toPandas().sort_values(["doc_id", "text"]))
    model = fit(rows["text"].tolist(), rows["quality"].astype(int).tolist())
    # The sample takes as many of either class; the score goes by how common they are.
    taken = rows["quality"].value_counts()
    model.bias += float(np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
                        - np.log((taken.get(1, 0) + 1) / (taken.get(0, 0) + 1)))
    return model


def quality_score(text: Column | str, model: FactorisationMachine) -> Column:
    """Quality of ``text`` from 0 to 1; NULL and empty texts score alike."""
    shared = model

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.fillna("").map(shared.score).astype("float64")

    return score(text)


def drop_low_quality(docs: DataFrame, model: FactorisationMachine, least: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more."""
    limit_batches(docs.sparkSession)
    return docs.where(quality_score("text", model) >= least)
