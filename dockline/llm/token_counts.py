"""Count a text's tokens without making them.

The symbols of a word form a linked list, and the pairs that can merge wait in
a heap by rank.  The lowest pair is merged again and again; the count is the
number of symbols less the number of merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.byte_pairs import CUT, BytePairs, Remembered

#: The pieces in which a byte-level tokenizer merges, for settled characters.
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_\xB2\xB3\xB9\xBC-\xBE]+| ?[\d\xB2\xB3\xB9\xBC-\xBE]+"
                   r"| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def merged_length(parts: list[int], merges: dict[int, int]) -> int:
    """Number of symbols left once no neighbours can merge.

    ``merges`` maps a pair ``left << 32 | right`` to the symbol it becomes; the
    smaller that is, the earlier the pair merges.  ``parts`` is used up.
    """
    end = len(parts)
    left, after, before = end, list(range(1, end + 1)), list(range(-1, end))
    heap = [made << 32 | i for i in range(end - 1) if (made := merges.get(parts[i] << 32 | parts[i + 1]))]
    heapify(heap)
    while heap:
        lowest = heappop(heap)
        made, i = lowest >> 32, lowest & 0xFFFFFFFF
        j = after[i]
        if j == end or merges.get(parts[i] << 32 | parts[j]) != made:
            continue  # one of the two has merged with another meanwhile
        parts[i], parts[j] = made, -1
        after[i] = k = after[j]
        after[j] = end
        before[k] = i
        left -= 1
        if k < end and (made := merges.get(parts[i] << 32 | parts[k])):
            heappush(heap, made << 32 | i)
        if (h := before[i]) >= 0 and (made := merges.get(parts[h] << 32 | parts[i])):
            heappush(heap, made << 32 | h)
    return left


class TokenCounter:
    """Counts as the ``tokenizers`` library does for a byte-level BPE file."""

    def __init__(self, path: str):
        self.pairs = BytePairs(path)
        made = {bytes([b]): b for b in range(256)}
        self.merges: dict[int, int] = {}
        for rank, (a, b) in enumerate(self.pairs.merges, 256):
            self.merges[made[a] << 32 | made[b]] = made.setdefault(a + b, rank)
        self.of_piece = Remembered(lambda piece: merged_length(list(piece.encode()), self.merges), 400_000)
        self.of_word = Remembered(self.count_word, 400_000)

    def count_word(self, word: str) -> int:
        if self.pairs.is_settled(word):
            return sum(map(self.of_piece.__getitem__, PIECE.findall(word)))
        found, between = self.pairs.special.findall(word), self.pairs.special.split(word)
        pieces = [part[a:b] for part in between if part
                  for _, (a, b) in self.pairs.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
        return len(found) + sum(map(self.of_piece.__getitem__, pieces))

    def count(self, text: str) -> int:
        return sum(map(self.of_word.__getitem__, CUT.split(text)))


_COUNTERS: dict[str, TokenCounter] = {}


def token_count(text: Column | str, tokenizer: str) -> Column:
    """The number of tokens of ``text``, without added begin or end tokens.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file that every
    executor can open.  A special token's own text counts as one token.  NULL
    and empty texts have none.
    """
    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if tokenizer not in _COUNTERS:
            _COUNTERS[tokenizer] = TokenCounter(tokenizer)
        for batch in texts:
            yield batch.fillna("").map(_COUNTERS[tokenizer].count).astype("int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``."""
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count("text", tokenizer).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
