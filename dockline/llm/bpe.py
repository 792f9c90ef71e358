"""Byte-pair encoding that reuses the chunks documents share.

A rolling hash of the last bytes decides where a text is cut, so a passage that
several documents share is cut alike in each of them, and a worker encodes it
once.  Tokens can cross the cuts.  Around each cut the text is therefore encoded
again, from the last place before it to the first place after it where every
reading starts a new piece; there the repaired tokens meet those of the chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.byte_pairs import CUT, BytePairs, Remembered
from dockline.llm.staging import limit_batches

#: The pieces in which a byte-level tokenizer merges.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A cut falls after each byte whose hash ends in this many zero bits.
CUT_BITS = 9
_BYTE_HASHES = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def chunks(text: str) -> list[str]:
    """Cut ``text`` where a hash over the last 32 bytes says so."""
    raw = text.encode()
    codes = np.frombuffer(raw, np.uint8)
    rolled = _BYTE_HASHES[codes]
    for step in (1, 2, 4, 8, 16):  # each pass doubles the window
        wider = rolled.copy()
        wider[step:] += rolled[:-step] << np.uint32(step)
        rolled = wider
    ends = np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + 1
    ends = ends[ends < len(raw)]
    ends = ends[codes[ends] & 0xC0 != 0x80].tolist()  # not inside a character
    return [raw[a:b].decode() for a, b in zip([0, *ends], [*ends, len(raw)])]


class ChunkEncoder:
    """Encodes as the ``tokenizers`` library does, to packed 32-bit ids."""

    def __init__(self, path: str):
        import tiktoken

        self.pairs = BytePairs(path)
        # Both libraries merge alike; this one is several times as fast, but it
        # may know another version of the Unicode tables.
        self.fast = tiktoken.Encoding("byte-pairs", pat_str=PIECES, mergeable_ranks=self.pairs.ids, special_tokens={})
        self.of_chunk = Remembered(self.encode_chunk, 20_000)

    def encode_part(self, text: str) -> bytes:
        """Tokens of a text that starts and ends where pieces do."""
        ids = (self.fast.encode_ordinary(text) if self.pairs.is_settled(text)
               else self.pairs.tokenizer.encode(text, add_special_tokens=False).ids)
        return np.array(ids, "<u4").tobytes()

    def encode_chunk(self, chunk: str) -> tuple[str, bytes | None, str]:
        """The text before the first safe place, the tokens from there to the
        last, and the text after it; no tokens without two such places."""
        first = CUT.search(chunk)
        last = first and next((i for i in range(len(chunk) - 2, first.start(), -1) if CUT.match(chunk, i)), None)
        if not last:
            return chunk, None, ""
        return chunk[:first.start()], self.encode_part(chunk[first.start():last]), chunk[last:]

    def encode(self, text: str) -> bytes:
        done, join = [], ""
        for chunk in chunks(text):
            head, tokens, tail = self.of_chunk[chunk]
            join += head
            if tokens is not None:
                done += [self.encode_part(join), tokens]
                join = tail
        return b"".join([*done, self.encode_part(join)])

    def decode(self, ids: bytes) -> str:
        return self.pairs.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


_ENCODERS: dict[str, ChunkEncoder] = {}


def _encoder(path: str) -> ChunkEncoder:
    """One encoder for each worker process, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]


def encode(text: Column | str, tokenizer: str) -> Column:
    """Token ids of ``text`` as packed little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file that every
    executor can open.  No begin or end tokens are added.  NULL and empty texts
    give an empty value.
    """
    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.fillna("").map(_encoder(tokenizer).encode)

    return encoded(text)


def decode(ids: Column | str, tokenizer: str) -> Column:
    """The text of packed token ids, special tokens included."""
    @F.pandas_udf("string")
    def decoded(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in packed:
            yield batch.map(lambda ids: _encoder(tokenizer).decode(ids or b""))

    return decoded(ids)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, tokens, decoded`` for every row of ``docs``."""
    limit_batches(docs.sparkSession)

    @F.pandas_udf("tokens binary, decoded string")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # In one function, so that a task holds one encoder and not two.
        for batch in texts:
            tokens = batch.fillna("").map(_encoder(tokenizer).encode)
            yield pd.DataFrame({"tokens": tokens, "decoded": tokens.map(_encoder(tokenizer).decode)})

    return docs.select("doc_id", both("text").alias("of")).select(
        "doc_id", (F.octet_length("of.tokens") / 4).cast("long").alias("n_tokens"), "of.tokens", "of.decoded")
