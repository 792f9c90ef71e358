"""What the byte-pair encoder and the token counter share."""

from __future__ import annotations

import json
import re

#: A single space between two characters that are not white space always starts
#: a new piece for a byte-level tokenizer, whatever stands around it.  Text can
#: be cut before such spaces, and the parts encode as they do in place.
CUT = re.compile(r"(?<=\S)(?= \S)")

#: Characters that every version of the Unicode tables sorts alike into letters,
#: numbers, white space and the rest.  Text with others is left to the library.
SETTLED = re.compile(r"[\x00-ɏ‐-›€]*")


class Remembered(dict):
    """A bounded memory of ``compute(key)``.  It starts anew when full, so
    frequent keys are soon back and its size is fixed."""

    def __init__(self, compute, size: int):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class BytePairs:
    """A byte-level BPE ``.json`` file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        pre, added, model = settings["pre_tokenizer"] or {}, settings["added_tokens"], settings["model"]
        plain = (pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre["add_prefix_space"]
                 and model["type"] == "BPE" and not settings["normalizer"] and not settings["post_processor"])
        if not plain or any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(special) or r"(?!)")
        # Byte-level vocabularies show each byte as a printable character.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        self.byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        pairs = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        #: Bytes of each token, by rank: the single bytes, then the merges in order.
        self.ids = {bytes([b]): model["vocab"][c] for c, b in self.byte_of.items()}
        self.merges = [(self.as_bytes(a), self.as_bytes(b)) for a, b in pairs]
        self.ids |= {a + b: model["vocab"][x + y] for (a, b), (x, y) in zip(self.merges, pairs)}

    def as_bytes(self, shown: str) -> bytes:
        return bytes(map(self.byte_of.__getitem__, shown))

    def is_settled(self, text: str) -> bool:
        return SETTLED.fullmatch(text) is not None and not self.special.search(text)
