"""Token ids of texts, as 32-bit little-endian bytes, with a tokenizer file of the
``tokenizers`` library.

Tokenizers that end every word with a suffix and drop white space encode each word
on its own, so a worker remembers the words it has seen and joins their ids. Other
tokenizers encode whole texts. Both give what ``Tokenizer.encode`` gives.
"""

from __future__ import annotations

import json
import os
import string
import sys
from array import array
from functools import cache

#: Words that one worker remembers; the memory of them starts anew beyond it.
REMEMBERED_WORDS = 500_000

#: Byte-level BPE writes bytes as characters; those without a printable one of their own get one from 256 on.
_BYTE_CHARS = {b: chr(256 + i) for i, b in enumerate([*range(33), *range(127, 161), 173])}


#: Runs of these after a word are a piece of their own; an apostrophe may belong to the word.
_SYMBOLS = string.punctuation.replace("'", "")


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class WordIds(dict):
    """Ids of words between white space, encoded when first asked for."""

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if not word.isalpha():
            stem = word.rstrip(_SYMBOLS)
            if stem != word and stem.isalpha():
                return self[stem] + self[word[len(stem):]]
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        # Plain Latin letters are one piece: neither normalisation nor splitting changes them.
        elif word.isascii():
            ids = _packed([t.id for t in self.model.tokenize(word.lower())])
        elif max(word) < "ɐ" and (lower := word.lower()).isalpha():
            ids = _packed([t.id for t in self.model.tokenize(lower.encode().decode("latin-1").translate(_BYTE_CHARS))])
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
        self[word] = ids
        return ids


def _words_stand_alone(path: str) -> bool:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    steps = [x.get("type") for x in (spec.get("normalizer") or {}).get("normalizers", [])]
    split = next(iter((spec.get("pre_tokenizer") or {}).get("pretokenizers", [])), {})
    return (bool(spec["model"].get("end_of_word_suffix")) and steps == ["NFC", "Replace", "Lowercase"]
            and split.get("behavior") == "Removed" and bool(split.get("invert")))


@cache
def encoder(path: str):
    """A function from a text (null: empty) to its ids as bytes, without special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    if not _words_stand_alone(path):
        return lambda text: _packed(tokenizer.encode(text or "", add_special_tokens=False).ids)
    words = WordIds(tokenizer)
    return lambda text: b"".join(map(words.__getitem__, (text or "").replace("\n", " ").split(" ")))
