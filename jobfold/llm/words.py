"""Token ids of texts under a tokenizer that lowers case and drops white space.

Such a tokenizer cuts a text into runs of letters, single digits and runs of
other signs, and encodes each of these parts by itself. So each distinct part is
encoded once and the ids of a text are looked up, part by part. What is
remembered is bounded in bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Letters in lower case, and other signs, that every version of the Unicode tables tells apart alike.
LETTERS, SIGNS = "a-zªµºß-öø-įı-ſ", r"!-/:-@\[-`{-~¡-©«-±´¶-¸»¿×÷"
ONLY_PLAIN = re.compile(rf"[\t-\r A-Z0-9À-ÖØ-Þ{LETTERS}{SIGNS}]*")
WORD = re.compile(r"[^\t-\r ]+")
PART = re.compile(rf"[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[{SIGNS}]+")
#: Characters of a text that are cut at a time.
CHARS_AT_ONCE = 1 << 20
#: Bytes that newly used parts may take, and what each takes beside its text and ids; as many older ones are kept too.
REMEMBERED_BYTES, ENTRY_BYTES = 48 << 20, 150
#: The character that stands for each byte in a byte-level vocabulary.
KEPT_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in KEPT_BYTES)}


def slices(text: str) -> Iterator[str]:
    """The text in slices of about ``CHARS_AT_ONCE`` characters that end where a word ends."""
    start = 0
    while len(text) - start > CHARS_AT_ONCE:
        word = WORD.search(text, start + CHARS_AT_ONCE)
        end = word.end() if word else len(text)
        yield text[start:end]
        start = end
    yield text[start:] if start else text


@lru_cache(maxsize=1)
def _tokenizer(model: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordIds:
    """Ids of texts under the tokenizer whose file has the text ``model``.

    Make one for each task: Spark goes on using a Python process, and what it
    still remembered would be missing from the memory of later stages.
    """

    def __init__(self, model: str):
        self.tokenizer = _tokenizer(model)
        self.encode = self.tokenizer.model.tokenize
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def _learn(self, part: str) -> None:
        found = self.older.get(part)
        if found is None:
            written = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = array("I", [t.id for t in self.encode(written)]).tobytes()
        self.known[part] = found
        self.size += ENTRY_BYTES + len(part) + len(found)

    def _plain(self, text: str) -> bytes:
        parts = PART.findall(text.lower())
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            if self.size > REMEMBERED_BYTES:
                self.older, self.known, self.size = self.known, {}, 0
        for part in parts:
            if part not in self.known:
                self._learn(part)
        return b"".join(map(self.known.__getitem__, parts))

    def _is_plain(self, text: str) -> bool:
        return ONLY_PLAIN.fullmatch(text) is not None and not any(s in text for s in self.special)

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; special tokens in it become their ids."""
        found = []
        for part in slices(text):
            for plain in [part] if self._is_plain(part) else WORD.findall(part):
                if self._is_plain(plain):
                    found.append(self._plain(plain))
                else:
                    found.append(np.array(self.tokenizer.encode(plain, add_special_tokens=False).ids, "<u4").tobytes())
        return b"".join(found)
