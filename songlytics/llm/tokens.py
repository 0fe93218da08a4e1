"""Token ids of texts, with a tokenizer file read once and sent to the tasks."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 400_000

#: The pre-tokenizer pattern whose words can be looked up one by one.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same pattern for lower-case printable ASCII and Latin-1 letters.
_LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+").findall
#: Words of such characters only, which normalization leaves as they are.
_LATIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*").fullmatch


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others get characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_LETTER_OF_BYTE = _byte_letters()


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file; by default one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts; remembers the ids of words where blanks always separate tokens."""

    def __init__(self, content: str) -> None:
        self.tokenizer = Tokenizer.from_str(content)
        settings = json.loads(content)
        self.by_word = (_WORD_PATTERN in json.dumps(settings["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\")
                        and "Lowercase" in json.dumps(settings["normalizer"]))
        self.special = any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in settings["added_tokens"])
        self.known: dict[str, bytes] = {"": b""}  # ids as unsigned 32-bit numbers

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        tokenize, rest = self.tokenizer.model.tokenize, []
        for word in words:
            if _LATIN(word) and "<|" not in word:
                letters = word.lower()
                parts = _LATIN_WORDS(letters)
                if not letters.isascii():
                    parts = ["".join([_LETTER_OF_BYTE[b] for b in part.encode()]) for part in parts]
                self.known[word] = array("I", [t.id for part in parts for t in tokenize(part)]).tobytes()
            else:
                rest.append(word)
        if rest:
            for word, encoded in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
                self.known[word] = array("I", encoded.ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens added."""
        if not self.by_word or self.special:
            return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        out = []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            missing = set(words).difference(self.known)
            if missing:
                self._learn(list(missing))
                if not self.known.keys() >= set(words):  # the memory was cleared
                    self._learn([w for w in set(words) if w not in self.known])
            out.append(np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32))
        return out


@functools.lru_cache(maxsize=1)
def encoder(content: str) -> Encoder:
    """One encoder per Python process, so that its word memory outlives a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(content)
