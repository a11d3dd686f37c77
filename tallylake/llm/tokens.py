"""Encode text as token ids using a pretrained vocabulary and the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache, cached_property
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4

_WORD_BREAK = re.compile(r" (?=\S)")
_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40
_PROBE_TEXT = " It's  a  test, of the. \n\n Word 12 345\tbreaks.\n 'll é \u0301x ... \n"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
# Letters, optionally followed by punctuation (not apostrophes) and the first word of the next line.
_PLAIN_WORD = re.compile(
    rf"([{_LATIN_LETTERS}]+)([!-&(-/:-@]{{0,3}}\n?)((?<=\n)[{_LATIN_LETTERS}]+)?"
)
_PLAIN_PROBES = (
    _LATIN_LETTERS + _LATIN_LETTERS[::-1],
    "Word,",
    "word?!",
    "Word.\nNext",
    "a\nb",
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that can be broadcast: it is serialized as its definition and built lazily.

    Most tokenizers never merge across the space before a word. For those, each word's ids are kept
    in a bounded cache, which is several times faster than encoding every text from scratch and
    gives the same ids.
    """

    name: str
    definition: str = field(repr=False)
    specials_as_text: bool = False

    @classmethod
    def load(cls, path: str, specials_as_text: bool = False) -> Encoder:
        """Load a JSON vocabulary. ``specials_as_text`` encodes special tokens as plain text."""
        return cls(Path(path).stem, Path(path).read_text("utf-8"), specials_as_text)

    def __reduce__(self):
        return Encoder, (self.name, self.definition, self.specials_as_text)

    @property
    def version(self) -> str:
        """The name, and a digest that changes whenever the vocabulary does."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    @cached_property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def packed_ids(self, text: str) -> bytes:
        """Encode ``text`` as little-endian uint32 token ids, without adding special tokens."""
        if not self._splits_at_spaces or any(
            special in text for special in self._specials
        ):
            return self._encode(text)
        first, *words = _WORD_BREAK.split(text)
        return self._encode(first) + b"".join(map(self._words.__getitem__, words))

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(self.packed_ids(text), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _specials(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _words(self) -> _WordCache:
        return _WordCache(self._tokenizer, self._encode)

    @cached_property
    def _splits_at_spaces(self) -> bool:
        first, *words = _WORD_BREAK.split(_PROBE_TEXT)
        per_word_ids = self._encode(first) + b"".join(
            self._encode(f" {word}") for word in words
        )
        return (
            self._tokenizer.pre_tokenizer is not None
            and per_word_ids == self._encode(_PROBE_TEXT)
        )


class _WordCache(dict):
    """A cache of each word's token ids when preceded by a space.

    When full, it evicts the newest quarter of its entries, since common words tend to appear first.
    On a miss, a plain word takes a fast path: it is preprocessed per character and passed directly
    to the tokenizer's model, provided that probe strings show this matches the full tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[str], bytes]) -> None:
        def preprocess(text: str) -> str:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return " ".join(
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )

        self._encode = encode
        self._marks = cache(encode)
        self._model = tokenizer.model
        self._space = preprocess(" a")[:-1]
        self._forms = {ord(letter): preprocess(letter) for letter in _LATIN_LETTERS}
        letters = _PLAIN_PROBES[0]
        self._shortcut = preprocess(letters) == letters.translate(self._forms)
        self._shortcut &= all(
            self[word] == encode(f" {word}") for word in _PLAIN_PROBES
        )
        self.clear()

    def __missing__(self, word: str) -> bytes:
        plain_match = self._shortcut and _PLAIN_WORD.fullmatch(word)
        if not plain_match:
            ids = self._encode(f" {word}")
        elif not plain_match[2]:
            ids = self._from_model(self._space, word)
        else:
            stem, punctuation, next_word = plain_match.groups()
            ids = self[stem] + self._marks(punctuation)
            if next_word:
                # Word pairs that span a line break rarely recur, so they are not cached.
                return ids + (
                    self._from_model("", next_word) if self._space else self[next_word]
                )
        if len(self) >= _REMEMBERED_WORDS:
            for _ in range(_REMEMBERED_WORDS // 4):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _from_model(self, prefix: str, letters: str) -> bytes:
        tokens = self._model.tokenize(prefix + letters.translate(self._forms))
        return b"".join([token.id.to_bytes(ID_BYTES, "little") for token in tokens])
