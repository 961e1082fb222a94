"""Token ids of many texts by the ``tokenizers`` library, each distinct word encoded once.

Invented names, rare words and markup make corpora long-tailed, yet most words
repeat. Both supported splitters never join text across white space, so the
ids of a text are the ids of its words in order; words already seen come from
a cache. Texts in which white space runs could be split otherwise go to the
library whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

IDS = np.dtype("<u4")
#: Three white space characters in a row, or two at the end: byte-level splitters may join them.
LONG_GAPS = re.compile(r"\s\s(?:\s|$)")
#: White space to Python but not to the tokenizers.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Both vocabularies spell bytes as characters: printable ones as themselves, the others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))
SPACE = chr(SPELLING[ord(" ")])
#: Distinct words kept at a time by one worker.
CACHE_WORDS = 1_200_000
#: Characters whose words are looked up together.
PORTION = 4_000_000


class WordTokenizer:
    """Ids as little-endian unsigned 32-bit bytes; equal to encoding each whole text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.cache: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.by_space = not any(token.endswith("</w>") for token in vocabulary)
        edge = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, number in vocabulary.items():
            edge[number] = token.startswith("Ġ") if self.by_space else token.endswith("</w>")
        self.edge = edge
        self.added = re.compile("|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.stops = {mark: self._whole(mark) for mark in ".,\n"}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, IDS).tobytes()

    def _uneven(self, text: str) -> bool:
        """Whether only the whole text will do, as its white space could be split otherwise or it spells out a special token."""
        return bool(self.added.search(text)) or bool(LONG_GAPS.search(text) or "\0" in text if self.by_space else SEPARATORS.search(text))

    def _words(self, texts: list[str]) -> pa.ListArray:
        """The words of each text, each with the space before it where that counts; some may be empty."""
        if self.by_space:
            marked = [text.replace("\n", "\0\n\0").replace(" ", "\0 ") for text in texts]
            return pc.split_pattern(pa.array(marked, pa.large_string()), "\0")
        return pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))

    def _learn(self, words: Iterable[str]) -> None:
        """Encode new words.

        Words of Latin-1 letters are one unit to the splitters and go straight to the
        vocabulary's merges; other plain words are joined in one call and cut at
        their edges, and the rest are encoded one by one.
        """
        cache, stops, merges = self.cache, self.stops, self.model.tokenize
        plain, first, ended, odd = {}, {}, [], []
        for word in words:
            stem = word[:-1] if word[-1:] in stops and len(word) > 1 else word
            if not self.by_space and not stem.lower()[-1:].isalpha():
                stem = word  # a mark that lower-casing adds would join the punctuation
            letters = stem[1:] if self.by_space else stem
            if letters.isalpha() and (not self.by_space or stem[0] == " " or stem.isalpha()):
                if stem in cache:
                    pass
                elif stem.isascii() or max(stem) <= "ÿ":
                    unit = stem if self.by_space else stem.lower()
                    unit = unit.replace(" ", SPACE) if stem.isascii() else unit.encode().decode("latin-1").translate(SPELLING)
                    cache[stem] = array("I", [token.id for token in merges(unit)]).tobytes()
                else:
                    (plain if not self.by_space or stem[0] == " " else first)[stem] = None
                if stem is not word:
                    ended.append(word)
            else:
                odd.append(word)
        if first:  # line starts: no space before them
            names, line_end = list(first), np.frombuffer(stops["\n"], IDS)[0]
            ids = np.array(self.tokenizer.encode("\n".join(["", *names]), add_special_tokens=False).ids, IDS)
            cuts = [*np.flatnonzero(ids == line_end).tolist(), len(ids)]
            raw = ids.tobytes()
            cache.update((name, raw[4 * a + 4 : 4 * b]) for name, a, b in zip(names, cuts, cuts[1:], strict=False))
        if plain:
            names = list(plain)
            ids = np.array(self.tokenizer.encode(("" if self.by_space else " ").join(names), add_special_tokens=False).ids, IDS)
            cuts = np.flatnonzero(self.edge[ids])
            if len(cuts) == len(names):
                bounds = [*cuts.tolist(), len(ids)] if self.by_space else [0, *(cuts + 1).tolist()]
                raw = ids.tobytes()
                cache.update((name, raw[4 * a : 4 * b]) for name, a, b in zip(names, bounds, bounds[1:]))
            else:
                odd += names
        for word, found in zip(odd, self.tokenizer.encode_batch(odd, add_special_tokens=False)):
            cache[word] = np.array(found.ids, IDS).tobytes()
        for word in ended:
            cache[word] = cache[word[:-1]] + stops[word[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; about ``PORTION`` characters are worked on at a time."""
        found, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= PORTION or end == len(texts):
                found += self._encode(texts[start:end])
                start, size = end, 0
        return found

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Look each distinct word up once, and put the ids in the words' places."""
        if len(self.cache) > CACHE_WORDS:
            self.cache = {"": b""}
        uneven = [self._uneven(text) for text in texts]
        words = self._words(["" if whole else text for whole, text in zip(uneven, texts)])
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn([word for word in distinct if word not in self.cache])
        ids = pa.array(map(self.cache.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        raw = data.to_pybytes() if data else b""
        return [self._whole(text) if whole else raw[a:b] for whole, text, a, b in zip(uneven, texts, ends, ends[1:])]


_LOADED: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker process's tokenizer for a file; loaded once, its cache shared by the worker's tasks."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]
