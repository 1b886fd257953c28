"""Byte-level BPE token ids of whole texts, encoded word by word.

Byte-level tokenizers split a text into words first and merge bytes inside
each word only, so every word is encoded once per worker and then looked up.
``WordEncoder`` does the splitting and caching; how new words are encoded is
up to the function it is given.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable, Iterable, Iterator

# The words of byte-level BPE vocabularies, for characters on which Python's
# classes and Unicode's agree; texts with other characters are split by the
# tokenizers library.
_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_OTHER = re.compile("[^\\x00-\\x1b\\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-⁞₠-₿]")
_CUT = re.compile(r"(?<=\S)\s")
_SPAN_CHARS = 1 << 20
_CACHED_WORDS = 300_000
_WAITING_WORDS = 200_000


def _spans(text: str) -> Iterator[str]:
    """``text`` in parts of about a million characters, cut where white space
    follows something else: no word reaches across such a place."""
    at = 0
    while len(text) - at > _SPAN_CHARS and (cut := _CUT.search(text, at + _SPAN_CHARS)):
        yield text[at: cut.start()]
        at = cut.start()
    yield text[at:] if at else text


class WordEncoder:
    """Encodes texts as a byte-level BPE ``tokenizer.json`` file says.

    ``encode_words`` maps new words to their ids as bytes, little-endian
    unsigned 32-bit numbers.  It gets the new words of many texts at once.
    Special tokens found in a text become their own ids, as the tokenizers
    library does by default.
    """

    def __init__(self, tokenizer_json: str, encode_words: Callable[[list[str]], Iterable[bytes]]):
        from tokenizers import Tokenizer

        plain = json.loads(tokenizer_json)
        added = plain["added_tokens"]
        splitter = plain["pre_tokenizer"] or {}
        if (splitter.get("type"), splitter.get("add_prefix_space"), plain["normalizer"]) != ("ByteLevel", False, None) or any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self._split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"].to_bytes(4, "little") for t in added}
        self._specials = re.compile("(" + "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if added else None
        self._encode_words = encode_words
        self.forget()

    def forget(self) -> None:
        """Drop all words learnt so far, so that an idle worker does not hold them."""
        self._known, self._earlier = dict(self._special), {}

    def _words(self, text: str) -> list[str]:
        if text.isascii() and not re.search("[\x1c-\x1f]", text) or not _OTHER.search(text):
            return _WORD.findall(text)
        return [text[a:b] for _, (a, b) in self._split(text)]

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The words of ``text``, about a million characters at a time; a
        special token counts as a word."""
        for i, plain in enumerate(self._specials.split(text) if self._specials else [text]):
            if i % 2:
                yield [plain]
            elif plain:
                yield from map(self._words, _spans(plain))

    def _learn(self, words: set[str]) -> None:
        """Make sure that all ``words`` are known.  When too many are, those
        not used since the last time are forgotten."""
        if len(self._known) > _CACHED_WORDS:
            self._known, self._earlier = dict(self._special), self._known
        new = words.difference(self._known)
        again = new.intersection(self._earlier)
        self._known.update((word, self._earlier[word]) for word in again)
        if new := list(new.difference(again)):
            self._known.update(zip(new, self._encode_words(new)))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        waiting: list[list[list[str] | bytes]] = []
        size = 0

        def encode_waiting() -> None:
            self._learn(set(itertools.chain.from_iterable(p for parts in waiting for p in parts if isinstance(p, list))))
            for parts in waiting:
                parts[:] = [b"".join([p if isinstance(p, bytes) else b"".join(map(self._known.__getitem__, p)) for p in parts])]
        for text in texts:
            waiting.append([])
            for words in self._parts(text):
                waiting[-1].append(words)
                size += len(words)
                if size > _WAITING_WORDS:
                    encode_waiting()
                    size = 0
            if not size and waiting[-1]:
                yield from (parts[0] for parts in waiting)
                waiting = []
        encode_waiting()
        yield from (parts[0] for parts in waiting)

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))


class _Learning(dict):
    """Ids by word; a new word is encoded when it is first asked for."""

    def __init__(self, known: dict[str, bytes], encode_words: Callable[[list[str]], Iterable[bytes]]):
        super().__init__(known)
        self._encode_words = encode_words

    def __missing__(self, word: str) -> bytes:
        (self[word],) = self._encode_words([word])
        return self[word]


class TextEncoder(WordEncoder):
    """The same text by text, for an ``encode_words`` that gains nothing from
    many words at once: no words wait, and each is looked up only once."""

    def forget(self) -> None:
        self._known = _Learning(self._special, self._encode_words)

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            ids = []
            for words in self._parts(text):
                if len(self._known) > _CACHED_WORDS:
                    self.forget()
                ids.append(b"".join(map(self._known.__getitem__, words)))
            yield b"".join(ids)
