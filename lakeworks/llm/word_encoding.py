"""Exact token ids of whole texts from the ids of their words.

The tokenizers this is for split at white space before they merge, so the ids of a text are
those of its words put together, and a word has to be encoded only once.
"""

from __future__ import annotations

from array import array
from string import punctuation

from tokenizers import Tokenizer

REMEMBERED = 64 << 20  # bytes of words and their ids that an encoder keeps before it drops those not in use
ENTRY = 150            # bytes that each of them takes beside its own
LONGEST = 64           # bytes of a word up to which it is remembered; longer ones rarely come again

PLAIN_BELOW = "\u0250"  # Latin letters up to here are composed already and lower-case one by one
DOTTED_I = "\u0130"     # except this one


def byte_letters() -> dict[int, int]:
    """How byte-level models write bytes: visible characters as they are, the others from U+0100 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in seen]
    return {b: 256 + i for i, b in enumerate(others)}


BYTE_LETTERS = byte_letters()


class WordEncoder:
    """Token ids by a lower-casing word tokenizer, as little-endian unsigned 32-bit integers.

    Made to be broadcast: each Python worker then fills one memory of words over all its tasks.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer_file = tokenizer_file
        self.tokenizer: Tokenizer | None = None
        self.known: dict[bytes, bytes] = {}
        self.marks: dict[bytes, bytes] = {}
        self.passing: list[bytes] = []  # long words of the last texts
        self.held = 0

    def _whole(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _letters(self, word: bytes) -> bytes:
        """Ids of a lower-case word of composed Latin letters, which need no normalising."""
        plain = word.decode() if word.isascii() else word.decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(plain)]).tobytes()

    def encode(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids by word. Capitals and marks around a word of Latin letters don't change its merges."""
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_file(self.tokenizer_file)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        found, others, known, marks = {}, [], self.known, self.marks
        ends = punctuation.encode()
        for word in words:
            bare = word.lower().rstrip(ends)
            if not bare.isalpha():  # not of ASCII letters alone
                plain = bare.decode()
                if not (plain.isalpha() and max(plain) < PLAIN_BELOW and DOTTED_I not in plain):
                    others.append(word)
                    continue
                bare = plain.lower().encode()
            ids = known.get(bare) or found.get(bare)
            if ids is None:
                ids = found[bare] = self._letters(bare)
            mark = word[len(bare):]
            if mark:
                if mark not in marks:
                    marks[mark] = self._whole([mark])[0]
                ids += marks[mark]
            found[word] = ids
        found.update(zip(others, self._whole(others)))
        return found

    def split(self, texts: list[bytes]) -> list[list[bytes]]:
        """Each text's runs without ASCII white space; afterwards ``known`` has the ids of them all."""
        words = [t.split() for t in texts]
        here = set().union(*words)
        for word in self.passing:
            del self.known[word]
        if self.held > REMEMBERED:
            self.known = {w: self.known[w] for w in here & self.known.keys()}
            self.held = sum(map(len, self.known)) + sum(map(len, self.known.values())) + ENTRY * len(self.known)
            self.marks.clear()
        found = self.encode(here - self.known.keys())
        self.passing = [w for w in found if len(w) > LONGEST]
        self.held += sum(map(len, found)) + sum(map(len, found.values())) + ENTRY * len(found)
        self.held -= sum(len(w) + len(found[w]) + ENTRY for w in self.passing)
        self.known.update(found)
        return words

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text."""
        words, known = self.split(texts), self.known
        return [b"".join(map(known.__getitem__, w)) for w in words]
