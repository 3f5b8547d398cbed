"""Text helpers: document cleaning expressions, tokens, and the sentence-aware word chunker."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.session import ship_by_value

SENTENCE_END = (".", "!", "?")
_WS = re.compile(r"\S+")

ship_by_value(__name__)


def clean_text(c: Column) -> Column:
    """Line breaks become one space; runs of spaces or tabs directly before a full stop go."""
    one_line = F.regexp_replace(c, r"\r\n|\n|\r", " ")
    return F.regexp_replace(one_line, r"[ \t]+\.", ".")


def word_count(c: Column) -> Column:
    """Number of maximal runs of non-white-space characters (NULL stays NULL)."""
    return F.when(c.isNotNull(), F.size(F.regexp_extract_all(c, F.lit(r"(\S+)"), 1))).cast("int")


def tokens(c: Column) -> Column:
    """Lower-case word tokens (letters and digits), for lexical scoring."""
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{N}]+"), lambda t: F.length(t) > 0)


def chunk_words(words: list[str], max_words: int = 500, overlap: int = 50) -> list[list[str]]:
    """Pack whole sentences into chunks of at most ``max_words`` words.

    Every chunk after the first starts with the last ``overlap`` words of the previous one.
    A chunk closes at a sentence end, unless a sentence does not fit even in a chunk that
    holds only the overlap, in which case that sentence is split.
    """
    sentences, cur_s = [], []
    for w in words:
        cur_s.append(w)
        if w.endswith(SENTENCE_END):
            sentences.append(cur_s)
            cur_s = []
    if cur_s:
        sentences.append(cur_s)
    chunks: list[list[str]] = []
    cur: list[str] = []
    fresh = False  # the current chunk holds words not yet in any chunk
    for s in sentences:
        while s:
            room = max_words - len(cur)
            if len(s) <= room:
                cur, s, fresh = cur + s, [], True
            elif fresh:
                chunks.append(cur)
                cur, fresh = cur[-overlap:] if overlap else [], False
            else:
                cur, s = cur + s[:room], s[room:]
                chunks.append(cur)
                cur, fresh = cur[-overlap:] if overlap else [], False
    if fresh:
        chunks.append(cur)
    return chunks


def split_words(text: str | None) -> list[str]:
    return _WS.findall(text) if text else []
