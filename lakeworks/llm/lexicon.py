"""Token ids of whole texts through a lexicon of frequent words, and back.

The frequent words form a minimal acyclic transducer: words share their beginnings and their
endings, and the numbers on the way add up to a word's place in the table of ids. The transducer
is one flat file that every worker maps into memory. Words that it lacks are merged exactly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from lakeworks.llm.frequency import most_frequent
from lakeworks.llm.word_encoding import WordEncoder
from lakeworks.session import scratch_path, stored

WORDS = 150_000     # most frequent words that are compiled, at most
LONGEST = 64        # bytes of a word up to which it may be among them
OCTETS = 1_500_000  # bytes of all of them, at most: the automaton has no more nodes than that
SLICE = 500         # documents encoded at once


class Node:
    __slots__ = ("edges", "final", "number", "words")

    def __init__(self):
        self.edges: dict[int, Node] = {}
        self.final = False
        self.number = -1
        self.words = 0

    def close(self) -> None:
        """Count the words that end at or below this node; its children are closed."""
        self.words = self.final + sum(n.words for n in self.edges.values())


def minimal_automaton(words: list[bytes]) -> list[Node]:
    """Nodes of the smallest acyclic automaton of sorted, distinct words; the first is the start."""
    root, nodes, same = Node(), [], {}
    path: list[tuple[Node, int, Node]] = []

    def settle(depth: int) -> None:
        while len(path) > depth:
            parent, octet, node = path.pop()
            key = (node.final, *((o, n.number) for o, n in node.edges.items()))
            if key not in same:
                same[key] = node
                node.number = len(nodes) + 1
                node.close()
                nodes.append(node)
            parent.edges[octet] = same[key]

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        settle(shared)
        node = path[-1][2] if path else root
        for octet in word[shared:]:
            path.append((node, octet, Node()))
            node = path[-1][2]
        node.final, last = True, word
    settle(0)
    root.number = 0
    root.close()
    return [root, *nodes]


def compiled(ids_of: dict[bytes, bytes]) -> np.ndarray:
    """The transducer as one array: five lengths, then edge keys, targets, numbers, final nodes, places and ids."""
    words = sorted(ids_of)
    keys, targets, numbers, finals = [], [], [], []
    for node in minimal_automaton(words):
        finals.append(int(node.final))
        before = int(node.final)
        for octet, child in node.edges.items():  # in byte order, as the words were
            keys.append(node.number * 256 + octet)
            targets.append(child.number)
            numbers.append(before)
            before += child.words
    ids = np.frombuffer(b"".join(ids_of[w] for w in words), "<i4")
    places = np.concatenate(([0], np.cumsum([len(ids_of[w]) // 4 for w in words], dtype=np.int64)))
    longest = max(map(len, words), default=0)
    head = [len(keys), len(finals), len(places), len(ids), longest]
    return np.concatenate([np.array(x, "<i4") for x in (head, keys, targets, numbers, finals, places, ids)])


class Transducer:
    """Looks up many words at once in a compiled lexicon."""

    def __init__(self, flat: np.ndarray):
        edges, nodes, places, ids, self.longest = flat[:5].tolist()
        bounds = np.cumsum([5, edges, edges, edges, nodes, places, ids])
        self.keys, self.targets, self.numbers, self.finals, self.places, self.table = (
            flat[a:b] for a, b in zip(bounds[:-1], bounds[1:]))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's number in the lexicon, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        octets = np.frombuffer(b"".join(words), np.uint8)
        node, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        alive = lengths <= self.longest
        for i in range(self.longest if len(self.keys) else 0):
            at = np.flatnonzero(alive & (lengths > i))
            if not len(at):
                break
            key = node[at] * 256 + octets[starts[at] + i]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            alive[at] = self.keys[edge] == key
            node[at] = self.targets[edge]
            number[at] += self.numbers[edge]
        return np.where(alive & (self.finals[node] == 1), number, -1)

    def ids(self, number: int) -> bytes:
        return self.table[self.places[number]:self.places[number + 1]].tobytes()


class LexiconEncoder(WordEncoder):
    """A word encoder that asks the memory-mapped lexicon before it merges."""

    def __init__(self, tokenizer_file: str, lexicon_name: str):
        super().__init__(tokenizer_file)
        self.lexicon_name = lexicon_name
        self.transducer: Transducer | None = None

    def encode(self, words: set[bytes]) -> dict[bytes, bytes]:
        if self.transducer is None:
            self.transducer = Transducer(np.memmap(SparkFiles.get(self.lexicon_name), "<i4", "r"))
        asked = list(words)
        numbers = self.transducer.find(asked).tolist()
        found = {w: self.transducer.ids(n) for w, n in zip(asked, numbers) if n >= 0}
        return found | super().encode({w for w, n in zip(asked, numbers) if n < 0})


def frequent_words(docs: DataFrame, text: str, limit: int) -> list[bytes]:
    """The most frequent words of a corpus, at most ``limit`` and ``OCTETS`` bytes.

    A word that a batch of texts has only once is not sent on to be counted: it can't be among the
    frequent ones, and the lexicon decides about speed only, never about ids. Nor is a long one, such
    as a whole clause of a text without spaces.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            seen = Counter()
            for value in part["text"]:
                seen.update(value.split())
            several = [(w, n) for w, n in seen.items() if n > 1 and len(w) <= LONGEST]
            yield pd.DataFrame(several, columns=["word", "n"])

    counted = docs.select(F.col(f"`{text}`").cast("binary").alias("text")).dropna().mapInPandas(count, "word binary, n long")
    total = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    words = most_frequent(total, "n", limit).sort_by([("n", "descending")])["word"].to_pylist()
    return words[:bisect_right(list(accumulate(map(len, words))), OCTETS)]


def build_lexicon(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = WORDS) -> str:
    """Compile the frequent words, hand the file to all executors, and return its name there."""
    spark = docs.sparkSession
    flat = compiled(WordEncoder(tokenizer_file).encode(set(frequent_words(docs, text, limit))))
    return _distribute(spark, flat.tobytes())


def _distribute(spark: SparkSession, content: bytes) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "lexicon"))
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = store.create(path)
    stream.write(bytearray(content))
    stream.close()
    store.deleteOnExit(path)
    spark.sparkContext.addFile(str(store.makeQualified(path)))
    return path.getName()


def round_trip(docs: DataFrame, tokenizer_file: str, lexicon_name: str, text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again, special tokens included.

    Returns the other columns as struct ``row``, with ``ids`` (little-endian unsigned 32-bit) and
    ``decoded``. A null text counts as empty; repeated rows are encoded each; an empty table gives
    no rows.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(LexiconEncoder(tokenizer_file, lexicon_name))

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        token = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        for part in parts:
            for i in range(0, len(part), SLICE):
                some = part.iloc[i:i + SLICE]
                ids = encoder.value.ids(some["text"].tolist())
                lists = [np.frombuffer(x, "<u4").tolist() for x in ids]
                if tokenizer.decoder is None:  # its tokens are then joined by spaces
                    decoded = [" ".join(map(token.__getitem__, x)) for x in lists]
                else:
                    decoded = tokenizer.decode_batch(lists, skip_special_tokens=False)
                yield some.drop(columns="text").assign(ids=ids, decoded=decoded)

    others = [c for c in docs.schema.fields if c.name != text]
    rows = docs.select(*[F.col(f"`{c.name}`").alias(f"c{i}") for i, c in enumerate(others)],
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    schema = StructType([*[StructField(f"c{i}", c.dataType) for i, c in enumerate(others)],
                         StructField("ids", BinaryType()), StructField("decoded", StringType())])
    row = F.struct(*[F.col(f"c{i}").alias(c.name) for i, c in enumerate(others)])
    return rows.mapInPandas(encode, schema).select(row.alias("row"), "ids", "decoded")
