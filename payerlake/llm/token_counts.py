"""Token counts: greedy longest-match word pieces, counted in linear time.

A vocabulary trie with failure links (as in Aho-Corasick matching) is walked
once over each word. A link that is followed stands for tokens that greedy
matching has settled; how many is stored with the link, so no piece is built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Runs of letters, single digits and runs of other marks; English contractions apart.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
END = 256  # the symbol after a word's last byte
WORD_END = "</w>"
# Words remembered per Python worker before it starts anew; bounds memory, not results.
REMEMBERED = 500_000


def byte_alphabet() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for the 256 byte values."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """Tokens of a byte-level vocabulary file with word-end marks, as symbol sequences."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]["vocab"]
    alphabet, tokens = byte_alphabet(), []
    for token in model:
        last = token.endswith(WORD_END)
        letters = token.removesuffix(WORD_END) if last else token
        if letters and all(c in alphabet for c in letters):
            tokens.append((*(alphabet[c] for c in letters), *([END] if last else [])))
    return tokens


class Automaton:
    """Counts the greedy longest-match tokens of a word; a word that can't be matched counts as one."""

    def __init__(self, tokens: Iterable[tuple[int, ...]]):
        self.next: list[dict[int, int]] = [{}]
        whole = {0: False}
        for token in tokens:
            node = 0
            for symbol in token:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                node = self.next[node][symbol]
            whole[node] = True
        # link[v]: the state that remains once popped[v] tokens are settled; -1: no match.
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.next[parent].items():
                queue.append(node)
                if whole.get(node):
                    self.link[node], self.popped[node] = 0, 1
                    continue
                state, count = self.link[parent], self.popped[parent]
                while state >= 0 and symbol not in self.next[state]:
                    count += self.popped[state]
                    state = self.link[state]
                if state >= 0:
                    self.link[node], self.popped[node] = self.next[state][symbol], count

    def count(self, word: str) -> int:
        state = count = 0
        for symbol in (*word.encode("utf-8", "replace"), END):
            while symbol not in self.next[state]:
                count += self.popped[state]
                state = self.link[state]
                if state < 0:
                    return 1
            state = self.next[state][symbol]
        while state:
            count += self.popped[state]
            state = self.link[state]
            if state < 0:
                return 1
        return count


class WordCounts(dict):
    """Remembers the count of each word seen, up to REMEMBERED words."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = self.automaton.count(word)
        return count


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and greedy word-piece tokens of each whole text, lower-cased.

    Returns ``id, n_words, n_tokens``, one row per input row; null or empty
    texts have 0 of both. ``vocabulary`` is the path of a vocabulary file on
    the driver, which sends its tokens (a fixed, small set) to the tasks.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, words = WordCounts(Automaton(tokens.value)), regex.compile(WORDS)
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                found = words.findall((text.as_py() or "").lower())
                n_words.append(len(found))
                n_tokens.append(sum(map(known.__getitem__, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["id", "n_words", "n_tokens"])

    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return texts.mapInArrow(count, "id long, n_words long, n_tokens long").withColumnRenamed("id", id_col)
