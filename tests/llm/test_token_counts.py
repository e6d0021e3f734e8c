"""The automaton counts what trying the longest token first at each place gives."""

import os
import random

import regex

from payerlake.llm.token_counts import END, WORDS, Automaton, read_vocabulary, token_counts
from samples import documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def greedy(word, tokens, longest):
    symbols, at, n = (*word.encode(), END), 0, 0
    while at < len(symbols):
        size = next((k for k in range(longest, 0, -1) if symbols[at : at + k] in tokens and at + k <= len(symbols)), 0)
        if not size:
            return 1
        at, n = at + size, n + 1
    return n


def test_automaton_equals_greedy_matching():
    rng = random.Random(6)
    tokens = {tuple(rng.choices(b"abc", k=rng.randint(1, 5))) + ((END,) if rng.random() < 0.4 else ()) for _ in range(40)}
    automaton = Automaton(tokens)
    for _ in range(3000):
        word = "".join(rng.choices("abcd", [9, 9, 9, 0.3], k=rng.randint(1, 14)))
        assert automaton.count(word) == greedy(word, tokens, 6), word


def test_counts_of_documents(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "Don't PANIC: 42 \U0001f600 naïve", "x" * 5000] + [prose(rng, 50) for _ in range(10)]
    tokens = set(read_vocabulary(FILE))
    longest = max(map(len, tokens))
    for row in token_counts(documents(spark, texts).withColumnRenamed("lang", "n_words"), FILE).collect():
        words = regex.findall(WORDS, (texts[row["doc_id"]] or "").lower())
        assert (row["n_words"], row["n_tokens"]) == (len(words), sum(greedy(w, tokens, longest) for w in words))
    assert token_counts(documents(spark, []), FILE).count() == 0
