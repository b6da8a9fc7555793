"""Token counts under a unigram model, by dynamic programming over a trie.

A text's tokens are the most probable way to cut each of its pre-tokens into
pieces of a published vocabulary.  The distinct pre-tokens are inserted in a
trie.  Each node stands for a prefix and holds its forward score, the best log
probability of any way to cut it, with the number of pieces of that way; it is
computed once, when the prefix is first met.  The last node of a pre-token
thus holds its token count.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kpiwatch.llm.byte_bpe import read_ranks
from kpiwatch.llm.chunks import LONGEST_KEPT, cut_chunks, pre_tokens
from kpiwatch.llm.words import in_parts

#: Pre-tokens of more bytes are scored on their own, so that one can't fill the trie.
LONGEST_SHARED = 100
#: Bytes of text that are counted at a time; a longer text is counted on its own.
PART = 4 << 20


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities by Zipf's law: a token's frequency is inverse to its rank."""
    total = log(sum(1 / (r + 1) for r in ranks.values()))
    return {token: -log(rank + 1) - total for token, rank in ranks.items()}


class PrefixTrie:
    """Forward scores and piece counts of all prefixes met so far."""

    def __init__(self, scores: dict[bytes, float], most_nodes: int = 1_000_000):
        # tokens with their scores, and all ends of tokens
        self._known = dict.fromkeys((t[i:] for t in scores for i in range(1, len(t))), -inf) | scores
        self._most_nodes = most_nodes
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, int] = {}  # by parent and byte
        self._nodes = [(0.0, 0)]

    def _forward(self, token: bytes, end: int, before: list[tuple[float, int]]) -> tuple[float, int]:
        """Score and pieces of ``token[:end]``, given those of all shorter prefixes."""
        best, pieces = -inf, 0
        for start in range(end - 1, -1, -1):
            score = self._known.get(token[start:end])
            if score is None:  # no token ends with this
                break
            score += before[start][0]
            if score > best:
                best, pieces = score, before[start][1] + 1
        return best, pieces

    def count(self, token: bytes) -> int:
        """Number of pieces of the most probable way to cut ``token``; the shorter last piece wins a tie."""
        before = [(0.0, 0)]
        if len(token) > LONGEST_SHARED:
            for end in range(1, len(token) + 1):
                before.append(self._forward(token, end, before))
            return before[-1][1]
        if len(self._nodes) > self._most_nodes:
            self._clear()
        node = 0
        for end, byte in enumerate(token, 1):
            step = node << 8 | byte
            node = self._children.get(step)
            if node is None:
                node = self._children[step] = len(self._nodes)
                self._nodes.append(self._forward(token, end, before))
            before.append(self._nodes[node])
        return before[-1][1]


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of the chunks it has met."""

    def __init__(self, scores: dict[bytes, float], remembered: int = 600_000):
        self._trie = PrefixTrie(scores)
        self._counts: dict[bytes, int] = {}
        self._remembered = remembered

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a null text has none."""
        chunks, borders = cut_chunks(texts)
        met = chunks.dictionary.to_pylist()
        if len(self._counts) + len(met) > self._remembered:
            self._counts.clear()
        new = [c for c in met if c not in self._counts]
        for chunk in new:
            self._counts[chunk] = sum(map(self._trie.count, pre_tokens(chunk)))
        counts = np.array([self._counts[c] for c in met], np.int64)
        for chunk in new:
            if len(chunk) > LONGEST_KEPT:
                del self._counts[chunk]
        return np.diff(np.append(0, np.cumsum(counts[chunks.indices.to_numpy()]))[borders])

    def count(self, text: str) -> int:
        return int(self.count_all(pa.array([text], pa.string()))[0])


def count_tokens(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """Number of tokens (bigint) of each whole text; null and empty texts have none."""
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(zipf_scores(ranks.value))
        for texts in batches:
            for part in in_parts(texts, PART):
                yield pa.array(counter.count_all(part))

    return count(text)
