"""Remove long passages that an earlier document already has.

A window is a run of consecutive words.  Two filters narrow the corpus down to
windows that occur in several documents: one over each window's anchor (the
smallest hash of the short shingles inside it), one over the windows that pass
it.  What passes both is cut into pieces of windows with a common anchor, so
that equal windows always meet in one shard.

Each shard builds suffix automata of its pieces in the order of their
documents.  A piece is first streamed through the automaton of all earlier
ones: where the longest match reaches the window's length, the words are
removed.  Only then is it added.  Equal pieces are streamed once.

An anchor with too many words for one automaton, such as that of a line in a
third of all documents, is not matched in a shard.  Its pieces are cut into
their windows, and these are dealt by their own hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.llm.common import free_name, stored
from kpiwatch.llm.repeats import RepeatFilter, repeat_filter

#: An odd factor with well-spread bits, for hashing runs of words.
FACTOR = 0x9E3779B97F4A7C15
SHINGLE_WORDS = 8
#: The filters have from 2**27 to 2**30 bits (16 to 128 MB), about one for each word between these bounds.
FILTER_BITS = range(27, 31)
BYTES_PER_WORD = 6


class SuffixAutomaton:
    """All runs of words of the texts added so far."""

    def __init__(self):
        self._next: list[dict[str, int]] = [{}]
        self._link, self._length = [-1], [0]

    def _state(self, length: int, following: dict[str, int], link: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(link)
        return len(self._next) - 1

    def _split(self, state: int, word: str) -> int:
        """The state for exactly the longest run of ``state`` and then ``word``."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._state(self._length[state] + 1, dict(self._next[target]), self._link[target])
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def add(self, words: list[str]) -> None:
        last = 0
        for word in words:
            if word in self._next[last]:
                last = self._split(last, word)
                continue
            new = self._state(self._length[last] + 1, {}, 0)
            while last >= 0 and word not in self._next[last]:
                self._next[last][word] = new
                last = self._link[last]
            if last >= 0:
                self._link[new] = self._split(last, word)
            last = new

    def matching_lengths(self, words: list[str]) -> Iterator[int]:
        """For each word, the longest run ending there that an added text has."""
        state, length = 0, 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state = self._next[state][word]
                length += 1
            yield length


def _word_hashes(words: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for w in words), np.uint64, len(words))


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words."""
    power = np.cumprod(np.full(len(words), FACTOR, np.uint64))
    inverse = np.cumprod(np.full(len(words), pow(FACTOR, -1, 1 << 64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power)])
    mixed = (total[length:] - total[:-length]) * inverse[:len(words) - length + 1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(FACTOR)
    return mixed ^ mixed >> np.uint64(29)


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_end[:len(values) - width + 1], from_start[width - 1:len(values)])


def windows(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor and the hash of every window of ``length`` words."""
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = _word_hashes(words)
    shingle = min(SHINGLE_WORDS, length)
    return _least_of(_run_hashes(hashes, shingle), length - shingle + 1), _run_hashes(hashes, length)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _pieces(words: list[bytes], length: int, anchors_again: RepeatFilter,
            windows_again: RepeatFilter) -> Iterator[tuple[int, int, bytes]]:
    """Anchor, first word and text of every run of repeated windows with the same anchor."""
    anchor, window = windows(words, length)
    at = np.flatnonzero(anchors_again.holds(anchor))
    at = at[windows_again.holds(window[at])]
    if len(at):
        breaks = np.flatnonzero((np.diff(at) > 1) | (anchor[at[1:]] != anchor[at[:-1]])) + 1
        for start, end in zip([0, *breaks.tolist()], [*breaks.tolist(), len(at)]):
            first, last = int(at[start]), int(at[end - 1])
            yield int(anchor[first].astype(np.int64)), first, b" ".join(words[first:last + length])


def _match_shard(length: int) -> Callable:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Streams pieces, sorted by anchor and first document, through the automaton of the earlier ones."""
        anchor, doc, automaton, waiting = None, None, SuffixAutomaton(), []
        for batch in batches:
            spans = []
            for new_anchor, new_doc, piece in zip(*(batch[c].to_pylist() for c in ("anchor", "first_doc", "piece"))):
                if new_anchor != anchor:
                    anchor, doc, automaton, waiting = new_anchor, new_doc, SuffixAutomaton(), []
                if new_doc != doc:  # a document's own pieces don't count as earlier
                    for words in waiting:
                        automaton.add(words)
                    doc, waiting = new_doc, []
                words = piece.decode().split(" ")
                found = [end + 1 for end, n in enumerate(automaton.matching_lengths(words)) if n >= length]
                spans.append([{"first": end - length, "last": end} for end in found])
                if len(found) <= len(words) - length:
                    waiting.append(words)
            yield pa.RecordBatch.from_arrays(
                [batch["piece_key"], batch["first_doc"],
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
                ["piece_key", "first_doc", "spans"])

    return match


def _windows_of(length: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each window of each piece: its hash and its first word's place in the piece."""
        for batch in batches:
            for key, doc, piece in zip(*(batch[c].to_pylist() for c in ("piece_key", "first_doc", "piece"))):
                words = piece.split(b" ")
                found = [xxhash.xxh3_128_digest(b" ".join(words[i:i + length])) for i in range(len(words) - length + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.binary()), pa.array([key] * len(found), pa.binary()),
                     pa.array([doc] * len(found), pa.int64()), pa.array(range(len(found)), pa.int32())],
                    ["window", "piece_key", "first_doc", "first"])

    return cut


_SPANS = "array<struct<first: int, last: int>>"


def _match_windows(pieces: DataFrame, length: int) -> DataFrame:
    """What ``_match_shard`` finds, by grouping equal windows; no task needs the pieces of an anchor together."""
    cut = stored(pieces.select("piece_key", "first_doc", "piece").mapInArrow(
        _windows_of(length), "window binary, piece_key binary, first_doc bigint, first int"), "passage-windows")
    # most windows of a crowded anchor are in one piece only; only the others are joined
    repeated = (cut.groupBy("window").agg(F.min("first_doc").alias("earliest"), F.max("first_doc").alias("latest"))
                .where("earliest < latest").select("window", "earliest"))
    spans = (cut.join(repeated, "window").where("first_doc > earliest")
             .groupBy("piece_key").agg(F.collect_list(F.struct("first", (F.col("first") + length).alias("last"))).alias("spans")))
    return (pieces.select("piece_key", "first_doc").join(spans, "piece_key", "left")
            .select("piece_key", "first_doc", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")))


def filter_bits_for(n_bytes: int) -> int:
    """The filters' size, as a power of two, for texts of ``n_bytes`` in all."""
    return min(max((n_bytes // BYTES_PER_WORD).bit_length(), FILTER_BITS[0]), FILTER_BITS[-1])


def drop_repeated_passages(docs: DataFrame, window_words: int = 50, filter_bits: int | None = None,
                           shard_words: int = 200_000) -> DataFrame:
    """``docs`` without the passages that a document with a smaller doc_id has.

    Words are what blanks separate.  A word is removed if it lies in a window
    of ``window_words`` words that also occurs in a document with a smaller
    doc_id, whether or not that one keeps it.  ``text`` becomes the words that
    are left, joined by one blank, and two columns are added: ``n_words``
    (before removal) and ``n_removed``; columns of these names are replaced.
    A null text has no words.  Rows with the same doc_id never take words from
    each other, and rows without a doc_id neither lose words nor cost others any.

    The filters have 2**filter_bits bits each; by default they grow with the
    input up to 2**30 bits.  When they fill up, more windows are matched, with the
    same result.  Anchors whose pieces have more than ``shard_words`` words in all
    are matched window by window, also with the same result.
    """
    spark = docs.sparkSession
    text_key = free_name(docs, "text_key")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    if filter_bits is None:
        filter_bits = filter_bits_for(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def anchors(text: str | None) -> np.ndarray:
        return np.unique(windows(_words(text), window_words)[0])

    anchors_again = spark.sparkContext.broadcast(repeat_filter(texts.select("text"), anchors, filter_bits))

    def anchored(text: str | None) -> np.ndarray:
        anchor, window = windows(_words(text), window_words)
        return np.unique(window[anchors_again.value.holds(anchor)])

    windows_again = spark.sparkContext.broadcast(repeat_filter(texts.select("text"), anchored, filter_bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*(batch[c] for c in ("doc_id", "text_key", "text"))):
                rows += [(xxhash.xxh3_128_digest(piece), anchor, doc_id.as_py(), key.as_py(), first, piece.count(b" ") + 1, piece)
                         for anchor, first, piece in _pieces(_words(text.as_py()), window_words,
                                                             anchors_again.value, windows_again.value)]
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64(),
                                                          pa.int32(), pa.int32(), pa.binary()))],
                ["piece_key", "anchor", "doc_id", "text_key", "start", "n_words", "piece"])

    pieces = stored(texts.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        cut, "piece_key binary, anchor bigint, doc_id bigint, text_key bigint, start int, n_words int,"
        " piece binary"), "passages")
    crowded = stored(pieces.groupBy("anchor").agg(F.sum("n_words").alias("n_words"))
                     .where(F.col("n_words") > shard_words).select("anchor"), "crowded-anchors")

    def distinct(some: DataFrame) -> DataFrame:
        return some.groupBy("anchor", "piece_key", "piece").agg(F.min("doc_id").alias("first_doc"))

    matched = stored(distinct(pieces.join(crowded, "anchor", "left_anti"))
                     .repartition("anchor").sortWithinPartitions("anchor", "first_doc")
                     .mapInArrow(_match_shard(window_words), f"piece_key binary, first_doc bigint, spans {_SPANS}"),
                     "matched-passages")
    if not crowded.isEmpty():
        by_window = stored(distinct(pieces.join(crowded, "anchor", "left_semi")), "crowded-passages")
        matched = matched.union(stored(_match_windows(by_window, window_words), "matched-windows"))
    # a later document loses the whole piece, the first one what still earlier documents have of it
    whole = F.expr("array(struct(0 as first, n_words as last))")
    lost = (pieces.drop("anchor", "piece").join(matched, "piece_key")
            .withColumn("spans", F.when(F.col("doc_id") > F.col("first_doc"), whole).otherwise(F.col("spans")))
            .where("size(spans) > 0")
            .select("doc_id", "text_key", F.expr("transform(spans, s -> struct(s.first + start as first, s.last + start as last))").alias("spans"))
            .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans")))

    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            kept, counts, removed = [], [], []
            for text, own in zip(texts, spans):
                words = _words(text.as_py())
                stays = np.ones(len(words), bool)
                for span in own.as_py() or ():
                    stays[span["first"]:span["last"]] = False
                kept.append(b" ".join([words[i] for i in np.flatnonzero(stays)]).decode())
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["text", "n_words", "n_removed"])

    spans, result = free_name(docs, "spans"), free_name(docs, "kept_words")
    lost = lost.withColumnsRenamed({"text_key": text_key, "spans": spans})
    return (docs.withColumn(text_key, F.xxhash64("text")).join(lost, ["doc_id", text_key], "left")
            .withColumn(result, keep("text", spans))
            .withColumns({c: F.col(result)[c] for c in ("text", "n_words", "n_removed")})
            .drop(text_key, spans, result))
