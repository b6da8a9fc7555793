"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model of four-letter sequences,
learned from a bounded sample of labelled documents.  A text belongs to the
language whose model gives the lowest cross-entropy per character.  For
rejection each stretch of a text counts by the model that explains it best, so
that texts in several known languages stay and texts in none are rejected.

A sequence of characters is packed into one 64-bit number, 16 bits each, the
last character lowest, and the models' tables are sorted arrays of these.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwatch.llm.common import stored

ORDER = 4
UNDETERMINED = "und"
#: Characters scored at once; longer texts are scored in parts.
PART = 1 << 19
#: Characters that are taken to be in one language.
STRETCH = 64
#: Nats that any text may cost above its limit: a few odd characters, such as a code in a short text, don't reject it.
TOLERATED = 32.0
#: Nats per character, more than any text costs.
UNLIMITED = 1e6


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def characters(text: str) -> np.ndarray:
    """The text as the models see it: lower-cased letters, one blank for all else between them.

    It starts and ends with a blank; a text without letters is empty.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letter = _is_letter()[codes]
    if not letter.any():
        return np.zeros(0, np.uint64)
    codes = np.where(letter, (codes ^ codes >> 16) & 0xFFFF, 32)
    codes = np.concatenate([[32], codes, [32]])
    stays = np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])
    return codes[stays].astype(np.uint64)


def sequences(chars: np.ndarray) -> np.ndarray:
    """The packed sequence that ends at each character but the first; blanks precede the text."""
    padded = np.concatenate([np.full(ORDER - 2, 32, np.uint64), chars])
    packed = np.zeros(max(len(chars) - 1, 0), np.uint64)
    for i in range(ORDER):
        packed = packed << np.uint64(16) | padded[i:i + len(packed)]
    return packed


def _suffix(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * length) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class LanguageModels:
    """Kneser-Ney models of several languages over common tables."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: per language, its distinct sequences in ascending order and how often each occurs."""
        self.languages = sorted(counts)
        self._keys, self._chance = {}, {}  # by length: sequences, and each language's probability of the last character
        self._contexts, self._backoff = {}, {}  # by length: contexts, and the weight of the next shorter model after them
        by_length: dict[int, dict[str, tuple[np.ndarray, np.ndarray]]] = {ORDER: counts}
        for n in range(ORDER - 1, 0, -1):
            # a shorter sequence counts once for each character that can precede it
            by_length[n] = {lang: np.unique(_suffix(keys, n), return_counts=True)
                            for lang, (keys, _) in by_length[n + 1].items()}
        letters = np.unique(np.concatenate([keys for keys, _ in by_length[1].values()]))
        self._unseen = 1 / (len(letters) + 1)
        for n in range(1, ORDER + 1):
            self._add_length(n, by_length[n])

    def _add_length(self, n: int, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        keys = np.unique(np.concatenate([k for k, _ in counts.values()]))
        contexts = np.unique(keys >> np.uint64(16))
        direct = np.zeros((len(keys), len(self.languages)))
        backoff = np.ones((len(contexts), len(self.languages)))
        for i, lang in enumerate(self.languages):
            own, count = counts[lang]
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context = np.searchsorted(contexts, own >> np.uint64(16))
            total = np.bincount(context, count, len(contexts))
            followers = np.bincount(context, minlength=len(contexts))
            direct[np.searchsorted(keys, own), i] = (count - discount) / total[context]
            seen = total > 0
            backoff[seen, i] = discount * followers[seen] / total[seen]
        self._contexts[n], self._backoff[n] = contexts, backoff
        weight = backoff[np.searchsorted(contexts, keys >> np.uint64(16))]
        self._chance[n] = direct + weight * self.probabilities(_suffix(keys, n - 1), n - 1)
        self._keys[n] = keys
        if n == ORDER:
            self._log = np.log(self._chance[n]).astype(np.float32)

    def probabilities(self, keys: np.ndarray, n: int) -> np.ndarray:
        """Per sequence of ``n`` characters and language: the last one's probability after the others."""
        if n == 0:
            return np.full((len(keys), len(self.languages)), self._unseen)
        at, known = _find(self._keys[n], keys)
        found = self._chance[n][at]
        if not known.all():
            new = keys[~known]
            at, seen = _find(self._contexts[n], new >> np.uint64(16))
            weight = np.where(seen[:, None], self._backoff[n][at], 1.0)
            found[~known] = weight * self.probabilities(_suffix(new, n - 1), n - 1)
        return found

    def log_likelihood(self, keys: np.ndarray) -> np.ndarray:
        at, known = _find(self._keys[ORDER], keys)
        logs = self._log[at]
        if not known.all():
            logs[~known] = np.log(self.probabilities(keys[~known], ORDER))
        return logs

    def measure(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the texts cost, in nats: under each language, and by stretches.

        The first two arrays have a row for each text and a column for each
        language: the cost of the whole text, and that of the stretches which this
        language explains best.  The third has the number of characters in these.
        """
        whole, best, chars = np.zeros((3, len(texts), len(self.languages)))
        waiting, size = [], 0
        for i, text in enumerate(texts):
            keys = sequences(characters(text))
            for start in range(0, len(keys), PART):
                part = keys[start:start + PART]
                waiting.append((i, part))
                size += len(part)
                if size >= PART:
                    self._add_up(waiting, whole, best, chars)
                    waiting, size = [], 0
        self._add_up(waiting, whole, best, chars)
        return whole, best, chars

    def costs_if_unknown(self, texts: list[str], languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's cost per character, and what it would be if the text's language had no model.

        Without any model, all characters are as likely.
        """
        whole, best, chars = self.measure(texts)
        n = np.maximum(chars.sum(axis=1), 1)
        others = np.where(np.array(self.languages, object) == np.array(languages, object)[:, None], np.inf, whole)
        return best.sum(axis=1) / n, np.minimum(others.min(axis=1) / n, -np.log(self._unseen))

    def _add_up(self, parts: list[tuple[int, np.ndarray]], whole: np.ndarray, best: np.ndarray,
                chars: np.ndarray) -> None:
        if parts:
            logs = self.log_likelihood(np.concatenate([keys for _, keys in parts]))
            ends = np.cumsum([len(keys) for _, keys in parts])
            starts = np.concatenate([np.arange(end - len(keys), end, STRETCH) for end, (_, keys) in zip(ends, parts)])
            text = np.repeat([i for i, _ in parts], [-(-len(keys) // STRETCH) for _, keys in parts])
            cost = -np.add.reduceat(logs, starts, axis=0, dtype=np.float64)
            np.add.at(whole, text, cost)
            cheapest = cost.argmin(axis=1)
            np.add.at(best, (text, cheapest), cost.min(axis=1))
            np.add.at(chars, (text, cheapest), np.diff(starts, append=ends[-1]))


class LanguageIdentifier:
    """Fitted models with the cost per character, for each language, above which a text is rejected."""

    def __init__(self, models: LanguageModels | None, limits: np.ndarray):
        self.models = models
        self.limits = limits

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """Per text: language, its posterior probability (all languages being as likely), and rejection."""
        if self.models is None:
            return pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "rejected": True}, index=range(len(texts)))
        whole, best, chars = self.models.measure(texts)
        score = 1 / np.exp(whole.min(axis=1, keepdims=True) - whole).sum(axis=1)
        blank = chars.sum(axis=1) == 0
        return pd.DataFrame({
            "lang": np.where(blank, UNDETERMINED, np.array(self.models.languages, object)[whole.argmin(axis=1)]),
            "score": np.where(blank, 0.0, score),
            "rejected": blank | ((best - self.limits * chars).sum(axis=1) > TOLERATED)})


def _count(pdf: pd.DataFrame) -> pd.DataFrame:
    keys, counts = [], []
    for text in pdf["text"]:
        own = np.unique(sequences(characters(text)), return_counts=True)
        keys.append(own[0])
        counts.append(own[1])
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(where, np.concatenate(counts), len(distinct)).astype("<i8")
    return pd.DataFrame({"lang": pdf["lang"].iloc[:1], "keys": [distinct.tobytes()], "counts": [total.tobytes()]})


def fit_identifier(labelled: DataFrame, sample_docs: int = 500, margin: float = 1.1) -> LanguageIdentifier:
    """Learn the languages of ``labelled`` (columns doc_id, text, lang).

    At most ``sample_docs`` documents of each language are used, whatever the
    size of the input: those with the smallest hashes of their doc_id.  Four
    fifths of them are counted.  The others calibrate rejection, each language on
    its own and for texts of any length.  A language's limit lies halfway between
    what its texts cost per character and what they would cost if it were unknown,
    or at ``margin`` times the cost of its harder texts if that is more.  Medians
    and the 95th percentile are taken, so that a few mislabelled texts change
    little.  Rows with a null or a text without letters teach nothing.
    """
    ids = labelled.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_docs)
              .select("doc_id", (F.col("place") % 5 == 0).alias("calibrates")))
    # the chosen ids are few, so the texts needn't be shuffled to find theirs
    sample = stored(labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
                    .where(r"text rlike '\\p{L}'"), "language-sample")
    counted = (sample.where("not calibrates").select("lang", "text").groupBy("lang")
               .applyInPandas(_count, "lang string, keys binary, counts binary").collect())
    counts = {r.lang: (np.frombuffer(r["keys"], "<u8"), np.frombuffer(r["counts"], "<i8")) for r in counted}
    if not counts:
        return LanguageIdentifier(None, np.zeros(0))
    models = LanguageModels(counts)
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, unknown = shared.value.costs_if_unknown(batch["text"].to_pylist(), batch["lang"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(known), pa.array(unknown)],
                                             ["lang", "known", "unknown"])

    levels = (sample.where("calibrates").select("lang", "text")
              .mapInArrow(measure, "lang string, known double, unknown double").groupBy("lang")
              .agg(F.expr("(median(known) + median(unknown)) / 2").alias("halfway"),
                   F.percentile("known", F.lit(0.95)).alias("hard")).collect())
    found = {r.lang: max(r.halfway, margin * r.hard) for r in levels}
    # a language without calibration texts is judged as loosely as any other
    loosest = max(found.values(), default=UNLIMITED)
    return LanguageIdentifier(models, np.array([found.get(lang, loosest) for lang in models.languages]))


def language(docs: DataFrame, text: Column, identifier: LanguageIdentifier) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for each whole text.

    Null texts and texts without a letter have the language ``und``, score 0,
    and are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(identifier)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict([t.as_py() or "" for t in texts[i:i + 500]])
                     for i in range(0, len(texts), 500)]
            yield _as_struct(pd.concat(found))

    return identify(text)


def _as_struct(found: pd.DataFrame) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(found["lang"], pa.string()), pa.array(found["score"], pa.float64()),
         pa.array(found["rejected"], pa.bool_())], ["lang", "score", "rejected"])
