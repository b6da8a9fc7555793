"""Quality rules that clean a document line by line before judging it.

Lines that fail a rule are removed: unfinished lines (no sentence mark),
navigation (menus, breadcrumbs, tables of links), garbled text and boilerplate.  A document
that loses too much of its text that way is rejected, and so is one that is
too short or repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Marks that a sentence can end with, in several scripts.
SENTENCE_MARKS = re.compile(r"[.!?:;…。！？؟।]")
#: Signs between the entries of menus and breadcrumbs, and those that litter garbled text.
SIGNS = re.compile(r"[#*$%&|<>»«›‹•·]")
#: Phrases of notices, forms and footers, in English, German, French and Spanish.
BOILERPLATE = re.compile(
    r"\b(?:accept (?:all )?cookies|all rights reserved|click here|cookie policy|enable javascript"
    r"|lorem ipsum|privacy policy|sign up for our|terms of (?:use|service)|subscribe to our"
    r"|alle rechte vorbehalten|allgemeine geschäftsbedingungen|cookies (?:akzeptieren|zulassen)|datenschutzerklärung"
    r"|hier klicken|javascript aktivieren|newsletter (?:abonnieren|bestellen)"
    r"|accepter (?:tous )?les cookies|activer javascript|cliquez ici|conditions (?:générales )?d['’]utilisation"
    r"|inscrivez-vous à notre|mentions légales|politique de confidentialité|tous droits réservés"
    r"|aceptar (?:todas )?las cookies|aviso legal|haga clic aquí|política de (?:cookies|privacidad)"
    r"|suscríbete a nuestr[ao]|términos (?:de uso|del servicio)|todos los derechos reservados)\b", re.IGNORECASE)

MIN_WORDS = 50
#: Percent of the words that may lie in repeated windows of three words.
MAX_REPEATED = 50
#: Lines of fewer words need no sentence mark, as headings have none.
HEADING_WORDS = 12
#: Percent of the words that the line rules may remove.
MAX_LOST = 50


def line_fails(line: str, n_words: int) -> bool:
    """Whether a line is unfinished, navigation, littered with signs or boilerplate."""
    signs = len(SIGNS.findall(line))
    return (signs >= 2 and signs * 4 >= n_words
            or n_words >= HEADING_WORDS and not SENTENCE_MARKS.search(line)
            or BOILERPLATE.search(line) is not None)


def repeated_words(words: list[str]) -> int:
    """Words inside windows of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:i + len(again)] |= again
    return int(covered.sum())


def measure(text: str) -> dict[str, object]:
    """The text's measures, what is left of it after the line rules, and the verdict."""
    seen, kept, n_dup_lines, n_kept_words, words = set(), [], 0, 0, []
    for line in text.split("\n"):
        own = [w.decode() for w in line.encode().split()]
        n_dup_lines += bool(own) and line in seen
        seen.add(line)
        words += own
        if not line_fails(line, len(own)):
            kept.append(line)
            n_kept_words += len(own)
    n_words, n_repeat_words = len(words), repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED * n_words
    return {"n_words": n_words, "word_chars": sum(map(len, words)), "n_symbols": sum(map(text.count, SYMBOLS)),
            "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": failed,
            "kept": not failed and 100 * (n_words - n_kept_words) <= MAX_LOST * n_words,
            "clean_text": "\n".join(kept)}


_TYPE = pa.struct([(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                  + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("clean_text", pa.string())])


def quality(text: Column) -> Column:
    """A struct of measures, ``kept`` and ``clean_text`` for each whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` describe the text as it is.  ``base_failed`` marks short
    and repetitive texts.  ``kept`` also requires that the line rules leave
    enough of it.  A null text counts as empty, which fails.
    """
    @F.arrow_udf("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,"
                 " n_repeat_words: bigint, base_failed: boolean, kept: boolean, clean_text: string>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([measure(t.as_py() or "") for t in texts], _TYPE)

    return judge(text)
