"""Operators on texts, against plain versions, on small documents made up for these tests."""

import random
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from kpiwatch.llm import byte_bpe, line_dedup, passages, quality, simhash, token_counts
from tests.llm import plain

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _prose(rng, n):
    return " ".join(rng.choice(["river", "Stone", "été", "walks", "日本", "over", "a", "the", "quick.", "x,"])
                    + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared lines and passages, and odd texts."""
    rng = random.Random(7)
    passage, line = _prose(rng, 70), "All of these pages share one LINE of text"
    copied = _prose(rng, 120)
    found = [None, "", "   ", "\n\n", "a", "A a", "%%% ||| ###", "word " * 300, "é" * 25, copied, copied, copied]
    found += [copied.replace(copied.split()[60], "changed"), copied + " tail", copied.upper()]
    for i in range(12):
        found.append("\n".join([_prose(rng, 30), f"\t{line} " if i % 2 else line.lower(), _prose(rng, 10)]))
        found.append(f"{_prose(rng, rng.randrange(60))} {passage} {_prose(rng, rng.randrange(60))}")
        found.append(passage[:rng.randrange(200, len(passage))] + "\n" + passage)
    found.append(" ".join(rng.choice("abc") for _ in range(4000)))  # the same windows again and again
    found.append(_prose(rng, 60_000))
    return list(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def _sha(column):
    return F.sha2(F.col(column).cast("binary"), 256)


def test_repeated_lines(docs, texts):
    kept = line_dedup.drop_repeated_lines(docs)
    assert _by_id(kept.select("doc_id", "n_lines", "n_dropped", _sha("text"))) == plain.dedupe_lines(texts)


def test_a_full_line_filter_changes_nothing(docs, texts):
    kept = line_dedup.drop_repeated_lines(docs, filter_bits=6)
    assert _by_id(kept.select("doc_id", "n_lines", "n_dropped", _sha("text"))) == plain.dedupe_lines(texts)


def test_repeated_passages(docs, texts):
    kept = passages.drop_repeated_passages(docs)
    assert _by_id(kept.select("doc_id", "n_words", "n_removed", _sha("text"))) == plain.dedupe_passages(texts)


@pytest.mark.parametrize("length", [3, 12])
def test_repeated_passages_of_other_lengths(docs, texts, length):
    kept = passages.drop_repeated_passages(docs, window_words=length, filter_bits=10)
    assert _by_id(kept.select("doc_id", "n_words", "n_removed", _sha("text"))) == plain.dedupe_passages(texts, length)


@pytest.mark.parametrize("shard_words", [0, 2000])
def test_crowded_anchors_are_matched_by_window(docs, texts, shard_words):
    kept = passages.drop_repeated_passages(docs, window_words=12, filter_bits=10, shard_words=shard_words)
    assert _by_id(kept.select("doc_id", "n_words", "n_removed", _sha("text"))) == plain.dedupe_passages(texts, 12)


def test_the_passage_filter_grows_up_to_a_bound():
    assert [passages.filter_bits_for(n) for n in (0, 10 ** 8, 10 ** 9, 10 ** 15)] == [27, 27, 28, 30]


def test_suffix_automaton_finds_the_longest_match():
    rng = random.Random(3)
    added = [[rng.choice("abc") for _ in range(rng.randrange(1, 30))] for _ in range(12)]
    automaton = passages.SuffixAutomaton()
    for words in added:
        automaton.add(words)
    runs = {tuple(w[i:j]) for w in added for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    asked = [rng.choice("abcd") for _ in range(300)]
    expected = [max(n for n in range(end + 1) if not n or tuple(asked[end - n:end]) in runs) for end in range(1, 301)]
    assert list(automaton.matching_lengths(asked)) == expected


def test_near_duplicates(docs, texts):
    found = simhash.near_duplicates(docs)
    hexed = found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"), "component_id")
    assert _by_id(hexed) == plain.near_duplicates(texts)


@pytest.mark.parametrize("bits, agreeing", [(0, None), (1, None), (4, None), (4, 6), (4, 8), (7, 5)])
def test_all_near_fingerprints_are_found(spark, bits, agreeing):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(4):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 10))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), bits, agreeing)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
    assert {tuple(r) for r in found.collect()} == expected


def test_cells_get_finer_as_fingerprints_grow(spark):
    def rows_each(n):
        return simhash.expected_rows(n, 4, simhash.agreeing_groups(n, 4)) / n

    assert rows_each(10 ** 8) < 10 * rows_each(10 ** 5) < simhash.expected_rows(10 ** 8, 4, 3) / 10 ** 8
    # what is expected is what random fingerprints do
    masks, n = simhash._cell_masks(4, 3), 3000
    prints = spark.range(n).select(F.xxhash64("id").alias("f"))
    counts = [r[0] for r in prints.select(F.expr(simhash._segment_counts("f"))).collect()]
    cells = Counter((m, c & m) for m in masks for c in counts)
    met = sum(k * (k - 1) // 2 for k in cells.values())
    assert met == pytest.approx(simhash.expected_rows(n, 4, 3) - len(masks) * n, rel=0.5)


def test_one_document_of_each_group_stays(docs, texts):
    groups = plain.near_duplicates(texts)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in groups.values()})


def test_quality_measures(docs, texts):
    found = _by_id(docs.select("doc_id", quality.quality(F.col("text")).alias("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words", "q.base_failed"))
    assert found == {i: plain.quality_base(t) for i, t in texts}


def test_quality_rules_clean_lines_before_they_judge():
    sentence = "The mill by the old river has ground corn for nine generations of millers"
    story = "\n".join(" ".join(f"{w}{i}" for w in sentence.split()) + "." for i in range(9))
    menu = "Home | News | Sport | Weather | Travel | Contact"
    found = quality.measure(f"{menu}\n{story}\nWe use cookies, see our privacy policy.")
    assert found["kept"] and found["clean_text"] == story
    for notice in ("Diese Seite hat eine Datenschutzerklärung.", "Tous droits réservés.", "Lea el aviso legal."):
        assert quality.measure(f"{notice}\n{story}")["clean_text"] == story
    menus = "\n".join(" | ".join(f"entry{i}x{j}" for j in range(12)) for i in range(30))
    found = quality.measure(f"{menus}\n{story}")
    assert not found["base_failed"] and not found["kept"]
    assert not quality.measure("too short.")["kept"]


ODD_TEXTS = ["", " ", "  \n \t x", "don't we'll'S", "a   b  c ", "x\x1cy \x1c z", " nb em", "ab12.5,_q_ !?a",
             "日本語 テキスト", "🙂🙂 é", "²³ ½x", "a" * 3000, "\r\n\r\n x", "\x00\x01", "Ⅷ ٣٤ ೫", "'s's 's"]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, docs, texts, ranks_file):
    plain_codec = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                    mergeable_ranks=byte_bpe.read_ranks(ranks_file))
    rows = texts + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = _by_id(df.select("doc_id", byte_bpe.byte_bpe(spark, F.col("text"), ranks_file).alias("b"))
                   .select("doc_id", "b.ids", "b.decoded"))
    for doc_id, text in rows:
        ids, decoded = found[doc_id]
        assert np.frombuffer(ids, "<u4").tolist() == plain_codec.encode_ordinary(text or ""), text
        assert bytes(decoded) == (text or "").encode()


def test_a_small_memory_of_chunks_changes_nothing(texts, ranks_file):
    model = byte_bpe.sentencepiece_model(byte_bpe.read_ranks(ranks_file))
    some = [t or "" for _, t in texts[:30]]
    forgetful = byte_bpe.Codec(model, remembered=5)
    assert [forgetful.encode([t])[0] for t in some] == byte_bpe.Codec(model).encode(some)


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError, match="gaps"):
        byte_bpe.sentencepiece_model({b"a": 0, b"b": 2})


def _best_cut(token, scores):
    """Log probability of the best way to cut a pre-token, by trying all."""
    if not token:
        return 0.0
    return max((scores[token[:i]] + _best_cut(token[i:], scores) for i in range(1, len(token) + 1)
                if token[:i] in scores), default=-np.inf)


def _pieces(token, scores):
    """Number of pieces of the best way to cut a pre-token; the shorter last piece wins a tie."""
    best = [(0.0, 0, 0)]
    for end in range(1, len(token) + 1):
        best.append(max((best[i][0] + scores[token[i:end]], i, best[i][2] + 1) for i in range(end) if token[i:end] in scores))
    return best[-1][2]


def test_trie_scores_are_those_of_the_best_cut(ranks_file):
    scores = token_counts.zipf_scores(byte_bpe.read_ranks(ranks_file))
    trie = token_counts.PrefixTrie(scores, most_nodes=30)
    for word in [" thanedble", " the", "thean", "été", "zzzzqx", " onwhble", " thanedb", "=====---", "日本"]:
        token, before = word.encode(), [(0.0, 0)]
        for end in range(1, len(token) + 1):
            before.append(trie._forward(token, end, before))
        assert before[-1][0] == pytest.approx(_best_cut(token, scores))
        assert trie.count(token) == before[-1][1]


def test_token_counts(spark, docs, texts, ranks_file):
    scores = token_counts.zipf_scores(byte_bpe.read_ranks(ranks_file))
    split = regex.compile(byte_bpe.SPLIT_PATTERN).findall
    counts = {t: _pieces(t.encode(), scores) for t in {t for _, text in texts for t in split(text or "")}}
    found = _by_id(docs.select("doc_id", token_counts.count_tokens(spark, F.col("text"), ranks_file)))
    assert found == {i: (sum(counts[t] for t in split(text or "")),) for i, text in texts}


def test_every_character_is_encoded_alike(ranks_file):
    ranks = byte_bpe.read_ranks(ranks_file)
    plain_codec = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
    codec = byte_bpe.Codec(byte_bpe.sentencepiece_model(ranks))
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(characters), 4096):
        text = " ".join(f"a{c}b {c}" for c in characters[start:start + 4096])
        assert codec.encode([text])[0] == np.array(plain_codec.encode_ordinary(text), "<u4").tobytes(), hex(start)


def test_long_chunks_are_not_remembered(ranks_file):
    ranks = byte_bpe.read_ranks(ranks_file)
    codec, counter = byte_bpe.Codec(byte_bpe.sentencepiece_model(ranks)), token_counts.TokenCounter(token_counts.zipf_scores(ranks))
    for i in range(5):
        text = f"short{i} " + f"x{i}=" * 3000
        assert codec.decode(codec.encode([text])[0]) == text.encode() and counter.count(text) > 1000
    assert max(map(len, [*codec._ids, *counter._counts])) <= byte_bpe.LONGEST_KEPT
