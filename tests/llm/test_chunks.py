import random

import pyarrow as pa
import regex

from kpiwatch.llm import chunks


def test_chunks_hold_whole_pre_tokens():
    rng = random.Random(0)
    signs = [*"ab  \n\t'\".,_-09\r\x1c\x85\xa0é×÷ßЖ҂ 　—…。日٣²\x00", "'s", "'re", " the"]
    # made-up texts of random characters, with null and empty ones
    texts = [None, "", *("".join(rng.choices(signs, k=rng.randrange(15))) for _ in range(20_000)), ""]
    found, borders = chunks.cut_chunks(pa.array(["cut off", *texts])[1:])
    found = found.to_pylist()
    for text, start, end in zip(texts, borders, borders[1:]):
        own = [t.decode() for chunk in found[start:end] for t in chunks.pre_tokens(chunk)]
        assert own == regex.findall(chunks.SPLIT_PATTERN, text or "")


def test_words_share_their_chunks_whatever_sign_follows():
    found, _ = chunks.cut_chunks(pa.array([" été, été. été! word(word) word=1 word=2"]))
    assert {" été".encode(), b" word", b"="} < set(found.dictionary.to_pylist())
    assert len(found.dictionary) == 11
