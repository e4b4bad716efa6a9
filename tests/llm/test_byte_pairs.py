import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from panelcast.llm.byte_pairs import BytePairs, PerfectHash, decode_documents, encode_documents, load_byte_pairs
from panelcast.llm.tokenizer import BYTE_LEVEL_PATTERN

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PARTS = ["the", " of", " Überraschung", "\n", "\n\n", "  ", "日本語。", "<|endoftext|>", "'s", "'", "r", "e", ".", "12", "\t", " 😀",
         "x" * 90, "\x1c", "\x85", " ", "é"]


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_are_those_of_the_library(library):
    draw, pairs = random.Random(1), load_byte_pairs(PATH)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randrange(30))) for _ in range(1_500)]
    texts += ["".join(chr(draw.randrange(1, 0x500)) for _ in range(40)) for _ in range(500)] + ["", "ab" * 50_000]
    got = pairs.encode(texts)
    assert [ids.tolist() for ids in got] == [library.encode_ordinary(text) for text in texts]
    assert [pairs.decode(ids.tolist()).decode() for ids in got] == texts


def test_words_do_not_depend_on_how_a_text_is_cut():
    draw, pairs = random.Random(2), load_byte_pairs(PATH)
    for _ in range(500):
        text = "".join(draw.choice(PARTS) for _ in range(20))
        whole = [word for words in pairs.words(text) for word in words]
        assert [word for words in pairs.words(text, draw.randrange(1, 30)) for word in words] == whole
        assert "".join(whole) == text


def test_merging_follows_ranks_and_takes_the_leftmost_of_equal_pairs():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"bc": 257, b"ab": 258, b"aab": 259}
    pairs = BytePairs(ranks)
    assert pairs.merge(b"aaa") == [256, 97]
    assert pairs.merge(b"abc") == [97, 257]
    assert pairs.merge(b"aab") == [259]
    assert pairs.merge(b"xaabc") == [120, 256, 257]


def test_many_lists_of_ids_are_decoded_together():
    pairs = BytePairs({bytes([b]): b for b in range(256)} | {b"ab": 300})
    ids = pa.array([[97], [300, 99], None, [], [98, 300]], pa.list_(pa.int32()))
    assert pairs.decode_all(ids).to_pylist() == [b"a", b"abc", b"", b"", b"bab"]
    assert pairs.decode_all(ids.slice(1, 2)).to_pylist() == [b"abc", b""]
    assert pairs.decode_all(ids.slice(2, 2)).to_pylist() == [b"", b""]
    with pytest.raises(LookupError):
        pairs.decode([299])


@pytest.mark.parametrize("size", [0, 1, 2, 7, 5_000])
def test_perfect_hash_gives_every_key_its_own_slot(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 2**63, size, np.uint64))
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_odd_rows(spark, library):
    rows = [(1, None, 5), (2, "", 5), (3, "a b", 5), (3, "a b", 5), (None, "é", None), (5, "word " * 3_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = decode_documents(encode_documents(docs, PATH), PATH).collect()
    assert sorted(((r["doc_id"], r["ids"], bytes(r["decoded"]).decode()) for r in got), key=str) == sorted(
        ((i, library.encode_ordinary(text or ""), text or "") for i, text, _ in rows), key=str)
    assert decode_documents(encode_documents(docs.limit(0), PATH), PATH).count() == 0
