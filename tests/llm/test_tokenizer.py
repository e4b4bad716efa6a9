import os
import random

import pytest

from panelcast.llm.tokenizer import count_tokens, encode_whole, load_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["the ", "of", " and", "é", "\n", "\n\n", "  ", "日本語", "<|endoftext|>", "'s", ".", "12 ", "\t", " 😀", "x" * 90]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_spliced_chunks_equal_one_call(name):
    encoder, draw = load_tokenizer(f"{FOLDER}/{name}"), random.Random(name)
    for _ in range(60):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randrange(10, 900)))
        assert list(encode_whole(encoder, text, 300, 40)) == list(encoder.ids(text))


def test_text_without_any_stable_place_is_encoded_whole():
    encoder = load_tokenizer(f"{FOLDER}/byte_bpe_50k.json")
    text = "ab日" * 2_000
    assert list(encode_whole(encoder, text, 300, 40)) == list(encoder.ids(text))


def test_long_text_without_spaces_is_spliced_after_its_stops(monkeypatch):
    encoder, draw, sizes = load_tokenizer(f"{FOLDER}/byte_bpe_50k.json"), random.Random(5), []
    text = "".join("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(draw.randrange(1, 30))) + draw.choice("。、") for _ in range(900))
    expected, plain = list(encoder.ids(text)), encoder.ids_and_starts
    monkeypatch.setattr(encoder, "ids_and_starts", lambda part: sizes.append(len(part)) or plain(part))
    assert list(encode_whole(encoder, text, 600, 80)) == expected
    assert len(sizes) > 15 and max(sizes) < 1_500


def test_byte_level_ids_are_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = f"{FOLDER}/byte_bpe_50k.json"
    library, draw = Tokenizer.from_file(path), random.Random(3)
    for _ in range(300):
        text = "".join(chr(draw.choice([draw.randrange(1, 256), draw.randrange(1, 0x3000), draw.randrange(0x1F300, 0x1F700)]))
                       for _ in range(40)) + draw.choice(PARTS)
        assert list(load_tokenizer(path).ids(text)) == library.encode(text, add_special_tokens=False).ids


def test_counts_for_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "a b", 5), (3, "a b", 5), (None, "é", None), (5, "word " * 3_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(map(tuple, count_tokens(docs, f"{FOLDER}/byte_bpe_50k.json", token_limit=1024).collect()), key=str)
    assert got == sorted([(1, 0, 0, False), (2, 0, 0, False), (3, 3, 2, False), (3, 3, 2, False), (None, 2, 1, False),
                          (5, 15_000, 3_001, True)], key=str)
    assert count_tokens(docs.limit(0), f"{FOLDER}/byte_bpe_50k.json").count() == 0
