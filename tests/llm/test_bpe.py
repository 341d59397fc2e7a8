import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.bpe import Transducer, WordBpe, byte_symbols, decode, decode_tokens, encode_texts
from tidemark.llm.jobs import bpe_round_trip

# Made-up texts with signs, controls and cases that tokenizers treat specially.
ODD = [
    "", "<|endoftext|>a<|startoftext|>", "Σ ΑΣ İ", "a\x1cb c", "éx", "abc" * 3000, "ab" * 40, "it's we'll '' 's",
    "😀é ﬁ", "a\x85b\xa0c", "ſK", " \n\t", "\x00\x7f x",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_and_texts_equal_the_tokenizer(path):
    bpe, want = WordBpe(path), Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz'éα. 12") for _ in range(rng.randrange(60))) for _ in range(2000)]
    for text in texts:
        ids = np.frombuffer(bpe.encode(text), "<u4").tolist()
        assert ids == want.encode(text, add_special_tokens=False).ids, repr(text)
        assert "".join(decode(ids, bpe.pieces, b" ")) == want.decode(ids, skip_special_tokens=False)


def test_long_words_leave_while_they_are_read(path):
    bpe = WordBpe(path)
    read = 0

    def symbols():
        nonlocal read
        for read in range(1_000_000):
            yield "abcde"[read % 5]

    next(bpe.transducer.encode(symbols()))
    assert read <= 4 * bpe.transducer.lookahead


def test_transducer_equals_the_merge_list():
    rng = random.Random(3)
    merges = [("a", "b"), ("b", "a"), ("ab", "a"), ("a", "a"), ("aa", "b"), ("ba", "ba"), ("aba", "b")]
    ids = {t: i for i, t in enumerate(["a", "b", *(a + b for a, b in merges)])}
    encoder = Transducer(ids, merges)
    for _ in range(3000):
        word = [rng.choice("ab") for _ in range(rng.randrange(1, 80))]
        want = list(word)
        for a, b in merges:
            i = 0
            while i < len(want) - 1:
                if (want[i], want[i + 1]) == (a, b):
                    want[i : i + 2] = [a + b]
                i += 1
        assert list(encoder.encode(word)) == [ids[t] for t in want]


def test_decoder_joins_bytes_of_a_character():
    pieces = [bytes([b]) for b in range(256)]
    text = "é😀x" * 30_000
    assert "".join(decode(text.encode(), pieces)) == text
    assert "".join(decode(b"a\xc3", pieces)) == "a�"
    assert len(set(byte_symbols())) == 256


def test_one_row_for_each_document(spark, path, tmp_path):
    rows = [*enumerate(ODD), (None, None), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_tokens string")
    want, whole, tokenizer = [], [], Tokenizer.from_file(path)
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
        whole.append((i, ids, decoded))
    assert sorted(map(tuple, decode_tokens(encode_texts(docs), marks=True).collect()), key=repr) == sorted(whole, key=repr)
    docs.write.parquet(f"{tmp_path}/all/documents.parquet")
    assert sorted(map(tuple, bpe_round_trip(spark, f"{tmp_path}/all").collect()), key=repr) == sorted(want, key=repr)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert bpe_round_trip(spark, f"{tmp_path}/none").count() == 0


def test_ids_from_elsewhere_are_decoded(spark, path):
    ids = Tokenizer.from_file(path).encode("Two  cafés 😀", add_special_tokens=False).ids
    given = spark.createDataFrame([(1, ids), (2, []), (3, None)], "n long, tokens array<long>")
    got = decode_tokens(given, id_col="n", ids_col="tokens").collect()
    assert {r.doc_id: r.text for r in got} == {1: "two cafés 😀", 2: "", 3: None}
    with pytest.raises(Exception, match="token ids must be"):
        decode_tokens(spark.createDataFrame([(1, [-1])], "doc_id long, ids array<int>")).collect()
