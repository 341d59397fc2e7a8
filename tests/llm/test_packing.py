import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.packing import Packer, byte_bpe_encoder, pack_documents

# Made-up texts with spaces and signs in unusual places.
ODD = [
    "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a \nb", "\n\n a\tb  ", "it's we'll  x", "x  y 　z",
    "a\x1c b\x85c", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "é😀 ñ ", "1234 56  7", "word " * 3000, "x" * 5000,
]


def _tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_the_tokenizer():
    encode, want = byte_bpe_encoder(os.environ["TOKENIZER_DIR"]), _tokenizer()
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(" \n\tab'sé.1, ") for _ in range(rng.randrange(30))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == want.encode(text, add_special_tokens=False).ids, repr(text)


def test_each_token_lies_in_one_piece(spark):
    rng = random.Random(2)
    rows = [(i, t) for i, t in enumerate(ODD)] + [(100 + i, "word " * rng.randrange(900)) for i in range(200)] + [(None, None)]
    docs = spark.createDataFrame([(*r, 1, b"x") for r in rows], "doc_id long, text string, start int, ids binary").repartition(5)
    got = pack_documents(docs, length=256, most_open=4).collect()
    tokenizer, pieces, sequences = _tokenizer(), defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids == ids[at : at + r.length].tolist()
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    short = 0
    for places in sequences.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= 256
        short += at < 256
    assert short <= 1


def test_a_rest_goes_where_it_fits_best():
    packer = Packer(10, 2)
    for doc, n in enumerate((5, 7, 3, 6, 2)):
        packer.add(doc, 0, bytes(4 * n), n)
    # 3 joins the 7; 6 opens another; 2 fits best with the 6.
    assert [[p[0] for p in s] for s in packer.done] == [[1, 2]]
    assert [[p[0] for p in s] for _, s in packer.open] == [[0], [3, 4]]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
