import functools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spanforest.llm.common import tokenizer_file
from spanforest.llm.huffman import CodeBook, code_lengths
from spanforest.llm.packing import pack
from spanforest.llm.token_files import read_tokens, write_tokens
from spanforest.llm.wordbpe import ChunkEncoder
from spanforest.plans.iteration import WorkDir

from .helpers import documents

TEXTS = [None, "", " ", "Hello  world, it's\n12 o'clock", "Ünï ＡＢ é é ΑΣ İ \x1c\x85 日本", "<|endoftext|> a<|startoftext|>b", "word " * 9000]
TEXTS += [f"Number {i} of many short texts, some longer. " * (i % 7 + 1) for i in range(300)]


@functools.cache
def library():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def expected_ids(texts):
    return [[*library().encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_chunks_encode_like_the_library():
    encoder = ChunkEncoder(tokenizer_file("word_bpe_49k.json"))
    rng = random.Random(1)
    odd = "aZ é'’sSTt\n\t 12½²ªµ×ΏİΣ<|endoftext|>.,! \x1f​你́"
    for text in ["".join(rng.choices(odd, k=50)) for _ in range(1000)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected_ids([text])[0][:-1]


@pytest.mark.parametrize("open_windows", [1, 64])
def test_every_id_is_packed_once_without_padding(spark, open_windows):
    want = expected_ids(TEXTS)
    rows = pack(documents(spark, TEXTS), tokenizer_file("word_bpe_49k.json"), open_windows=open_windows).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids and r.doc_tokens == len(want[r.doc_id])
        by_doc.setdefault(r.doc_id, []).append((r.start, ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    assert [sum((ids for _, ids in sorted(by_doc[i])), []) for i in range(len(want))] == want
    for pieces in by_sequence.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at == 4096 or at < 4096 and at & (at - 1) == 0
    assert pack(documents(spark, []), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_token_folder_round_trip(spark):
    folder = WorkDir.create(spark)
    write_tokens(documents(spark, TEXTS), tokenizer_file("word_bpe_49k.json"), folder)
    want, start = expected_ids(TEXTS), 0
    for r, ids in zip(read_tokens(folder).orderBy("doc_id").collect(), want, strict=True):
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table_gives_an_empty_folder(spark):
    folder = WorkDir.create(spark)
    write_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json"), folder)
    assert read_tokens(folder).count() == 0


def test_code_lengths_are_optimal_and_limited():
    fibonacci = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34])
    assert sorted(code_lengths(fibonacci)) == [1, 2, 3, 4, 5, 6, 7, 8, 8]
    limited = code_lengths(fibonacci, 5)
    assert limited.max() <= 5 and (2.0**-limited).sum() == 1
    assert code_lengths(np.array([7])).tolist() == [1]


def test_codes_round_trip_random_ids():
    rng = np.random.default_rng(4)
    symbols = np.sort(rng.choice(60_000, 5000, replace=False))
    counts = rng.zipf(1.3, 5000).clip(max=10**9)
    book = CodeBook(symbols, code_lengths(counts))
    for n in (0, 1, 255, 256, 257, 20_000):
        ids = rng.choice(symbols, n, p=counts / counts.sum())
        bits, checkpoints = book.encode(ids)
        assert book.decode(bits, checkpoints, n).tolist() == ids.tolist()


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
