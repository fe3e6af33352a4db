import functools
import hashlib
import random

import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from spanforest.llm.common import tokenizer_file
from spanforest.llm.pieces import PieceCoder, piece_digests
from spanforest.llm.token_counts import UnigramCounter, count_tokens, scored_pieces

from .helpers import documents

ODD = "aeiou thnd,.'  \n\t12é日▁́😀 \x00<s>"
TEXTS = ["", " ", "  two  spaces ", "Hello world.\nNew line", "▁a ▁", "<s> </s> <unk> <0x0A>", "naïve 日本語 😀😀", "x" * 3000, " a"]


@functools.cache
def samples():
    rng = random.Random(9)
    return TEXTS + ["".join(rng.choices(ODD, k=rng.randrange(60))) for _ in range(2000)]


def test_coder_matches_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), PieceCoder(path)
    for text, (n, ids, decoded) in zip(samples(), own.code(samples()), strict=True):
        want = library.encode(text)
        assert (n, ids) == (len(want), ",".join(map(str, want))), repr(text)
        assert decoded == own.decode(want) == library.decode(want), repr(text)


def test_agenda_alone_matches_the_library():
    path = tokenizer_file("piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), PieceCoder(path)
    words = {word for text in samples() for word in text.replace("▁", " ").split(" ") if word}
    assert all(own.encode_chunk("▁" + word) == library.encode(word) for word in words)


def test_digests_of_a_table(spark):
    texts = [None, *TEXTS]
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in piece_digests(documents(spark, texts), tokenizer_file("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert [got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256] == [len(ids), *digests]


def test_counts_match_the_unigram_library(spark):
    vocabulary = scored_pieces(tokenizer_file("piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    own = UnigramCounter(vocabulary)
    for text in samples():
        assert own.count(text)[0] == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, [None, "a b"]), tokenizer_file("piece_bpe_32k.model")).collect()}
    assert got == {0: 0, 1: 2}


def test_ties_go_to_the_longest_last_piece():
    vocabulary = [("<unk>", 0.0), ("▁", -1.0), ("a", -1.0), ("b", -1.0), ("c", -2.0), ("▁a", -2.0), ("ab", -2.0), ("bc", -3.0), ("abc", -4.0)]
    library = Tokenizer(models.Unigram(vocabulary, 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    own = UnigramCounter(vocabulary)
    rng = random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices("abc", k=rng.randrange(1, 12)))
        assert own.count(text)[0] == len(library.encode(text).ids)
