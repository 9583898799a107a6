"""Tokenizers against their own libraries, and token files by a round trip."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer, models

from tripflow.llm.bpe import WordTokenizer
from tripflow.llm.huffman import Codebook, code_lengths
from tripflow.llm.token_counts import PieceCounter, ranked_vocabulary
from tripflow.llm.token_files import read_token_files, write_token_files

PARTS = ["the", "Ünder", " ", "  ", "\n", "İ", "ΣΑΣ", "é", "é", "1", "23", "'s", "<|endoftext|>", "!!", "\x1c", " ", "中文",
         "\U0001f600", "_", "a" * 9, "\x85", "ß", "▁"]


def odd_texts(n):
    random.seed(2)
    return ["".join(random.choices(PARTS, k=random.randint(0, 14))) for _ in range(n)] + ["ab" * 5000, "x" * 20_000, ""]


def test_word_bpe_equals_the_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    ours, library = WordTokenizer(path), Tokenizer.from_file(path)
    texts = odd_texts(3000)
    for text, coded in zip(texts, ours.encode_and_decode(texts), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids, text
        assert coded == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))


def test_words_of_known_pieces_are_not_encoded_anew(tokenizer_dir):
    ours = WordTokenizer(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    ours.encode_and_decode(["the cat, the hat", "Cat, hat; the<|endoftext|>"])
    assert ours.known_ids.keys() - ours.special == {"the", "cat", "hat", ",", ";"}


def test_piece_counts_equal_the_library(tokenizer_dir):
    vocabulary = ranked_vocabulary(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    least = min(score for _, score in vocabulary)
    library = models.Unigram([("<unk>", least), *vocabulary, *[(f"<0x{b:02X}>", least) for b in range(256)]], 0, True)
    counter = PieceCounter(vocabulary)
    for text in odd_texts(3000):
        assert counter.count(text) == (len(library.tokenize("▁" + text.replace(" ", "▁"))) if text else 0), text


def test_huffman_round_trip_and_length_limit():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 10**9, 0])
    for longest in (4, 6, 16):
        lengths = code_lengths(counts, longest)
        assert lengths.max() <= longest and (2.0 ** -lengths[lengths > 0].astype(float)).sum() == 1
        book = Codebook(lengths)
        symbols = np.random.default_rng(1).choice(np.flatnonzero(counts), 5000).astype(np.uint32)
        bits, offsets = book.encode(symbols)
        sizes = np.minimum(512, len(symbols) - 512 * np.arange(len(offsets)))
        assert (book.decode(bits, offsets, sizes) == symbols).all()


def test_token_files_give_back_every_document(spark, scratch_dir, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = [None, *odd_texts(400), " " * 500_000 + "a"]
    docs = spark.createDataFrame([(7 * i % 1009, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    write_token_files(docs, path, f"{scratch_dir}/files", end_id=2)
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in read_token_files(spark, f"{scratch_dir}/files").collect()}
    library, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted((7 * i % 1009, t or "") for i, t in enumerate(texts)):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text[:50]
        start += len(ids)


def test_token_files_of_no_documents(spark, scratch_dir, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), f"{scratch_dir}/none", end_id=2)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_every_character_is_cut_as_the_library_does(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), WordTokenizer(path)
    library.no_truncation()
    for start in range(0, 0x20000, 4096):
        text = " ".join(f"a{chr(c)}b" for c in range(start, start + 4096) if not 0xD800 <= c < 0xE000)
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids, hex(start)
