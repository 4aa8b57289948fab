import os
import random
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reefer.llm import huffman
from reefer.llm.token_files import read_token_files, write_token_files
from reefer.session import run_dir


@pytest.mark.parametrize("n, ids", [(0, 1), (1, 1), (700, 1), (5000, 2), (40000, 3000)])
def test_codes_round_trip(n, ids):
    values = (np.random.default_rng(n).pareto(1.1, n) * 3).astype(np.int64) % ids
    counts = np.bincount(values, minlength=ids)
    lengths = huffman.code_lengths(counts, 12)
    assert lengths.max() <= 12 and ((lengths > 0) == (counts > 0)).all()
    assert (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    data, marks = huffman.encode(values, lengths, huffman.codes(lengths))
    block = np.frombuffer(data, np.uint8), marks, n
    for found in huffman.Decoder(lengths).decode([block, block, block]):
        assert (found == values).all()


def test_code_lengths_are_optimal_under_their_limit():
    assert huffman.code_lengths(np.array([1, 1, 2, 4, 0, 8]), 8).tolist() == [4, 4, 3, 2, 0, 1]
    assert sorted(huffman.code_lengths(np.array([1, 1, 2, 4, 8]), 3).tolist()) == [1, 3, 3, 3, 3]
    with pytest.raises(ValueError):
        huffman.code_lengths(np.ones(9), 3)


@pytest.mark.parametrize("name, spaces_dropped", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_files_hold_what_the_tokenizer_gives(spark, name, spaces_dropped):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(5)
    texts = [None, "", " \n\t", "It's 12 o'clock ~ tea~time", "<|endoftext|> <|ENDOFTEXT|>", "Ünïcode é İ ΣΣ \x1c  x", "naïve, café. 東京 \U0001f600!", "z" * 3000]
    texts += [" ".join(rng.choice(["The", "the", "thing,", "ending.", "Ärger", "x7", "don't"]) for _ in range(rng.randrange(400))) for _ in range(120)]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    table = spark.createDataFrame([(i, texts[i], -1) for i in ids], "doc_id long, text string, start int")
    out = f"{run_dir(spark, 'tokens')}-{uuid.uuid4().hex}"
    write_token_files(table, out, path, end_id=1, spaces_dropped=spaces_dropped)
    found = read_token_files(spark, out).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    assert [r["doc_id"] for r in found] == list(range(len(texts)))
    for row, text in zip(found, texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert row["ids"] == expected and (row["start"], row["n_tokens"]) == (start, len(expected))
        assert row["ids_crc32"] == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)


def test_empty_table_and_repeated_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    table = spark.createDataFrame([(2, "b"), (1, "a"), (1, "a")], "doc_id long, text string")
    for rows, starts in ((table, [0, 2, 4]), (table.limit(0), [])):
        out = f"{run_dir(spark, 'tokens')}-{uuid.uuid4().hex}"
        write_token_files(rows, out, path, end_id=1)
        assert [r["start"] for r in read_token_files(spark, out).orderBy("start").collect()] == starts


def test_corpus_files_keep_the_shuffled_order_of_the_mix(spark):
    rows = [(i, "some words of a text", "ab"[i % 8 == 0]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    found = [r["doc_id"] for r in corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()]
    assert found == [r["doc_id"] for r in mixed.orderBy("mix_shard", "mix_place").collect()]
    assert len(set(found)) < len(found) and sum(a == b for a, b in zip(found, found[1:])) < 10
