"""The coded token store: round trips, code lengths against a plain search, the encoder."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcraft.llm import token_store
from tillcraft.llm.tokens import WordEncoder, tokenizer_dir


def least_bits(counts, longest):
    """The fewest bits of any prefix code, trying all sorted lengths."""
    weights, best = sorted(counts, reverse=True), [float("inf")]

    def place(i, least, room, bits):
        if bits >= best[0] or room < 0:
            return
        if i == len(weights):
            best[0] = bits
            return
        for length in range(least, longest + 1):
            place(i + 1, length, room - 2.0 ** -length, bits + length * weights[i])

    place(0, 1, 1.0, 0)
    return best[0]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=7))
def test_code_lengths_are_the_best_within_the_limit(counts):
    lengths = token_store.code_lengths(np.array(counts), 4)
    assert lengths.max() <= 4 and sum(2.0 ** -lengths) <= 1
    assert (lengths * counts).sum() == least_bits(counts, 4)


@pytest.mark.parametrize("kinds,count", [(1, 1), (1, 300), (2, 127), (50_000, 70_000), (3000, 128 * 9)])
def test_blocks_are_decoded_as_coded(kinds, count):
    ids = np.minimum(np.random.default_rng(kinds).zipf(1.2, count), kinds) * 3
    used, n = np.unique(ids, return_counts=True)
    code = token_store.CanonicalCode(used, token_store.code_lengths(n))
    bits, checkpoints = code.encode(ids)
    assert (code.decode(bits, checkpoints, count) == ids).all()


def test_stored_ids_come_back_in_order(spark, tmp_path):
    draw = np.random.default_rng(8)
    # Made-up documents: empty ones, a null id, one longer than a block.
    ids = {int(i): draw.integers(0, 900, int(n)).astype("<u4") for i, n in enumerate(draw.integers(0, 70, 300))}
    ids |= {-5: draw.integers(0, 1 << 20, 5000).astype("<u4"), 1000: np.zeros(0, "<u4"), None: np.ones(3, "<u4")}
    rows = [(i, bytearray(v.tobytes()), 1) for i, v in ids.items()]
    random.Random(2).shuffle(rows)
    tokens = spark.createDataFrame(rows, "doc_id long, ids binary, part int").repartition(6)
    token_store.write_store(tokens, str(tmp_path / "store"), block_tokens=256)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_store.read_store(spark, str(tmp_path / "store")).collect()}
    start = 0
    for i in sorted(ids, key=lambda i: (i is not None, i or 0)):
        assert got.pop(i) == (start, ids[i].tobytes())
        start += len(ids[i])
    assert not got


def test_store_of_no_documents(spark, tmp_path):
    token_store.write_store(spark.createDataFrame([], "doc_id long, ids binary"), str(tmp_path / "store"))
    assert token_store.read_store(spark, str(tmp_path / "store")).count() == 0


def test_documents_are_tokenized_with_their_end(make_docs, odd_texts):
    encode = WordEncoder(tokenizer_dir())
    rows = token_store.tokenize(make_docs(odd_texts), tokenizer_dir(), 1).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u2").tolist() for r in rows} == {i: encode(t or "").tolist() + [1] for i, t in odd_texts}


def test_word_encoder_gives_the_ids_of_the_tokenizer_file(odd_texts):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(tokenizer_dir(), "word_bpe_49k.json"))
    draw = random.Random(1)
    signs = "aAéÉ é̈ ’'sS1２½ΣςÀÖ×÷ÿßσİıẞ<|endoftext|> \t\n.,;:=>-_~\x00\x85日ー🎈‍ "
    texts = [t or "" for _, t in odd_texts] + ["x<|endoftext|>'ll it's", "<|startoftext|> a  b "]
    texts += ["".join(draw.choice(signs) for _ in range(60)) for _ in range(1000)]
    for remembered in (5, 1 << 20):
        encode = WordEncoder(tokenizer_dir(), remembered)
        for text in texts:
            assert encode(text, part=200).tolist() == plain.encode(text, add_special_tokens=False).ids
