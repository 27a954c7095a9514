"""Test tree concatenation of BPE chunks against whole-text encoding by the tokenizers library."""

import hashlib
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowloom.llm.bpe import Codec, decode_texts, encode_texts
from rowloom.llm.queries import TOKENIZER_FILE, bpe_round_trip
from rowloom.sources.tables import load_table
from tests.llm.support import (
    random_sentence,
    table,
    texts_table,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Inputs where a chunk boundary could affect normalisation, split patterns or special tokens.
PIECES = [
    *"aeEtsr'!.1 \n\t\x0b\x1c ̣́ΣİΩ🌰中",
    *("ᄀ", "ᅡ", "ᆨ", "'re", "'ll", "the", "ing", "<|endoftext|>", "<|", "|>"),
]
RUNS = st.builds(
    str.__mul__, st.sampled_from(PIECES), st.sampled_from([1, 1, 1, 1, 2, 3, 40, 151])
)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def codec(tokenizer_file):
    return Codec(Path(tokenizer_file).read_text("utf-8"))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        np.array(ids, "<u4").tobytes(),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


def chunked_round_trip(codec, text, leaf_chars):
    chunks = [
        text[start : start + leaf_chars] for start in range(0, len(text), leaf_chars)
    ]
    _, ids = codec.concatenate([(chunk, codec.encode(chunk)) for chunk in chunks])
    return len(ids), ids.tobytes(), codec.decode([ids])[0].as_py()


@settings(max_examples=400)
@given(runs=st.lists(RUNS, min_size=1, max_size=60), leaf_chars=st.integers(1, 300))
def test_chunked_encoding_is_exact_for_any_chunk_size(
    codec, tokenizer, runs, leaf_chars
):
    text = "".join(runs)
    assert chunked_round_trip(codec, text, leaf_chars) == round_trip(tokenizer, text)


@pytest.mark.parametrize(
    "text",
    [
        "a" * 5001,
        "ab" * 2500,
        random_sentence(900, 1).replace(" ", ""),
        "x" + " " * 5000 + "y",
        "e" + "́" * 3000 + "̣" + " tail" * 100,
        "<|endoftext|>" * 400,
    ],
    ids=lambda text: ascii(text[:6]),
)
def test_chunked_encoding_is_exact_without_safe_split_points(codec, tokenizer, text):
    assert chunked_round_trip(codec, text, 333) == round_trip(tokenizer, text)


def test_reencoding_windows_stay_small_for_typical_text(codec, monkeypatch):
    chunks = [
        (chunk, codec.encode(chunk))
        for chunk in (random_sentence(5000, 1)[:-3], random_sentence(5000, 2))
    ]
    lengths, encode = [], codec.encode
    monkeypatch.setattr(
        codec, "encode", lambda text: lengths.append(len(text)) or encode(text)
    )
    codec.concatenate(chunks)
    assert 0 < sum(lengths) < 1000


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, tokenizer_file, tokenizer
):
    long_text = "🌰 Ünï " * 300 + random_sentence(30_000, 1)
    rows = [
        (None, "No id"),
        (None, long_text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "x" * 1000),
    ]
    rows += [
        (5, "y" * 1001),
        (6, "twice"),
        (6, "twice"),
        (7, random_sentence(400, 2)),
        (7, long_text),
        (7, long_text),
    ]
    docs = add_conflicting_columns(texts_table(spark, rows), "token_ids")
    encoded = encode_texts(docs, tokenizer_file, with_decoded=True, leaf_chars=1000)
    expected = [(doc_id, *round_trip(tokenizer, text)) for doc_id, text in rows]
    assert collect_sorted_rows(encoded) == expected
    assert (
        collect_sorted_rows(
            decode_texts(encode_texts(docs, tokenizer_file), tokenizer_file)
        )
        == expected
    )
    assert encode_texts(docs.limit(0), tokenizer_file).collect() == []
    null_token_ids = table(spark, [(None,)], "token_ids binary")
    assert decode_texts(null_token_ids, tokenizer_file).first().decoded == ""


def test_round_trip_query_hashes_every_document(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )

    def compute_digests(text):
        n_tokens, ids, decoded = round_trip(reference_tokenizer, text)
        return n_tokens, *(
            hashlib.sha256(value).hexdigest() for value in (ids, decoded.encode())
        )

    docs = collect_sorted_rows(
        load_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    ]
