"""Ids equal to the tokenizer library's, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from salescope.llm.byte_bpe import LONGEST_REMEMBERED, ByteBpe, encode_documents, encoder_of
from salescope.llm.jobs import rank_file
from tests.llm.corpora import ODD_TEXTS, documents, odd_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def encoders():
    with open(rank_file(), "rb") as file:
        ours = encoder_of(file.read())
    return ours, tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ours.ranks, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=80), st.text("abcdefghijklmnopqrstuvwxyz' \n1", max_size=80)))
def test_same_ids_as_the_library(encoders, text):
    ours, library = encoders
    ids = ours.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert ours.decode(ids).decode() == text


def test_pairs_fit_exactly_when_merging_keeps_them(encoders):
    ours, _ = encoders
    generator = np.random.default_rng(5)
    for left, right in generator.choice(list(ours.tokens), (3000, 2)).tolist():
        assert ours.fits(left, right) == (ours.merged(ours.tokens[left] + ours.tokens[right]) == [left, right])


def test_documents(spark, encoders):
    _, library = encoders
    found = {r.doc_id: r for r in encode_documents(odd_documents(spark), rank_file()).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert found[i].n_tokens == len(found[i].ids) // 4
        assert found[i].decoded.decode() == (text or "")
    assert encode_documents(documents(spark, []), rank_file()).count() == 0
    assert os.path.dirname(rank_file()) == os.environ["TOKENIZER_DIR"]


def test_what_is_remembered_is_bounded(encoders):
    """Many different pieces, long ones among them, leave only short ones in memory, and no more than allowed."""
    encoder = ByteBpe(encoders[0].ranks, memo=50)
    texts = [f"word{i} " + chr(97 + i % 26) * (10 + i) for i in range(300)]
    assert [encoder.encode(t) for t in texts] == [encoders[0].encode(t) for t in texts]
    assert max(len(encoder.recent), len(encoder.older), len(encoder.compatible)) <= 50
    assert max(map(len, [*encoder.recent, *encoder.older])) <= LONGEST_REMEMBERED
