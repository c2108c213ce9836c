"""Sections add up to the document, and tokens over boundaries follow the rule."""

from __future__ import annotations

import pytest

from salescope.llm.byte_bpe import encode_documents
from salescope.llm.jobs import rank_file
from salescope.llm.token_attribution import count_section_tokens
from tests.llm.corpora import documents, odd_documents, prose


def test_sections_add_up_to_the_document(spark):
    docs = odd_documents(spark).select("doc_id", "text").where("doc_id <> 3").union(
        documents(spark, [(99, prose(1)), (98, "a\n\n\n\nb")], "doc_id long, text string")
    )
    whole = {r.doc_id: r.n_tokens for r in encode_documents(docs, rank_file()).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for rule in ("first", "last"):
        sections = count_section_tokens(docs, rank_file(), crossing=rule).orderBy("doc_id", "section").collect()
        for i, text in texts.items():
            own = [s for s in sections if s.doc_id == i]
            assert sum(s.n_tokens for s in own) == whole[i]
            assert "".join(text[s.start_char : s.end_char] for s in own) == text
            assert [text[s.start_char : s.end_char].removesuffix("\n") for s in own] == text.split("\n")


def test_crossing_tokens_follow_the_rule(spark):
    docs = documents(spark, [(1, "ab||cd")], "doc_id long, text string")  # "||" is one token
    counts = lambda rule: [
        (s.n_tokens, s.n_crossing) for s in count_section_tokens(
            docs, rank_file(), separator="|", crossing=rule
        ).collect()
    ]
    assert counts("first") == [(2, 1), (0, 0), (1, 0)]
    assert counts("last") == [(1, 0), (1, 1), (1, 0)]
    with pytest.raises(ValueError, match="crossing"):
        count_section_tokens(docs, rank_file(), crossing="both")


def test_empty_table(spark):
    assert count_section_tokens(documents(spark, []), rank_file()).count() == 0
