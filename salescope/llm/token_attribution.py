"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one would cut words and spaces differently and count
tokens that the document doesn't have. Here a document is encoded once. The
tokens' character spans and the sections' spans are both sorted, so each token
finds its section by binary search. A token that reaches over a section's end
counts for the section with its first character (or its last, by choice), so the
sections of a document always add up to its token count.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.batches import ROWS
from salescope.llm.byte_bpe import ByteBpe, encoder_of


def token_spans(bpe: ByteBpe, text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token.

    A character whose bytes are spread over several tokens belongs to each of them.
    """
    ids = np.frombuffer(bpe.encode(text), "<u4")
    ends = np.cumsum([len(bpe.tokens[i]) for i in ids.tolist()], dtype=np.int64)
    character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
    return character[np.concatenate([[0], ends[:-1]])[: len(ends)].astype(np.int64)], character[ends - 1]


def section_starts(text: str, separator: str) -> np.ndarray:
    """First character of each section; a separator belongs to the section that it ends."""
    sizes = [len(part) + len(separator) for part in text.split(separator)]
    return np.cumsum([0, *sizes[:-1]])


def count_section_tokens(
    docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", separator: str = "\n", crossing: str = "first"
) -> DataFrame:
    """One row per section: doc_id, section, start_char, end_char, n_tokens and n_crossing.

    Sections are the parts of a text between separators, numbered from 0;
    end_char is exclusive. ``crossing`` says whether a token over a boundary
    counts for the section of its ``first`` or ``last`` character; n_crossing is
    how many of a section's tokens are such. An empty or NULL text is one
    section without tokens.
    """
    if crossing not in ("first", "last"):
        raise ValueError(f"crossing is 'first' or 'last', not {crossing!r}")
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    names = ["doc_id", "section", "start_char", "end_char", "n_tokens", "n_crossing"]

    def count(bpe: ByteBpe, value: str) -> list[np.ndarray]:
        starts = section_starts(value, separator)
        none = np.zeros(0, np.int64)
        first, last = (
            np.searchsorted(starts, c, "right") - 1 for c in (token_spans(bpe, value) if value else (none, none))
        )
        own = first if crossing == "first" else last
        per_section = lambda sections: np.bincount(sections, minlength=len(starts))
        return [
            np.arange(len(starts)),
            starts,
            np.append(starts[1:], len(value)),
            per_section(own),
            per_section(own[first != last]),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder_of(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = [count(bpe, t or "") for t in part.column(1).to_pylist()]
                repeated = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(repeated)), *columns], names)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))
