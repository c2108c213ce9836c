"""Byte-level BPE encoding and decoding with a given vocabulary.

Encoding does not replay merges. The longest vocabulary entry at each position
comes from an Aho-Corasick automaton, which takes text only, so bytes are read
as Latin-1 characters. A sequence of tokens is what the merges would give
exactly when every pair of neighbours is: joining the two tokens' bytes and
encoding them gives back the same two tokens. The longest matches are kept
while neighbours are compatible; where they are not, the encoder falls back to
the next shorter entry or steps back one token, and positions that led nowhere
are not tried again. Compatibility of a pair is found from the few parts that ever
touch the boundary while the two tokens grow, and remembered, as are the ids of
recent pieces.

Documents are encoded independently in Arrow batches: no shuffle, no state
shared between tasks, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import itertools
import re
import struct
import sys
import unicodedata
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.batches import map_texts

#: Longer pieces are encoded each time, so that what a worker remembers has a bound in bytes.
LONGEST_REMEMBERED = 64
#: Above every rank.
NEVER = 1 << 32
#: Code points below this are Latin letters, their accents, digits and punctuation.
LATIN = 0x250
BEYOND_LATIN = re.compile(f"[^\\x00-\\u{LATIN - 1:04x}]")


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to id from the lines of a ``.tiktoken`` rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=2)
def split_pattern(limit: int = sys.maxunicode + 1) -> re.Pattern:
    r"""The vocabulary's split pattern, with ``\p{L}``, ``\p{N}`` and ``\s`` written out as ranges.

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``

    It holds for texts of code points below ``limit``; few ranges match faster.
    """

    def ranges(kind: str) -> str:
        runs = itertools.groupby(range(limit), lambda c: unicodedata.category(chr(c))[0] == kind)
        spans = [(run[0], run[-1]) for inside, group in runs if inside and (run := list(group))]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans)

    letter, number = ranges("L"), ranges("N")
    space = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    words = f" ?[{letter}]++|'(?:s|t|re|ve|m|ll|d)| ?[{number}]++| ?[^{space}{letter}{number}]++"
    return re.compile(f"{words}|[{space}]+(?![^{space}])|[{space}]+")


class ByteBpe:
    """Encodes texts to token ids and back with one vocabulary.

    ``memo`` bounds how many pairs are remembered, and how many pieces in each of
    two generations: when the recent one is full it becomes the older one, and
    pieces still in use move on. Only pieces of up to 64 characters are remembered.
    """

    def __init__(self, ranks: dict[bytes, int], memo: int = 100_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.memo = memo
        self.longest = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.longest.add_word(token.decode("latin-1"), rank)
        self.longest.make_automaton()
        self.edges: dict[int, dict[int, list[tuple[bytes, int]]]] = {0: {}, -1: {}}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.prefixes: dict[int, int | None] = {}

    def merged(self, piece: bytes, below: int = NEVER) -> list[int]:
        """Token ids by replaying merges of ranks under ``below``, lowest first; used on single entries only."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, NEVER) for a, b in itertools.pairwise(parts)]
            best = min(joined)
            if best >= below:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Parts that lie at one end of a token while merges build it (side 0: its start, -1: its end).

        Each comes with the rank of the merge that absorbs it; the token itself is never absorbed.
        """
        known = self.edges[side].get(token)
        if known is None:
            whole = self.tokens[token]
            known = [(whole, NEVER)]
            if len(whole) > 1:
                part = self.merged(whole, below=token)[side]
                known = [*self.edge(part, side)[:-1], (self.tokens[part], token), *known]
            self.edges[side][token] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges keep these two neighbours apart as they are.

        Both tokens grow in rank order. They stay apart unless the parts at the
        boundary form an entry that comes before either side's next own merge;
        among equal ranks the leftmost merge comes first.
        """
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= self.memo:
                self.compatible.clear()
            ends, starts = iter(self.edge(left, -1)), iter(self.edge(right, 0))
            (a, a_next), (b, b_next) = next(ends), next(starts)
            while True:
                across = self.ranks.get(a + b, NEVER)
                known = not (across < a_next and across <= b_next and across < NEVER)
                if not known or a_next == b_next == NEVER:
                    break
                if a_next <= b_next:
                    a, a_next = next(ends)
                else:
                    b, b_next = next(starts)
            self.compatible[left, right] = known
        return known

    def shorter(self, token: int) -> int | None:
        """The longest vocabulary entry that starts the given one."""
        if token not in self.prefixes:
            whole = self.tokens[token]
            starts = (self.ranks.get(whole[:n]) for n in range(len(whole) - 1, 0, -1))
            self.prefixes[token] = next((rank for rank in starts if rank is not None), None)
        return self.prefixes[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Longest matches while neighbours fit, with backtracking where they don't.

        ``dead`` holds positions from which no valid rest was found, so each is left once.
        """
        text = piece.decode("latin-1")
        chosen: list[int] = []
        ends = [0]
        dead: set[int] = set()
        matches = self.longest.iter_long(text)
        while ends[-1] < len(text):
            start = ends[-1]
            candidate = next(matches)[1]
            while True:
                end = start + len(self.tokens[candidate])
                if end not in dead and (not chosen or self.fits(chosen[-1], candidate)):
                    break
                candidate = self.shorter(candidate)
                while candidate is None:
                    dead.add(ends.pop())
                    candidate = self.shorter(chosen.pop())
                start = ends[-1]
                matches = None
            chosen.append(candidate)
            ends.append(end)
            if matches is None and end < len(text):
                matches = self.longest.iter_long(text, end)
        return chosen

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers.

        Each match of the split pattern is encoded separately.
        """
        recent, out = self.recent, []
        pattern = split_pattern(LATIN if BEYOND_LATIN.search(text) is None else sys.maxunicode + 1)
        for piece in pattern.findall(text):
            ids = recent.get(piece)
            if ids is None:
                ids = self.older.get(piece)
                if ids is None:
                    found = self.encode_piece(piece.encode())
                    ids = struct.pack(f"<{len(found)}I", *found)
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(recent) >= self.memo:
                        self.older, self.recent = recent, {}
                        recent = self.recent
                    recent[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids packed by :meth:`encode` stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder_of(rank_file: bytes) -> ByteBpe:
    """The encoder of a rank file's content, built once in each worker process."""
    return ByteBpe(read_ranks(rank_file))


def encode_documents(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, ids and decoded.

    ids are packed as little-endian unsigned 32-bit integers, as token shards
    store them; decoded are the bytes that decoding these ids gives.
    ``rank_file`` is read where the job starts and sent to the workers (under
    1 MB). A NULL text counts as empty: no ids, no bytes. Repeated rows are
    encoded alike.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(texts: list[str | None]) -> list[pa.Array]:
        bpe = encoder_of(ranks.value)
        ids = [bpe.encode(t or "") for t in texts]
        counts = pa.array([len(x) // 4 for x in ids], pa.int64())
        return [counts, pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())]

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text"))
    return map_texts(texts, "_text", run, "n_tokens long, ids binary, decoded binary", keep_text=False)
