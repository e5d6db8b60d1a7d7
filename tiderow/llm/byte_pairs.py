"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A BPE encoding is right exactly when every pair of neighbouring tokens stays
apart if its bytes are merged on their own.  So each prefix of a piece has one
valid last token: the one whose predecessor, the last token of the shorter
prefix, tolerates it.  Storing that token per prefix gives the encoding by
walking back from the end.  Appending bytes only adds entries, and a piece that
differs from an earlier one re-uses the entries of the common prefix.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterable

import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tiderow.llm.texts import map_texts

#: Split pattern that belongs to the rank files; each match is encoded alone.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces and checked pairs that a task remembers before it starts anew.
REMEMBERED = 400_000
#: Longer pieces are encoded each time and not remembered.
LONGEST_REMEMBERED = 100
ENCODER: dict = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file; its size is that of the vocabulary."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def shared_encoder(ranks: Broadcast, pattern: str) -> PrefixEncoder:
    """The encoder of this process; later tasks know the pieces of earlier ones."""
    if (ranks.value is not ENCODER.get("ranks")) or pattern != ENCODER.get("pattern"):
        ENCODER.update(ranks=ranks.value, pattern=pattern, encoder=PrefixEncoder(ranks.value, pattern))
    return ENCODER["encoder"]


class PrefixEncoder:
    """Encodes pieces of text by the last valid token of each prefix."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = {rank: token for token, rank in ranks.items()}
        # ASCII separators U+001C..U+001F are no white space in this pattern.
        self.split = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}")
                                   .replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.whole = {rank: self.merged(token) == [rank] for token, rank in ranks.items() if len(token) == 1}

    def merged(self, data: bytes) -> list[int]:
        """Tokens of a few bytes by merging the pair of lowest rank first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def apart(self, left: int, right: int) -> bool:
        """Whether the two tokens, side by side, are not merged otherwise."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs[left, right] = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def reachable(self, token: int) -> bool:
        """Whether merging the token's own bytes gives that token."""
        known = self.whole.get(token)
        if known is None:
            known = self.whole[token] = self.merged(self.tokens[token]) == [token]
        return known

    def extend(self, data: bytes, last: list[int]) -> None:
        """Append to ``last`` the last token of each prefix it lacks."""
        ranks = self.ranks
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ranks.get(data[start:end])
                if token is not None and (self.apart(last[start - 1], token) if start else self.reachable(token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def encode_piece(self, data: bytes, last: list[int]) -> list[int]:
        """Ids of one piece; ``last`` holds what is known of its prefixes."""
        if data in self.ranks:
            return [self.ranks[data]]
        self.extend(data, last)
        ids, end = [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def learn(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Encode new pieces in order, each on top of its predecessor's prefix."""
        found, before, last = {}, b"", []
        for data, piece in sorted((p.encode(), p) for p in pieces):
            same = 0
            for a, b in zip(data[:len(last)], before):
                if a != b:
                    break
                same += 1
            del last[same:]
            found[piece] = array("I", self.encode_piece(data, last)).tobytes()
            before = data
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > REMEMBERED:
            self.pieces = {}
        if len(self.pairs) > REMEMBERED:
            self.pairs = {}
        out = []
        for text in texts:
            split = self.split(text)
            if new := set(split).difference(self.pieces):
                found = self.learn(new)
                self.pieces.update((p, ids) for p, ids in found.items() if len(p) <= LONGEST_REMEMBERED)
                if any(len(p) > LONGEST_REMEMBERED for p in new):
                    out.append(b"".join(found[p] if p in found else self.pieces[p] for p in split))
                    continue
            out.append(b"".join(map(self.pieces.__getitem__, split)))
        return out

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the tokens whose ids :meth:`encode` gave."""
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids`` (little-endian unsigned 32-bit integers) of every text.

    A null or empty text has no ids; repeated rows give repeated rows.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        encoder = shared_encoder(ranks, pattern)
        return lambda texts: [encoder.encode(texts)]

    return map_texts(docs, start, [("ids", "binary")])


def round_trip_digests(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        encoder = shared_encoder(ranks, pattern)

        def work(texts):
            encoded = encoder.encode(texts)
            return ([len(ids) // 4 for ids in encoded],
                    [hashlib.sha256(ids).hexdigest() for ids in encoded],
                    [hashlib.sha256(encoder.decode(ids)).hexdigest() for ids in encoded])
        return work

    return map_texts(docs, start, [("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")])
