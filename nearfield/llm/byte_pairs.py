"""Byte-level byte-pair encoding of texts with a given rank table.

A text is split into pieces by a pattern, and each distinct piece is encoded
once: its bytes are folded by repeatedly merging the adjacent pair of lowest
rank.  All new pieces of some texts are folded together, one merge of each at
a time, and a worker remembers them, so the cost follows the number of
distinct pieces, not of words.  Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.storage import small_batches

#: The split pattern that belongs to the rank files: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same pattern for texts of ASCII and Latin-1 letters only, with the classes spelled
# out, which the standard library searches twice as fast.
_LATIN, _WHITE = "A-Za-zÀ-ÖØ-öø-ÿ", r"\t-\r "
_LATIN_PATTERN = (rf" ?[{_LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^{_WHITE}0-9{_LATIN}]+"
                  rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Bytes from which a piece is folded on its own.
LONG = 64
#: Texts are encoded together until they have this many characters.
SLICE_CHARS = 1 << 19


def fold_merges(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece: merge the adjacent pair of lowest rank, leftmost first,
    until no pair has a rank.  A heap keeps very long pieces near linear."""
    if piece in ranks:
        return [ranks[piece]]
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(rank, i, parts[i] + parts[i + 1]) for i in range(len(parts) - 1)
            if (rank := ranks.get(parts[i] + parts[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, merged = heapq.heappop(heap)
        right = after[left]
        if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != merged:
            continue  # one of the two has been merged since
        parts[left], parts[right] = merged, None
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        for a, b in ((before[left], left), (left, after[left])):
            if a >= 0 and b < len(parts) and (rank := ranks.get(parts[a] + parts[b])) is not None:
                heapq.heappush(heap, (rank, a, parts[a] + parts[b]))
    return [ranks[p] for p in parts if p is not None]


class Codec(dict):
    """Encoder and decoder for one rank file; as a dict, it maps the pieces met so
    far to their ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.split_any = regex.compile(pattern).findall
        self.split_latin = re.compile(_LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else self.split_any
        self.beyond_latin = re.compile(f"[^\x00-\x7f{_LATIN}]").search
        tokens = dict(sorted((rank, token) for token, rank in self.ranks.items()))
        lengths = np.zeros(max(tokens) + 1, dtype=np.int64)
        lengths[list(tokens)] = [len(t) for t in tokens.values()]
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.bytes = np.frombuffer(b"".join(tokens.values()), dtype=np.uint8)
        self.of_byte = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        # Every way to make a token of two others, as one sorted number for the pair.
        pairs = sorted((self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank) for rank, t in tokens.items()
                       for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks)
        self.pairs, self.merged = np.array(pairs, dtype=np.int64).reshape(-1, 2).T.copy()

    def fold_together(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and the pieces' ``n + 1`` bounds."""
        ids = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        none = np.int64(1) << 62
        done = []
        while len(ids):
            keys = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            mergeable = (self.pairs[at] == keys) & (owner[:-1] == owner[1:])
            # The lowest rank of each piece, and of equal ranks the leftmost.
            order = np.full(len(ids), none)
            order[:-1][mergeable] = self.merged[at[mergeable]] << 32 | np.flatnonzero(mergeable)
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(order, first)
            going = best < none
            left = best[going] & 0xFFFFFFFF
            ids[left] = best[going] >> 32
            keep = np.repeat(going, np.diff(np.append(first, len(ids))))
            done.append((owner[~keep], ids[~keep]))
            keep[left + 1] = False
            owner, ids = owner[keep], ids[keep]
        owner, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return ids[order], np.searchsorted(owner[order], np.arange(len(pieces) + 1))

    def remember(self, pieces: set[str]) -> None:
        """Make sure that these pieces are known."""
        if len(self) + len(pieces) > REMEMBERED:
            self.clear()
        new = [p for p in pieces if p not in self]
        coded = [p.encode() for p in new]
        for p, c in zip(new, coded):
            if len(c) >= LONG:
                self[p] = np.array(fold_merges(c, self.ranks), dtype="<u4").tobytes()
        short = [(p, c) for p, c in zip(new, coded) if len(c) < LONG]
        if short:
            ids, bounds = self.fold_together([c for _, c in short])
            packed, bounds = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
            self.update((p, packed[a:b]) for (p, _), a, b in zip(short, bounds, bounds[1:]))

    def split(self, text: str) -> list[str]:
        return self.split_any(text) if self.beyond_latin(text) else self.split_latin(text)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's packed token ids; none for a null text."""
        some, chars = [], 0
        for text in texts:
            some.append(self.split(text or ""))
            chars += len(text or "")
            if chars >= SLICE_CHARS:
                yield from self._join(some)
                some, chars = [], 0
        yield from self._join(some)

    def _join(self, texts: list[list[str]]) -> Iterator[bytes]:
        self.remember(set().union(*texts))
        for pieces in texts:
            yield b"".join(map(self.__getitem__, pieces))

    def decode(self, packed: bytes) -> np.ndarray:
        """The bytes that packed token ids stand for."""
        ids = np.frombuffer(packed, dtype="<u4")
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


def _binary(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default that of ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", to: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add column ``to`` with each text's token ids, packed as little-endian unsigned
    32-bit integers (``numpy.frombuffer(ids, "<u4")`` reads them).

    An empty or null text has no ids.  A column already named ``to`` is replaced.
    ``ranks`` is a rank file's content (a vocabulary, so of bounded size).
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Codec(shared.value, pattern)
        for texts in batches:
            yield _binary(list(own.encode(t.as_py() for t in texts)))

    return docs.withColumn(to, encode(F.col(text)))


def decode_ids(docs: DataFrame, ranks: bytes, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add column ``to`` with the bytes that the packed token ids stand for; null
    ids give no bytes.  A column already named ``to`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Codec(shared.value)
        for column in batches:
            yield _binary([own.decode(x.as_py() or b"").tobytes() for x in column])

    return docs.withColumn(to, decode(F.col(ids)))


def encode_and_decode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """Add both columns, as :func:`encode_texts` and then :func:`decode_ids` would, in one
    pass.  (Spark runs the first function twice if the second is put on top of it.)"""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Codec(shared.value)  # one a task, so that its memory is free again afterwards
        for texts in batches:
            packed = _binary(list(own.encode(t.as_py() for t in texts)))
            yield pa.StructArray.from_arrays([packed, _binary([own.decode(x.as_py()).tobytes() for x in packed])],
                                             ["ids", "decoded"])

    return (docs.withColumn("_both", both(F.col(text)))
            .withColumns({ids: F.col("_both.ids"), decoded: F.col("_both.decoded")}).drop("_both"))
