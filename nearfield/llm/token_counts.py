"""How many tokens a byte-pair vocabulary of word pieces gives a text, without the tokens.

A word starts out as its characters in a linked list.  A heap holds the
neighbours that make a piece of the vocabulary, and the best-ranked pair is merged
until none is left.  The count is the number of first symbols less the number of
merges, so no piece is ever looked up again or written down.  A worker
remembers the counts of the words that it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nearfield.llm.storage import small_batches

#: What stands for a space in the vocabulary.
SPACE = "▁"
#: Words that a worker remembers before it starts afresh, with these at hand for as long again.
REMEMBERED = 250_000
#: Places in a word; a rank is a multiple of one more.
PLACES = (1 << 32) - 1


class TokenCounter(dict):
    """Counts tokens for one model; as a dict, it maps the words met so far to their counts."""

    def __init__(self, model: bytes):
        super().__init__()
        library = SentencePieceProcessor(model_proto=model)
        pieces = range(library.get_piece_size())
        plain = [i for i in pieces if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        if sum(map(library.is_byte, pieces)) != 256 or any(map(library.is_unused, plain)):
            raise ValueError("the model must spell unknown characters as bytes and use all its pieces")
        order = {score: i for i, score in enumerate(sorted({-library.get_score(i) for i in plain}))}
        self.ranks = {library.id_to_piece(i): order[-library.get_score(i)] * (PLACES + 1) for i in plain}
        self.earlier: dict[str, int] = {}
        self.normalize = library.normalize
        joined = [p for p in self.ranks if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in joined):
            self.split = lambda text: [text]  # pieces reach over spaces, so a text is one word
        else:
            # No merge reaches over the end of a word, nor over a character that no piece holds with others.
            alone = "".join(c for c in map(chr, range(128)) if not any(c in p for p in joined))
            self.split = re.compile(f"{SPACE}+[^{SPACE}{re.escape(alone)}]*|[^{SPACE}{re.escape(alone)}]+|"
                                    f"[{re.escape(alone)}]" if alone else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        count = self.earlier.get(word) or self.merge(word)
        self[word] = count
        return count

    def merge(self, word: str) -> int:
        """Number of tokens of a word: its symbols less the merges."""
        rank_of, n = self.ranks.get, len(word)
        count = n
        if not word.isascii() or n == 1:
            # A character outside the vocabulary is as many symbols as it has bytes.
            count = sum(1 if c in self.ranks else len(c.encode()) for c in word)
        # Ranks leave room for a place, so one number orders pairs by rank, then from the left.
        heap = [rank + i for i in range(n - 1) if (rank := rank_of(word[i:i + 2])) is not None]
        if not heap:
            return count
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            pair = heappop(heap)
            left = pair & PLACES
            right = after[left]
            if not right or right == n:
                continue
            end = after[right]
            if rank_of(word[left:end]) != pair - left:
                continue  # one of the two has been merged since
            count -= 1
            after[left], after[right] = end, 0
            if end < n:
                before[end] = left
                if (rank := rank_of(word[left:after[end]])) is not None:
                    heappush(heap, rank + left)
            if left and (rank := rank_of(word[before[left]:end])) is not None:
                heappush(heap, rank + before[left])
        return count

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.split(self.normalize(text)))) if text else 0


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default that of ``piece_bpe_32k.model`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add column ``to`` with each text's number of tokens.

    No begin or end token counts, and names of special tokens inside a text are ordinary text.
    An empty or null text has none.  A column already named ``to`` is replaced.
    ``model`` is the content of a SentencePiece model of the byte-pair kind that spells unknown
    characters as bytes (a vocabulary, so of bounded size).
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(shared.value)
        for texts in batches:
            yield pa.array(np.fromiter((counter.count(t.as_py()) for t in texts), np.int64, len(texts)))

    return docs.withColumn(to, count(F.col(text)))
