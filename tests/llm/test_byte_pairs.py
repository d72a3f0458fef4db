"""Encoding against an independent encoder with the same ranks, and exact round trips."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from nearfield.llm import byte_pairs
from odd_rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks()


@pytest.fixture(scope="module")
def other(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("other", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def check(rows, other):
    for row in rows:
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_odd_texts_match_and_come_back(spark, ranks, other):
    pick = random.Random(7)
    made = ["".join(pick.choice("ab c'sdt\n\t 12é中\u2028\u00a0\u3000\x1c!?-ß𝒳\u0301") for _ in range(pick.randint(0, 80)))
            for _ in range(400)]
    made += ["".join(pick.choice("ab c'srevltdm\n\t 12éß\x0b\x1c\x1f\x7f!?-×÷") for _ in range(pick.randint(0, 80)))
             for _ in range(400)]
    docs = documents(spark, [*ODD_TEXTS, *made, "x" * 5000, "ab" * 3000, "<|endoftext|>"], "token_ids decoded")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == docs.count()
    check(rows, other)


def test_empty_table(spark, ranks):
    docs = documents(spark, [])
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).count() == 0
