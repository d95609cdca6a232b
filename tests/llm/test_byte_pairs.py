"""Token ids against the library that the vocabulary was made for, and the way back."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken

from fleetlake.llm.byte_pairs import decoded, encoded

#: The split pattern that belongs to the vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", params=["byte_bpe_50k", "byte_bpe_multi_50k"])
def ranks(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], f"{request.param}.tiktoken"), encoding="ascii") as file:
        return file.read()


def odd_texts():
    rng = random.Random(3)
    signs = [lambda: rng.randrange(0x250), lambda: rng.randrange(0x2000, 0x2070), lambda: rng.randrange(0x3000, 0x4FFF), lambda: 0x1F600,
             lambda: 32, lambda: ord("s"), lambda: ord("'")]
    texts = ["".join(chr(rng.choice(signs)()) for _ in range(60)) for _ in range(300)]
    runs = ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 60))) for letters in ["ab", "aeio", "0123", "-= ", "\n "] for _ in range(60)]
    return [None, "", "one", "one", "x" * 50_000, " " * 3001, "-" * 500, "中国人民" * 300, "<|endoftext|>", *texts, *runs]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    texts = odd_texts()
    library = tiktoken.Encoding("own", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
        base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())})
    rows = [(None if k == 3 else k, t, "x", "y") for k, t in enumerate(texts)]
    ids = encoded(spark.createDataFrame(rows, "doc_id bigint, text string, ids string, bytes string").repartition(3), ranks)
    back = {r["doc_id"]: r for r in decoded(ids.selectExpr("*", "ids as given", "'old' as bytes"), ranks).collect()}
    assert len(back) == len(texts)
    for k, text in enumerate(texts):
        row = back[None if k == 3 else k]
        assert row["given"] == library.encode_ordinary(text or "") and bytes(row["bytes"]).decode() == (text or "")


def test_nothing_and_unknown_ids(spark, ranks):
    assert encoded(spark.createDataFrame([], "doc_id bigint, text string"), ranks).count() == 0
    rows = spark.createDataFrame([(1, None), (2, []), (3, [10**6])], "doc_id bigint, ids array<int>")
    assert [bytes(r["bytes"]) for r in decoded(rows, ranks).collect()] == [b"", b"", b""]
