"""Packing: ids against the tokenizer library, gapless sequences, and how full they are."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from vigia.llm.packing import pack_documents, plan_sequences, token_pieces
from vigia.llm.tokens import token_ids


def expand(plan, counts):
    """Contents of every planned sequence, as (offset, length) pairs."""
    held = defaultdict(list)
    rows = [tuple(map(int, r)) for r in plan]
    for i, (length, rank, sequence, offset) in enumerate(rows):
        last = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == length else counts[length]
        for k in range(last - rank):
            held[sequence + k].append((offset, length))
    return held


def check_plan(counts, capacity):
    held = expand(plan_sequences(counts, capacity), counts)
    placed = Counter()
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
            placed[length] += 1
        assert at <= capacity
    assert placed == Counter({k: v for k, v in counts.items() if v})
    assert sorted(held) == list(range(len(held)))
    return len(held), -(-sum(k * v for k, v in counts.items()) // capacity)


def test_plans_are_valid_and_tight():
    rnd = random.Random(3)
    for scale in (0, 1, 7, 300, 20000):
        counts = Counter(min(2048, int(rnd.lognormvariate(6, 1)) + 1) for _ in range(scale))
        used, bound = check_plan(counts, 2048)
        assert used <= bound * 1.01 + 2
    assert check_plan({1024: 9}, 2048)[0] == 5
    assert check_plan({1025: 9}, 2048)[0] == 9
    assert check_plan({700: 3000, 648: 6000}, 2048)[0] <= 3010
    assert check_plan({1: 5000, 2048: 3}, 2048)[0] == 6


def test_special_tokens_keep_their_ids():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert token_ids("a <|endoftext|> b", folder).tolist() == [64, 220, 50256, 275]
    # Texts made up for the test; the last is too long a run for the faster encoder.
    for text in ("", "<|endoftext|>", "<|endoftext|><|endoftext|>x", " <|endoftext|>\n\n end", "<|endof", "é" * 5000, "<|endoftext|>" + " " * 1_200_000 + "x"):
        assert token_ids(text, folder).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    rnd = random.Random(1)
    # Texts made up for the test; one names a special token.
    texts = [None, "", "a", " \n\n", "é" * 5000, "word " * 9000, "<|endoftext|> end", "!" * 3000]
    texts += [" ".join(rnd.choice(["alpha", "beta", "gamma"]) for _ in range(rnd.randrange(900))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, " \n\n")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    packed = pack_documents(df, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: (r["piece"], r["offset"]))
        if i == 3:
            assert len(pieces) == 2
            pieces = pieces[:1]
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        at = 0
        for p in pieces:
            assert p["start"] == at
            assert p["ids_crc32"] == zlib.crc32(ids[at:at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
        assert all(p["length"] == 256 for p in pieces[1:])
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by_sequence) <= -(-sum(r["length"] for r in packed) // 256) + 2


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, length int, ids int")
    assert pack_documents(df).count() == 0
    assert token_pieces(df).columns == ["doc_id", "piece", "start", "length", "ids"]
