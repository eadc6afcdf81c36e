import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tagloom.llm import packing


def test_every_id_is_in_one_piece(spark, tokenizer_file):
    rng = random.Random(1)
    glue = [" ", "  ", "\n ", " \n", "\t", " ", " \x1c ", "　", "<|endoftext|>"]
    texts = ["".join(rng.choice(["don't", "été", "x1y2", "...", "日本", "word"]) + rng.choice(glue)
                     for _ in range(rng.choice([1, 30, 900, 4000]))) for _ in range(120)]
    texts += ["", None, " ", "  a", "word " * 30_000, "x" * 9_000, " " * 1_500_000 + "a", "<|endoftext|>", "word", "word"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "start")
    rows = packing.pack_documents(df.repartition(2), "start", "text", tokenizer_file, sequences_at_once=8).collect()
    plain = Tokenizer.from_file(tokenizer_file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            part = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids) == (at, len(ids), part)
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= 1024 and at & (at - 1) == 0


def test_costs_are_balanced():
    packer = packing.Packer(1024, 0)
    rng = random.Random(4)
    for i in range(2_000):
        packer.add(i, bytes(4 * rng.randrange(20, 700)))
    packer.fill_sequences()
    cost = defaultdict(float)
    for _, _, length, _, _, sequence, _ in packer.placed:
        cost[sequence] += packing.attention_cost(length)
    assert max(cost.values()) < 1.5 * min(cost.values())


def test_empty_table(spark, tokenizer_file):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(df, "doc_id", "text", tokenizer_file).count() == 0
