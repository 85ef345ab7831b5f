import collections
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from lakestrata.llm.packing import pack, plan_sequences
from lakestrata.llm.tokens import WordTokenizer, tokenizer_file


def test_word_ids_equal_whole_text_ids():
    whole, own = Tokenizer.from_file(tokenizer_file()), WordTokenizer(tokenizer_file())
    for text in ["", " ", "a <|endoftext|>b.", "ΣΑΣ, İi. ÉA! don't; A.B ..., x?! naïve: œuf ǅ", "Don't  stop\n\nnow, é ́x İstanbul ΣΑΣ\tok\r\n", "x" * 5000 + " <|endoftext|> 12345 日本語  a",
                 "ñ été " * 50]:
        assert own.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def check(rows, capacity):
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r[0]].append((r[1], r[2]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_plans_are_gapless_and_tight():
    rng = random.Random(5)
    for capacity in (7, 64, 4096):
        for _ in range(30):
            counts = collections.Counter(rng.choice([1, rng.randint(1, capacity), rng.randint(1, capacity // 3 + 1)]) for _ in range(400))
            plan = plan_sequences(counts, capacity).tolist()
            rows = []
            for length, n in counts.items():
                own = [p for p in plan if p[0] == length]
                for rank in range(n):
                    _, start, each, first, offset = [p for p in own if p[1] <= rank][-1]
                    rows.append((first + (rank - start) // each, offset + (rank - start) % each * length, length))
            assert check(rows, capacity) <= 1.15 * sum(k * v for k, v in counts.items()) / capacity + sum(
                v for k, v in counts.items() if 2 * k > capacity) * 0.6 + 2


def test_pack_whole_texts(spark):
    texts = [None, "", "word " * 9000, "a b c", "a b c", *[f"w{i} " * (i * 37 % 900) for i in range(60)]]
    docs = spark.createDataFrame([(i // 2, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(5)
    rows = pack(docs).collect()
    assert check([(r.sequence_id, r.offset, r.length) for r in rows], 4096) <= sum(r.length for r in rows) // 4096 + 2
    whole = Tokenizer.from_file(tokenizer_file())
    expected = collections.Counter()
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            expected[i // 2, piece, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes())] += 1
    assert collections.Counter(tuple(r)[:5] for r in rows) == expected
    assert pack(docs.limit(0)).count() == 0
