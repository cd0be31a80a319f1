"""The packing equals that of documents packed one by one, and the sequences hold every id once."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tierpay.llm.packing import OpenSequences, best_fit_decreasing, pack_documents, sequences

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def one_by_one(lengths: list[int], capacity: int) -> Counter:
    """Best-fit decreasing with a search of all sequences: how many end up with each amount of room."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits)[1]] -= length
        else:
            rooms.append(capacity - length)
    return Counter(rooms)


@pytest.mark.parametrize("seed", range(25))
def test_groups_are_packed_like_single_documents(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 10, 64, 100])
    lengths = [rng.randint(1, rng.choice([capacity, capacity // 2])) for _ in range(rng.randint(0, 400))]
    lengths += [rng.randint(1, capacity)] * rng.choice([0, 150])
    counts = Counter(lengths)
    plan = best_fit_decreasing(counts, capacity)
    sizes = np.array([length for length, n in counts.items() for _ in range(n)], np.int64)
    numbers = np.array([i for n in counts.values() for i in range(n)], np.int64)
    where, offset = plan.places(sizes, numbers) if len(sizes) else (sizes, sizes)
    ends: dict[int, int] = {}
    for sequence, at, size in sorted(zip(where.tolist(), offset.tolist(), sizes.tolist())):
        assert ends.get(sequence, 0) == at
        ends[sequence] = at + size
    assert Counter(capacity - end for end in ends.values()) == one_by_one(lengths, capacity)
    assert len(ends) == plan.sequences


def test_plan_does_not_grow_with_the_documents():
    rng = random.Random(1)
    counts = Counter(min(2048, int(rng.lognormvariate(5.5, 1))) or 1 for _ in range(20000))
    small, large = (best_fit_decreasing({k: n * by for k, n in counts.items()}, 2048) for by in (10, 10**6))
    assert len(large.keys) < 1.2 * len(small.keys) < 60000
    assert large.sequences / 10**6 == pytest.approx(small.sequences / 10, rel=1e-3)


def test_tightest_fit():
    tree = OpenSequences(20)
    for room in (3, 9, 20):
        tree.add(room, room * 10, 2)
    assert [tree.tightest(n) for n in (1, 3, 4, 9, 10, 20)] == [3, 3, 9, 9, 20, 20]
    assert tree.take(9, 5) == (90, 2) and tree.tightest(4) == 20
    assert tree.take(20, 1) == (200, 1) and tree.tightest(4) == 20
    assert tree.take(20, 1) == (201, 1) and tree.tightest(4) is None


def test_sequences_hold_every_document(spark):
    texts = [None, "", "one", "two words", "many words " * 40, "and more, " * 500, "x"] + ["copies of a text"] * 300
    rows = [(i if i else None, t, 1, "x") for i, t in enumerate(texts)] + [(5, "the id is repeated", 1, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length int, task string").repartition(6)
    packed = pack_documents(frame, FILE, 0, capacity=64).cache()
    tokenizer = Tokenizer.from_file(FILE)
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.update((doc_id, at // 64, at, tuple(ids[at:at + 64])) for at in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in packed.collect()) == want
    made = {r.sequence_id: r for r in sequences(packed).collect()}
    for r in packed.collect():
        whole = np.frombuffer(made[r.sequence_id].token_ids, "<u4")
        assert r.length * 4 == len(r.token_ids) and r.offset + r.length in made[r.sequence_id].ends and len(whole) <= 64
        assert whole[r.offset:r.offset + r.length].tobytes() == r.token_ids
    assert sum(len(r.token_ids) for r in made.values()) == 4 * sum(len(ids) * n for (*_, ids), n in want.items())
    assert pack_documents(frame.limit(0), FILE, 0).count() == 0
