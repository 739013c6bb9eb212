"""Packing against an exhaustive search, plain best fit and the public tokenizer library."""
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridcube.llm import bin_completion, packing


def exhaustive(lengths, sequence):
    """The fewest sequences, by trying every place of every document."""
    fewest = len(lengths)

    def place(i, spaces):
        nonlocal fewest
        if len(spaces) >= fewest:
            return
        if i == len(lengths):
            fewest = len(spaces)
            return
        for k, space in enumerate(spaces):
            if space >= lengths[i]:
                place(i + 1, [*spaces[:k], space - lengths[i], *spaces[k + 1 :]])
        place(i + 1, [*spaces, sequence - lengths[i]])

    place(0, [])
    return fewest


def plain_best_fit(lengths, sequence):
    spaces = []
    for length in sorted(lengths, reverse=True):
        fitting = [s for s in spaces if s >= length]
        if fitting:
            spaces.remove(min(fitting))
        spaces.append((min(fitting) if fitting else sequence) - length)
    return len(spaces)


def sequences(plan, lengths, sequence):
    placed = Counter()
    for times, filling in plan:
        assert sum(k * n for k, n in filling) <= sequence
        for k, n in filling:
            placed[k] += times * n
    assert placed == Counter(lengths)
    return sum(times for times, _ in plan)


@settings(deadline=None, max_examples=200)
@given(st.integers(6, 50).flatmap(lambda s: st.tuples(st.just(s), st.lists(st.integers(1, s), max_size=8))))
def test_search_to_the_end_finds_the_fewest(case):
    sequence, lengths = case
    plan = bin_completion.plan_sequences(Counter(lengths), sequence, tries=None)
    assert sequences(plan, lengths, sequence) == exhaustive(lengths, sequence)


def test_reopened_choices_go_on_where_they_stopped(monkeypatch):
    monkeypatch.setattr(bin_completion, "OPEN_CHOICES", 1)
    rng = np.random.default_rng(7)
    for _ in range(200):
        lengths = rng.integers(4, 20, 9).tolist()
        plan = bin_completion.plan_sequences(Counter(lengths), 30, tries=None)
        assert sequences(plan, lengths, 30) == exhaustive(lengths, 30)


def test_search_beats_best_fit():
    lengths = [6, 5, 5, 4, 3, 3, 2, 2]
    assert plain_best_fit([7, 6, 5, 5, 4, 3], 15) == 3 and exhaustive([7, 6, 5, 5, 4, 3], 15) == 2
    assert sequences(bin_completion.plan_sequences(Counter([7, 6, 5, 5, 4, 3]), 15), [7, 6, 5, 5, 4, 3], 15) == 2
    assert sequences(bin_completion.plan_sequences(Counter(lengths), 10), lengths, 10) == 3


@pytest.mark.parametrize("shortest, longest, n", [(400, 1100, 600), (300, 1024, 600), (1, 2048, 800), (1, 60, 500)])
def test_never_more_than_best_fit(shortest, longest, n):
    lengths = np.random.default_rng(n).integers(shortest, longest + 1, n).tolist()
    fit = plain_best_fit(lengths, 2048)
    assert sequences(bin_completion.best_fit(Counter(lengths), 2048), lengths, 2048) == fit
    assert sequences(bin_completion.plan_sequences(Counter(lengths), 2048, tries=2000), lengths, 2048) <= fit


def test_pieces_hold_the_ids_of_their_text(spark):
    # made up for the test: a text cut into pieces, a null, an empty one and a repeated row
    texts = [" ".join(f"w{i}" for i in range(300)), "Some words, é漢!", None, "", "Some words, é漢!"]
    rows = [(i % 4, text, "clash") for i, text in enumerate(texts)]
    rows[4] = (1, texts[4], "clash")
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 128 or 128
        for piece, (a, b) in enumerate(zip([0, *range(first, len(ids), 128)], [*range(first, len(ids), 128), len(ids)], strict=True)):
            expected.append((doc, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    found = packing.pack(docs, path, sequence=128).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    assert len({(r["sequence_id"], r["offset"]) for r in found}) == len(found)
