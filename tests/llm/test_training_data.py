"""Chats, hard negatives and aligned tokens of small invented rows, against brute force and public libraries."""
import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcube.llm import alignment, chat, hard_negatives

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Turns made up for the tests: control strings, escapes of escapes, signs that could merge with a mark, no text at all.
HOSTILE = ["<|endoftext|>", "<\\|endoftext|>", "<\\\\|", "<", "|>x", "", " \n", "assistant<|endoftext|>no", "\\### Assistant: </turn> ok", "é中😀", "a" * 3000]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], text, "x") for i, text in enumerate(HOSTILE)]
    rows += [(2, i, "assistant", text, "x") for i, text in enumerate(HOSTILE)]
    rows += [(3, None, None, None, "x"), (3, 5, "<|role|>", "hi", "x"), (3, 5, "<|role|>", "hi", "x"), (None, 0, "user", "alone", "x")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(5)


def test_chats_give_their_turns_and_learned_texts_back(turns):
    chats = chat.format_chats(turns, VOCABULARY)
    rows = {r["conv_id"]: r for r in chat.read_learned(chats, VOCABULARY).withColumn("turns", chat.read_turns(F.col("text"))).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [(("user", "assistant")[i % 2], text) for i, text in enumerate(HOSTILE)]
    assert rows[1]["learned_texts"] == [text for text in HOSTILE[1::2] if text]
    assert rows[2]["learned_texts"] == [text for text in HOSTILE if text]
    assert [tuple(t) for t in rows[3]["turns"]] == [("", ""), ("<|role|>", "hi"), ("<|role|>", "hi")] and not rows[3]["learned_texts"]
    assert [tuple(t) for t in rows[None]["turns"]] == [("user", "alone")]
    public = Tokenizer.from_file(VOCABULARY)
    assert all(public.encode(r["text"]).ids == r["ids"] and len(r["learned"]) == len(r["ids"]) for r in rows.values())
    digest = {r["conv_id"]: r for r in chat.chat_digests(chats, VOCABULARY).collect()}[2]
    assert digest["loss_sha256"] == hashlib.sha256("".join(HOSTILE).encode()).hexdigest()
    assert (digest["n_turns"], digest["loss_chars"]) == (len(HOSTILE), sum(map(len, HOSTILE)))
    assert chat.format_chats(turns.limit(0), VOCABULARY).count() == 0


def test_tree_search_equals_scoring_all_rows():
    random = np.random.default_rng(5)
    x = np.floor(40 * random.normal(size=(3_000, 6)))
    x[:900] = x[0]  # many equal vectors
    tree = hard_negatives.cover_tree(x)
    allowed = random.random(len(x)) < 0.7
    for query in x[::250]:
        scores = x @ query
        top = float(scores.max())
        windows = [(-np.inf, np.inf), (0.8 * top, 0.9 * top), (0, 0), (top + 1, top + 9)]
        rows = sorted(np.flatnonzero(allowed).tolist(), key=lambda row: (-scores[row], row))
        want = [[(int(scores[row]), row) for row in rows if a <= scores[row] <= b][:7] for a, b in windows]
        assert hard_negatives.best_in_windows(tree, x, allowed, query, windows, 7) == want


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 5)
    random = np.random.default_rng(3)
    vectors = np.round(random.normal(size=(300, 3)), 1)
    rows = [(i, v.tolist(), i % 4, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None, 2.0], 1), (903, [float("nan"), 0.0, 0.0], 1), (904, [1.0, 1.0, 1.0], None),
           (905, [float("inf"), 0.0, 0.0], 1), (906, [1.0, 2.0], 1), (910, [3.0, 1.0], 2), (None, [1.0, 1.0, 1.0], 2)]
    table = spark.createDataFrame([*rows, *rows[:20], *((*r, "x") for r in odd)], "vec_id long, embedding array<double>, label int, x string")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for a in range(0, 300, 10):
        scores = whole @ whole[a]
        ranked = sorted(range(300), key=lambda row: (-scores[row], row))
        for p in [row for row in ranked if row % 4 == a % 4 and row != a][:5]:
            near = [row for row in ranked if row % 4 != a % 4 and 80 * scores[p] <= 100 * scores[row] <= 100 * scores[p]]
            want |= {(a, p, k, n, int(scores[p]), int(scores[n])) for k, n in enumerate(near[:5], 1)}
    assert want and {tuple(r) for r in found.collect()} == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


# Made up for the tests: mixed scripts, spaces, bytes without a piece, a special token's string, the sign for a space.
TEXTS = ["the cat sat on the mat", "the cat sat on the mat", " two  spaces ", "\tñandú\r\nfin", "日本語 text 😀\x00", "<|endoftext|> <s>", "a▁b", "", None, "word " * 5_000]


def test_alignment_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    public, pieces = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    public.encode_special_tokens = True
    lengths = alignment.load_ranks(VOCABULARY)
    lengths = {i: len(token) for token, i in lengths.items()}
    want, count = {}, Counter()
    for i, text in enumerate(TEXTS):
        if not text or "▁" in text:
            want[i] = None
            continue
        a, b = public.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
        a_ends = np.cumsum([lengths[k] for k in a]).tolist()
        b_ends = np.cumsum([1 if pieces.is_byte(k) else len(pieces.id_to_piece(k).replace("▁", " ").encode()) for k in b]).tolist()
        groups, links, begun = [], [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            groups.append("|".join(",".join(str(k) for k, e in zip(ids, ends, strict=True) if begun < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))))
            links.append((a[a_ends.index(end)], b[b_ends.index(end)]))
            begun = end
        count.update(links)
        want[i] = (len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    rows = {r["doc_id"]: r for r in alignment.summarize_alignment(docs, VOCABULARY, MODEL).collect()}
    assert len(rows) == len(TEXTS)
    for i, found in want.items():
        if found is None:
            assert tuple(rows[i]) == (i, 0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, links, digest = found
        best = sum(count[link] == max(n for (_, b), n in count.items() if b == link[1]) for link in links)
        assert tuple(rows[i]) == (i, n_a, n_b, len(links), len(links), best, sum(count[link] for link in links), digest)
    assert alignment.align_tokens(docs.union(docs), VOCABULARY, MODEL).count() == 2 * len(TEXTS)
    assert alignment.summarize_alignment(docs.limit(0), VOCABULARY, MODEL).count() == 0
