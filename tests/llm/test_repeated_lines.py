"""Removal of repeated lines from whole documents, against every pair of lines."""
import random

import pytest

from gridcube.llm import repeated_lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def brute_force(texts, least, per_edit, most):
    """The texts without repeated lines, by comparing all pairs of lines."""
    lines = sorted({line for text in texts.values() for line in (text or "").split("\n") if len(line) >= least and line.strip()}, key=len)
    group = {line: line for line in lines}
    for i, a in enumerate(lines):
        for b in lines[i + 1 :]:
            if len(b) - len(a) <= most and edits(a, b) <= min(len(a) // per_edit, most):
                old, new = group[b], group[a]
                group = {k: new if v == old else v for k, v in group.items()}
    owner, out = {}, {}
    for doc, text in sorted(texts.items()):
        seen, kept = set(), []
        for line in (text or "").split("\n"):
            own = group.get(line)
            if own is None or owner.setdefault(own, text) == text and own not in seen:
                kept.append(line)
            seen.add(own)
        out[doc] = None if text is None else "\n".join(kept)
    return out


@pytest.mark.parametrize("least, per_edit, most", [(8, 40, 3), (3, 8, 5), (8, 40, 0)])
def test_whole_documents_equal_brute_force(spark, least, per_edit, most):
    # made up for the test: few lines, many of them with letters changed, lost or added on purpose
    rng = random.Random(4)
    base = ["".join(rng.choices("abcde ", k=size)) for size in (2, 5, 9, 30, 41, 60, 85, 130, 170)]

    def line():
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 3, 4])):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "é"])
        return "".join(text)

    texts = {i: "\n".join(line() for _ in range(rng.randrange(6))) for i in range(40)}
    texts |= {40: None, 41: texts[3], 42: "\n\n", 43: "漢" * 3000}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, id string")
    found = repeated_lines.remove_repeated_lines(docs, least=least, per_edit=per_edit, most=most)
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == brute_force(texts, least, per_edit, most)


def test_rows_that_repeat_an_id_do_not_mix_their_lines(spark):
    # made up for the test: one id with a long, a short and no text
    line = "the same long line stands in two documents of this table"
    rows = [(1, "a\nb\nc\n" + line), (1, "short"), (1, None), (2, line + "!"), (None, line)]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([*rows[:3], (2, ""), rows[4]], key=str)
