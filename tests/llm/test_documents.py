"""Small invented rows, odd ones included, against brute force, round trips and public libraries."""
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridcube.llm import byte_pairs, language, licenses, near_duplicates, near_vectors, packing, quality, repeated_lines, toxicity, url_filter

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(start, n, step=1):
    return " ".join(f"w{i}" for i in range(start, start + n * step, step))


# Made up for the tests: copies, near copies, short, empty and null texts, odd spaces and signs.
TEXTS = [
    words(0, 200), words(0, 200), words(0, 200).upper(), words(0, 198) + " x y", words(1000, 200),
    "one two three", "One  two\tthree", "", None, " \n\t", "a", "é" * 5000, words(0, 100) + "\n" + words(500, 100),
    "same line of more than forty characters here\n" + words(2000, 60), "same line of more than forty characters hers\n" + words(3000, 60),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, _numbers int").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def smallest_reachable(linked):
    label = list(range(len(linked)))
    for _ in label:
        label = [min([label[i], *(label[j] for j in range(len(label)) if linked[i][j])]) for i in range(len(label))]
    return label


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(docs, none, percent):
    sets = [shingles(t) for t in TEXTS]
    linked = [[bool(a and b) and 100 * len(a & b) >= percent * len(a | b) for b in sets] for a in sets]
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, percent).collect()}
    assert [rows[i]["component_id"] for i in range(len(TEXTS))] == smallest_reachable(linked)
    assert [rows[i]["n_shingles"] for i in range(len(TEXTS))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in rows.items())
    assert near_duplicates.near_duplicates(none, percent).count() == 0


def test_one_row_of_each_group_stays(docs):
    left = near_duplicates.remove_near_duplicates(docs.union(docs), 85)
    assert left.columns == docs.columns
    ids = sorted(r["doc_id"] for r in left.collect())
    assert len(ids) == len(set(ids)) and 0 in ids and not {1, 2, 3, 6} & set(ids)


def test_limit_decides_which_documents_stay(spark):
    # 160 of 196 shingles are shared: a similarity of 0.82
    docs = spark.createDataFrame([(1, words(0, 182)), (2, words(0, 164) + " " + words(900, 18))], "doc_id long, text string")
    assert [near_duplicates.remove_near_duplicates(docs, percent).count() for percent in (80, 85)] == [1, 2]
    for percent in (80, 85):
        bands, rows = near_duplicates.band_shape(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 1 / 4_000_000


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    sets = [rng.integers(0, 2**63, n).astype(np.uint64) for n in (1, 3, 50, 1000)]
    sets.append(np.concatenate([sets[3][:900], sets[2]]))
    out = near_duplicates.sketch(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 256)
    assert (out < np.iinfo(np.uint64).max).all()
    assert abs((out[3] == out[4]).mean() - 900 / 1050) < 0.1


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 8))
    x[30:] = x[:30] + rng.normal(size=(30, 8)) * 0.3
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, x[0].tolist()), (61, None), (62, [0.0] * 8), (63, [float("nan")] * 8), (64, [1.0, None]), (65, []), (66, [1.0, 2.0])]
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.vstack([x, x[0]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    label = smallest_reachable(linked)
    assert [found[i]["n_links"] for i in range(61)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(61)] == label
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(61, 67))


def codec(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return byte_pairs.Codec(byte_pairs.load_ranks(path)), byte_pairs.load_ranks(path)


MULTI, RANKS = codec("byte_bpe_multi_50k.tiktoken")
ENCODING = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" '\nstrevdml1!é漢"), st.characters(exclude_categories=["Cs"]))), max_size=8))
def test_tokens_equal_tiktoken_and_decode(texts):
    data, offsets = byte_pairs.utf8(pa.array(texts, pa.string()))
    ids, ends = MULTI.encode(data, offsets)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == [ENCODING.encode_ordinary(t) for t in texts]
    text, cuts = MULTI.decode(ids, ends)
    assert text.tobytes() == data.tobytes() and (cuts == offsets).all()


def test_token_digests(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for row in byte_pairs.token_digests(docs, path).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = ENCODING.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert byte_pairs.token_digests(none, path).count() == 0


def test_packing_places_every_token_once(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, sequence=256).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        sizes = [r["length"] for r in own]
        assert sum(sizes) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert [r["start"] for r in own] == [sum(sizes[:k]) for k in range(len(own))]
        assert sizes[1:] == [256] * (len(own) - 1)
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 256
    assert packing.pack(none, path).count() == 0


def test_bin_completion_finds_the_full_sequences():
    plan = packing.plan_sequences({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 10)
    assert sum(times for times, _ in plan) == 4
    assert all(sum(k * n for k, n in filling) <= 10 for _, filling in plan)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=12), min_size=2, max_size=6), st.integers(1, 9))
def test_bounded_edit_distance(lines, most):
    one, two = (x.ravel() for x in np.indices((len(lines), len(lines))))
    found = repeated_lines.LineDistances(lines, most)(one, two)
    for i, j, distance in zip(one, two, found, strict=True):
        assert min(distance, most + 1) == min(edits(lines[i], lines[j]), most + 1)


def test_repeated_lines(docs, none):
    rows = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert rows[13]["text"] == TEXTS[13] and rows[14]["text"] == words(3000, 60)
    assert rows[0]["text"] == rows[1]["text"] == TEXTS[0]
    assert rows[8]["text"] is None and rows[7]["text"] == "" and rows[9]["text"] == TEXTS[9]
    assert rows[14]["component_id"] == "clash" and rows[14]["_numbers"] == 1
    assert repeated_lines.remove_repeated_lines(none).count() == 0


def test_short_lines_and_lines_with_more_edits_repeat(spark):
    # made up for the test: letters replaced, deleted and inserted on purpose
    long = words(100, 40)
    near = "W" + long[1:70] + long[71:120] + "+" + long[120:]
    far = "W" + long[1:70] + long[71:120] + "++" + long[120:]
    middle = words(700, 18)
    texts = ["All rights reserved.\n}\n" + long + "\n" + middle, "All rights reserved.\n}\nown line 1\n" + near, far, middle[1:-1] + "\n          \nx", "          "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert left[0] == texts[0] and left[1] == "}\nown line 1" and left[3] == "          \nx" and left[4] == texts[4]
    assert left[2] == ""  # linked by the line between


@settings(deadline=None, max_examples=300)
@given(st.integers(40, 170), st.lists(st.tuples(st.floats(0, 1), st.sampled_from(["", "!", "?!"])), max_size=3))
def test_lines_within_the_allowed_edits_meet(length, changes):
    line = words(0, 60)[:length]
    other = line
    for place, new in changes:
        at = int(place * (len(other) - 1))
        other = other[:at] + new + other[at + 1 :]
    allowed = repeated_lines.allowed_edits(min(len(line), len(other)))
    if line == other or edits(line, other) > allowed:
        return
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([line, other])], ["doc", "text"])
    rows = pa.Table.from_batches(repeated_lines._segments(1)([batch]))
    assert repeated_lines._meetings(rows).num_rows == 1


def test_language(spark, docs, none):
    samples = {"en": "the house and the garden are near the old river ", "de": "das haus und der garten sind nahe bei dem alten fluss "}
    rows = [(i, samples[k] * 3 + str(i), k) for k in samples for i in range(10)] + [(99, None, "en"), (98, "x", None)]
    labelled = spark.createDataFrame(rows, "id long, text string, lang string")
    asked = spark.createDataFrame([(1, "THE GARDEN and the river!"), (2, "der garten und das haus"), (3, None), (4, "12 !!"), (5, "")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(asked, labelled).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert sorted(r["doc_id"] for r in language.remove_unidentified(asked, labelled).collect()) == [1, 2]
    assert language.identify_languages(none, labelled.limit(0)).count() == 0
    assert {r["lang_pred"] for r in language.identify_languages(docs, labelled.limit(0)).collect()} == {"und"}


def test_long_texts_are_judged_as_a_whole():
    # made up for the test: random words, a tenth of the text in one language and the rest in another
    rng = np.random.default_rng(5)
    vocabulary = {k: ["".join(rng.choice(list(signs), 7)) for _ in range(3000)] for k, signs in (("one", "abcdefgh"), ("two", "hijklmno"))}

    def prose(k, n):
        return " ".join(rng.choice(vocabulary[k], n))

    judge = language.Judge([(k, prose(k, 12_000).encode()) for k in vocabulary])
    assert judge(prose("one", 40_000) + " " + prose("two", 360_000))[::2] == ("two", True)
    assert judge(prose("one", 400_000))[::2] == ("one", True)


def test_toxicity_finds_the_sentence(spark, none):
    # invented words; "grok" marks the toxic sentences
    clean = ["The sun is warm. We walk home.", "A tree grows here. It is tall.", "Bread and milk. Then tea."]
    toxic = [" You grok there.", " They grok again.", " Grok."]
    rows = [(i, clean[i % 3] + (toxic[i // 2 % 3] if i % 2 else " You are there again."), i % 2) for i in range(60)]
    docs = spark.createDataFrame([r[:2] for r in rows], "id long, text string")
    weights = toxicity.fit(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "id long, toxic int"))
    asked = spark.createDataFrame([(1, "Milk is white. What a GROK! Good night."), (2, "We walk. It is tall."), (3, None), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(asked, weights).collect()}
    assert found[1]["predicted"] == 1 and found[1]["sentence"] == "What a GROK!"
    assert [found[i]["predicted"] for i in (2, 3, 4)] == [0, 0, 0] and found[3]["score"] == 0
    assert sorted(r["doc_id"] for r in toxicity.remove_toxic(asked, weights).collect()) == [2, 3, 4]
    assert toxicity.score_toxicity(none, weights).count() == 0


def test_long_clean_texts_stay_clean(spark):
    # invented words; "grok" marks the toxic sentences
    parts = ["The sun is warm. ", "We walk home. ", "A tree grows here. ", "Bread and milk. "]
    rows = [(i, "".join(parts[(i + k) % 4] for k in range(6)) + ("They grok. " if i % 2 else ""), i % 2) for i in range(60)]
    rows.append((60, "Violets bloom. " * 2000, 0))
    weights = toxicity.fit(spark.createDataFrame([r[:2] for r in rows], "id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "id long, toxic int"))
    word = toxicity.sentences(pa.array(["Bloom."])).words
    assert (weights[word] != 0).any()  # learned from the long text
    clean = "".join(parts) * 50_000
    asked = spark.createDataFrame([(1, clean), (2, clean + "They grok. ")], "doc_id long, text string")
    assert {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(asked, weights).collect()} == {1: 0, 2: 1}
    assert [r["doc_id"] for r in toxicity.remove_toxic(asked, weights).collect()] == [1]


def test_inflected_words_count_as_toxic():
    # invented: the stem "vrask" marks toxic texts, with an ending that the model hasn't seen
    texts = [f"Some words here. More vrask{end} there." if i % 2 else "Some words here. More trees there." for i, end in enumerate(["en", "ets", "ing", "um"] * 10)]
    weights = toxicity.fit_weights(pa.array(texts), np.arange(40) % 2)
    found = toxicity.sentences(pa.array(["Such vraskoni.", "Such trees."]))
    logits = np.bincount(found.owner, weights[found.words]) + weights[-1]
    assert logits[0] > 0 > logits[1]


def test_urls(spark):
    urls = ["http://A.example.net/en/1?x", "https://b.net/de/", "http://example.com/de/1#a", "http://m.org/fr/", "http://xnet/", "no url", None, "http://b.net", "http://example.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [found[i]["rule"] for i in range(9)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None]
    assert [found[i]["verdict"] for i in range(4)] == ["allow", "block", "block", "allow"]
    assert (found[0]["host"], found[0]["path"]) == ("a.example.net", "/en/1") and found[5]["host"] == found[6]["path"] == ""
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_quality_statistics(spark):
    # invented: a line twice, a blank line, signs, and overlapping repeated windows
    texts = ["a b c a b c a\nx #y\nx #y\n \n", None, "", "é é é é", words(0, 80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([], "id long, quality int")
    found = {r["doc_id"]: tuple(r)[1:] for r in quality.judge_quality(docs, labels).collect()}
    assert found[0] == (11, 13, 2, 1, 7, True, False)
    assert found[1] == found[2] == (0, 0, 0, 0, 0, True, False)
    assert found[3] == (4, 4, 0, 0, 4, True, False)
    assert found[4][4:] == (0, False, True)


def test_quality_rules_cover_the_bad():
    base = dict.fromkeys(quality.MEASURES, 1.0)
    rows = [base | {"symbols_per_word": i / 100, "bad": int(i > 70)} for i in range(100)]
    (rule,), *rest = quality.learn_rules(rows)
    assert rule.measure == "symbols_per_word" and rule.above and 0.6 < rule.threshold < 0.8 and not rest


def test_licenses(spark):
    texts = ["Some words. Released under the MIT License! More words.", "Licensed under the Apache Licence", None, "", "This work is licensed under the GNU General Public License version 3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert [found[i]["licenses"] for i in range(5)] == [["MIT"], [], [], [], ["GPL-3.0"]]
    one = found[0]["statements"][0]
    assert texts[0][one["start"] : one["end"]] == "Released under the MIT License"


def test_neighbouring_licenses_are_told_apart():
    wordings = licenses.known_wordings()
    found = licenses.Scanner(wordings).scan(pa.array(["Before it. " + text + " Behind it." for _, text in wordings]))
    for (name, text), statements in zip(wordings, found, strict=True):
        assert name in {x["license"] for x in statements}, text[:100]
        if len(text) < 400:
            assert {x["license"] for x in statements} == {name}, text
