"""The whole way from documents to packed sequences, odd rows included."""
import os

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, data_root, tmp_path, monkeypatch):
    given = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    clean = given.join(labels.where("toxic = 0"), "doc_id", "semi")
    taken = clean.where("lang = 'en' and length(text) between 800 and 3000").orderBy("doc_id").first()
    # made up for the test: copies, a near copy, no letters, no text, no id, and a very long text
    texts = [taken["text"], taken["text"] + " Added.", None, "", "12 34 !!", " \n\t\n", (taken["text"] + " ") * 200]
    odd = [(10**9 + i, text, "en", "odd", 1) for i, text in enumerate(texts)] + [(10**9, texts[0], "en", "odd", 1), (None, None, None, None, None)]
    docs = given.union(spark.createDataFrame(odd, given.schema)).selectExpr("*", "'clash' component_id", "1 _numbers", "'clash' cluster")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    seen = []

    def watched(name, stage):
        def run(spark, docs, base):
            seen.append((name, docs.columns, dict(docs.select("doc_id", "text").collect())))
            return stage(spark, docs, base)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert [name for name, _, _ in seen] == ["toxicity", "language", "repeated lines", "near duplicates", "packing"]
    assert all(columns == docs.columns for _, columns, _ in seen)
    ids = [set(texts) for _, _, texts in seen]
    assert all(after <= before for before, after in zip(ids, ids[1:], strict=False))
    assert {r["doc_id"] for r in packed} == ids[-1]
    assert [taken["doc_id"] in kept for kept in ids] == [True] * 5
    assert not ids[2] & {10**9 + 2, 10**9 + 3, 10**9 + 4, 10**9 + 5}
    # the copy goes; of the near copy, only the line that was added to may stay, and lines too short to compare
    assert 10**9 not in ids[-1]
    assert all(len(line) < 8 or line.endswith(" Added.") for line in seen[3][2][10**9 + 1].split("\n"))

    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048


def test_pipeline_without_documents(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
