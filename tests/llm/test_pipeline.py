"""The corpus pipeline from end to end, over documents made up for the test."""

import numpy as np

import corpus_pipeline


def _text(seed, n):
    rng = np.random.default_rng(seed)
    parts = ["ka", "lo", "mi", "tur", "ven", "sha", "rok", "del"]
    return " ".join("".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(n))


def test_stages_keep_clean_documents_and_drop_the_others(spark, scratch_dir):
    shared = _text(1, 60)
    texts = [_text(10 + i, 150) for i in range(12)]
    texts += [texts[0], "12 34 --", None, "", f"{_text(50, 90)} {shared}", f"{shared} {_text(51, 90)}"]
    rows = [(i, t, "xy"[i % 2], f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    rows.append((3, _text(60, 120), "x", "s0", 1))  # another text with an id that is taken
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    kept = []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(sorted((r.doc_id, r.text) for r in docs.collect()))
    clean = sorted((r[0], r[1]) for r in rows if r[0] not in (12, 13, 14, 15))
    assert kept[0] == sorted([*clean, (12, texts[0])])  # texts without a letter have no language
    assert kept[1] == clean  # one of each group of near duplicates
    cut = {i: t for i, t in kept[2] if i == 17}
    assert shared not in cut[17] and cut[17].endswith(_text(51, 90))
    assert [x for x in kept[2] if x[0] != 17] == [x for x in clean if x[0] != 17]
    assert set(kept[3]) <= set(kept[2])  # whole documents, some more than once
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {i for i, _ in kept[3]}


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
