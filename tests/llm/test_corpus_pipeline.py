import random

import pytest

import corpus_pipeline as pipeline


def test_each_stage_on_what_the_last_one_kept(spark, tmp_path):
    rng = random.Random(6)
    text = lambda n=60: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    toxic = lambda: f"{text(20)} zapnit {text(20)}"  # a made-up insult
    rows = [(i, toxic() if i % 5 == 0 else text()) for i in range(400)]
    base = text(100)
    rows += [(1001, base), (1002, base + " "), (1003, base + " more"), (1004, f"{text()} token={'0a' * 20}"), (1005, None), (1004, "again"), (1001, base)]
    docs = spark.createDataFrame([(i, t, "s", len(t or "")) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = {}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted((r.doc_id, r.text or "") for r in docs.collect())
    clean = [i for i in range(400) if i % 5]
    assert [i for i, _ in kept["toxicity"] if i < 400] == clean
    assert [i for i, _ in kept["exact dedup"]] == [*clean, 1002, 1003, 1004, 1004, 1005]
    assert [i for i, _ in kept["n-gram Jaccard join"]] == [*clean, 1002, 1004, 1004, 1005]
    assert any(t.endswith("[secret]") for i, t in kept["secret scans"] if i == 1004)
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*clean, 1002, 1004, 1005}
    assert all(len(r.ids) == r.length > 0 for r in packed)


def test_an_id_with_two_texts_loses_only_the_near_copy(spark, tmp_path):
    rng = random.Random(7)
    text = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(80))
    base, other = text(), text()
    rows = [(1, base), (5, f"{base} more"), (5, other), (6, f"{base} most"), (7, None), (8, other + " x"), (None, base + " y")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, toxicity double")
    kept = pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, base), (5, other), (7, None)}


def test_input_column_named_like_the_score_keeps_its_values(spark, tmp_path):
    labels = [(i, i % 2) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # "zapnit" is a made-up insult.
    rows = [(i, "a zapnit" if i % 2 else "kind words", float(i)) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double")
    kept = pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.toxicity) for r in kept.collect()) == [(i, float(i)) for i in range(0, 100, 2)]


@pytest.mark.parametrize("labels", [[], [(i, 1) for i in range(100, 140)]])
def test_labels_that_teach_nothing_are_an_error(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, "some words") for i in range(20)], "doc_id long, text string")
    with pytest.raises(ValueError, match="no usable labels"):
        pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert pipeline.drop_toxic(spark, docs.limit(0), str(tmp_path)).count() == 0
