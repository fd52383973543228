"""The stages one after the other, on documents made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from rentscope.llm.line_dedup import drop_repeated_lines

CLASHING = ["row", "_row", "_at", "_file", "_size", "_words", "place", "figures", "verdict", "doc"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60, 300))) for _ in range(60)]
    texts += texts[:20] + [texts[30] + " ", None, "", "too short", "again and again " * 100, "\n".join(texts[:40])]
    rows = [(i, text, "en", "ab"[i % 2], len(text or ""), *CLASHING) for i, text in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("delivery"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, rows


def test_each_stage_keeps_the_columns_and_does_its_part(spark, delivery):
    folder, rows = delivery
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        found = docs.collect()
        assert all(row[5:] == tuple(CLASHING) for row in found)
        kept.append(Counter(row.doc_id for row in found))
    good, distinct, dissimilar, _ = kept
    assert set(range(81)) | {85} == set(good)
    assert set(distinct) == set(good) - set(range(20))
    assert set(dissimilar) == set(distinct) - {80} or set(dissimilar) == set(distinct) - {30}
    assert corpus_pipeline.run(spark, folder).count() >= len(kept[-1])


def test_a_long_text_of_equal_lines_keeps_the_first(spark, delivery):
    row = (1, "\n".join(["the same few words once more"] * 100_000), "en", "a", 1, *CLASHING)
    assert [tuple(r) for r in drop_repeated_lines(spark.createDataFrame([row], SCHEMA)).collect()] == [
        (1, "the same few words once more", *row[2:])]
