"""The pipeline over tables made up for the test."""

import random

import corpus_pipeline
from dockyard.llm.common import components


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    clean = ["\n".join(text(12) for _ in range(6)) for _ in range(20)]
    leak = text(15)
    texts = [*clean, clean[0], clean[1].replace("a", "a", 1) + " more", f"{text(30)}\n{leak}\n{text(30)}", None, "12"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    left = {r.doc_id: r for r in kept.collect()}
    assert set(range(20)) <= set(left) and not {20, 23, 24} & set(left)
    assert leak not in left[22].text and left[22].n_chars == len(left[22].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(left)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    got = dict(map(tuple, components(spark.createDataFrame([*chain, *star, (3, 3)], "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}
