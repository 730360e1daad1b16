"""The corpus pipeline on small tables with repeated, missing and shared ids. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def rows(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    return [(i, text, "en", f"s{n}", None if text is None else len(text)) for n, (i, text) in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    # One document in five is rude; labels are learned from the first hundred.
    texts = [(i, f"{prose(i)} {'stupid awful idiots' if i % 5 == 0 else 'kind words here'} {prose(-i)}") for i in range(200)]
    spark.createDataFrame(rows(texts), SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q", prose(900))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def sources(table) -> list[str]:
    assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(row.source for row in table.collect())


def test_toxic_rows_go_without_moving_the_others(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame(rows([(1, "stupid awful idiots"), (1, prose(3)), (None, prose(4)), (None, None)]), SCHEMA)
    found = corpus_pipeline.drop_toxic(spark, docs.unionByName(odd), folder)
    texts = [row.text for row in found.collect()]
    assert sources(found) == sorted([*(f"s{i}" for i in range(200) if i % 5), "s1", "s2", "s3"])
    assert not any("stupid" in (text or "") for text in texts)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_line_stage_keeps_every_text_and_drops_emptied_ones(spark, folder):
    line = prose(1)
    docs = rows([(1, line), (1, f"{prose(2)}\n{line}"), (None, prose(3)), (None, prose(4)), (5, f"{line}\n\n{line}"), (6, None), (7, "")])
    found = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(docs, SCHEMA), folder)
    texts = sorted((row.source, row.text, row.n_chars) for row in found.collect())
    kept = {source: text for source, text, _ in texts}
    assert set(kept) == {"s0", "s1", "s2", "s3", "s5", "s6"}
    assert sorted([kept["s0"], kept["s1"]]) in (sorted([line, prose(2)]), sorted([line, f"{prose(2)}\n{line}"]))
    assert all(n == (None if text is None else len(text)) for _, text, n in texts)


def test_near_duplicate_stage_keeps_one_of_each_group(spark, folder):
    copy = f"{prose(1, 200)} end"
    docs = rows([(4, copy), (2, prose(1, 200)), (2, prose(5)), (None, copy), (9, prose(6)), (9, prose(6)), (None, prose(7)), (8, None), (7, None), (6, "")])
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(docs, SCHEMA), folder)
    kept = sources(found)
    assert [s for s in kept if s not in ("s4", "s5")] == ["s1", "s2", "s6", "s7", "s8", "s9"] and len(kept) == 7


def test_contaminated_rows_go_and_others_with_their_id_stay(spark, folder):
    docs = rows([(1, prose(900)), (1, prose(2)), (None, prose(900)), (None, prose(3)), (4, None)])
    assert sources(corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(docs, SCHEMA), folder)) == ["s1", "s3", "s4"]


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    texts = {row.doc_id: row.decoded for row in found}
    assert set(texts) == {i for i in range(200) if i % 5}
    assert all("kind words here" in text for text in texts.values())


def test_no_documents(spark, folder):
    empty = spark.createDataFrame([], SCHEMA)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        assert sources(stage(spark, empty, folder)) == []
