"""The pipeline's stages on rows made up for the test, with missing ids, repeated rows and columns of clashing names."""

import random

import pytest

import corpus_pipeline

RNG = random.Random(8)
SCHEMA = "doc_id long, text string, source string, score string, row int, n_hit int"
ITEM = "the item asks which of these ten rivers is the longest one"


def words(n: int) -> str:
    return " ".join(f"w{RNG.randrange(10**6)}" for _ in range(n))


TWICE = words(40)
DOCS = [
    (1, TWICE, "a", "s", 1, 1),
    (2, TWICE, "b", "s", 1, 1),
    (3, f"{words(5)} {ITEM}", "a", None, None, None),
    (None, f"{words(5)} {ITEM}", "a", "s", 1, 1),
    (None, words(30), None, "s", 1, 1),
    (5, words(30), "a", "s", 1, 1),
    (5, None, "a", "s", 1, 1),
    (6, "", "b", "s", 1, 1),
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    made = {}
    for name, docs, items in (("some", DOCS, [("i", ITEM)]), ("none", [], [])):
        made[name] = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame(docs, SCHEMA).write.parquet(f"{made[name]}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{made[name]}/labels.parquet")
        spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{made[name]}/benchmark.parquet")
    return made


def test_stages_judge_rows_without_ids_and_keep_all_columns(spark, folders):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    got = {name: stages[name](spark, docs, folders["some"]) for name in ("quality", "near_duplicates", "decontamination", "mix")}
    assert all(df.columns == docs.columns for df in got.values())
    rows = {name: list(map(tuple, df.collect())) for name, df in got.items()}
    assert sorted(rows["quality"], key=str) == sorted(DOCS, key=str)
    assert sorted(rows["decontamination"], key=str) == sorted((d for d in DOCS if ITEM not in (d[1] or "")), key=str)
    assert (2, TWICE, "b", "s", 1, 1) not in rows["near_duplicates"] and DOCS[0] in rows["near_duplicates"]
    # The source without a name weighs 1 of 8, less than its one document has.
    assert DOCS[4] in rows["mix"] and set(rows["mix"]) <= {d for d in DOCS if d[1]}


def test_whole_pipeline_on_few_and_on_no_documents(spark, folders):
    assert corpus_pipeline.run(spark, folders["some"]).count() > 0
    assert corpus_pipeline.run(spark, folders["none"]).count() == 0


def test_different_texts_with_one_id_all_stay(spark, folders):
    copy, others = words(40), [words(40) for _ in range(4)]
    docs = [(1, copy, "a", "s", 1, 1), (2, copy, "a", "s", 1, 1), (2, others[0], "a", "s", 1, 1), (2, others[1], "a", "s", 1, 1)]
    docs += [(2, others[1], "a", "s", 1, 1), (None, others[2], "a", "s", 1, 1), (None, others[2], "b", "s", 1, 1), (3, others[3], "a", "s", 1, 1)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(docs, SCHEMA), folders["some"])
    assert sorted(r["text"] for r in kept.collect()) == sorted([copy, *others])


def test_the_last_stage_returns_whole_rows(spark, folders):
    out = corpus_pipeline.shard(spark, spark.createDataFrame(DOCS, SCHEMA), folders["some"])
    assert {"text", "source", "score", "row", "n_hit", "shard", "slot"} <= set(out.columns)
    assert sorted(map(str, (r["text"] for r in out.collect()))) == sorted(str(d[1]) for d in DOCS)
