import random
from collections import Counter

import corpus_pipeline
from tallystar.sources.scratch import materialize
from tests.compare import bag
from tests.llm.corpus import make_dataframe, random_words
from tests.measure import recorded_tasks

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(11)
    word_lists = [random_words(rng, 80) for _ in range(30)]
    texts = [f"{' '.join(words)}\nall rights reserved" for words in word_lists]
    # A copy with different line breaks passes line deduplication but is caught by shingle matching.
    rewrapped = "\n".join(" ".join(word_lists[1][i : i + 10]) for i in range(0, 80, 10))
    texts += [
        texts[0],
        rewrapped,
        None,
        "",
        "12 34",
        " ".join(random_words(rng, 80, "чшщыэюя")),
    ]
    rows = [
        (n, text, "xx", "ab"[n % 2], len(text or "")) for n, text in enumerate(texts)
    ]
    rows += [rows[2], (None, " ".join(random_words(rng, 9000)), None, None, None)]
    docs, ids_by_stage = (
        make_dataframe(spark, rows, DOCUMENT_SCHEMA).selectExpr(
            "*", "1 AS rejected", "2 AS kept"
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == make_dataframe(spark, [], DOCUMENT_SCHEMA).dtypes
        assert docs.where("n_chars <> length(text)").isEmpty()
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
        if name == "line_dedup":
            assert docs.where("text LIKE '%reserved'").count() == 1

    assert ids_by_stage["language_id"] == Counter([*range(32), 2, None])
    assert ids_by_stage["line_dedup"] == Counter([*range(30), 31, 2, None])
    assert ids_by_stage["near_dedup"] == Counter([*range(30), None])
    assert (
        ids_by_stage["mixing"].keys() <= ids_by_stage["near_dedup"].keys()
        and ids_by_stage["mixing"][1] == 3
    )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
    assert bag(chunks_df.where("start = 0"), "doc_id") == bag(docs, "doc_id")


def test_similar_line_dedup_avoids_all_pairs_shuffle_when_words_appear_earlier(
    spark, tmp_path
):
    shared_words = random_words(random.Random(13), 20)
    cluster_size = 1000
    texts = [
        *shared_words,
        *(" ".join([*shared_words, str(n)]) for n in range(cluster_size)),
    ]
    docs = make_dataframe(
        spark,
        [(n, text, "xx", "a", len(text)) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        deduplicated_rows = corpus_pipeline.remove_similar_lines(
            spark, docs, "unused"
        ).collect()
    assert sorted((row.doc_id, row.text) for row in deduplicated_rows) == list(
        enumerate(texts[:21])
    )
    assert sum(task.rows_shuffled for task in tasks) < 100 * cluster_size


def test_empty_input_returns_no_chunks(spark, tmp_path):
    make_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents")
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in chunks_df.columns and chunks_df.isEmpty()
