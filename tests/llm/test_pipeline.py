"""All addresses in this module are synthetic test data."""

import corpus_pipeline
from jobweave.llm import jobs
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)
from tests.support.failures import losing_shuffle_output


def write_tables(spark, folder, docs_df, benchmark_items):
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(25, "item")
    clean_rows = [
        (n, generate_text(200, n, lang), lang, "web", None)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    dirty_rows = [
        (100, clean_rows[0][1]),
        (101, replace_random_words(clean_rows[3][1], 1, 1)),
        (102, f"{generate_text(80, 102)} {benchmark_text}"),
        (103, f"{generate_text(80, 103)} ann@example.org"),
        *make_edge_case_texts(200),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(clean_rows, DOCUMENTS_SCHEMA)
    ).union(documents(spark, dirty_rows, lang=None))
    folder = write_tables(
        spark,
        tmp_path,
        docs_df.filter("doc_id IS NULL OR doc_id != 204"),
        [(1, benchmark_text)],
    )
    ids_by_stage = {}
    docs_df = jobs.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == jobs.read_table(spark, folder, "documents").dtypes
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        ids_by_stage[name] = sorted(
            -1 if doc_id is None else doc_id
            for (doc_id,) in collect_tuples(docs_df, "doc_id")
        )
    assert ids_by_stage["language_id"] == [
        -1,
        *range(30),
        100,
        101,
        102,
        103,
        205,
        206,
        206,
        206,
    ]
    assert ids_by_stage["near_dedup"] == [*range(30), 102, 103, 205, 206, 206]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["pii_redaction"]
        == [*range(30), 103, 205, 206, 206]
    )
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["pii_redaction"])
    ((text, n_chars),) = collect_tuples(
        spark.read.parquet(f"{folder}/pii_redaction").filter("doc_id = 103"),
        "text",
        "n_chars",
    )
    assert text.endswith(" <EMAIL>") and n_chars == len(text)
    with losing_shuffle_output(spark):
        assert sorted(collect_tuples(corpus_pipeline.run(spark, folder))) == sorted(
            collect_tuples(docs_df)
        )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []), [])
    ).isEmpty()
