import corpus_pipeline
from hostmart.sources.scratch import materialize
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    replace_words,
    random_text,
)

BENCHMARK_ITEM = random_text("item", 20)
CLEAN_DOCS = [(n, random_text(n, 100 + n % 50)) for n in range(100, 160)]
# Synthetic low-quality documents.
JUNK_DOCS = [(n, random_text(n, 80).replace(" ", "$$$ ")) for n in range(200, 230)]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, replace_words(CLEAN_DOCS[1][1], 50)),
    (302, f"{random_text('covered', 100)} {BENCHMARK_ITEM}"),
    (303, f"{random_text('touched', 1000)} {BENCHMARK_ITEM}"),
]


def write_folder(spark, data_dir, rows):
    labels = [(n, 1) for n, _ in CLEAN_DOCS] + [(n, 0) for n, _ in JUNK_DOCS]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    data_dir = write_folder(
        spark, tmp_path, CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids = as_multiset(input_df.select("doc_id")) - as_multiset(
            docs_df.select("doc_id")
        )
        removed_by_stage.append(
            {
                doc_id
                for (doc_id,) in removed_ids
                if doc_id in (1, 2, 7, *range(100, 400))
            }
        )
    assert removed_by_stage == [{1, 2, *dict(JUNK_DOCS)}, {7, 100}, {301}, {302}]
    assert (
        docs_df.filter("doc_id = 303").first().text
        == random_text("touched", 1000) + " "
    )
    assert as_multiset(
        corpus_pipeline.run(spark, data_dir).filter("start = 0").select("doc_id")
    ) == as_multiset(docs_df.select("doc_id"))


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).collect() == []
