from collections import Counter

import corpus_pipeline
from courseshelf.scratch import stage
from tests.llm.corpus import (
    replace_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(1001, 55)
QUESTION = generate_text(1002, 20)


def write_corpus(spark, data_dir, rows):
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )
    labels = [(doc_id, 1, None) for doc_id in range(0, len(rows) // 2, 2)] + [
        (None, None, None)
    ]
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    benchmark = spark.createDataFrame(
        [(1, QUESTION), (None, None)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    texts = {n: generate_text(n, 200) for n in range(100)} | {
        100: "$$$ ### !!! " * 50,
        101: None,
        102: "",
        110: generate_text(1, 200),
        111: replace_words(generate_text(3, 200), 0, 1),
        120: f"{generate_text(120, 150)} {PASSAGE}",
        121: f"{PASSAGE} {generate_text(121, 150)}",
        122: generate_text(5, 200)[:400],
        130: f"{generate_text(130, 150)} {QUESTION}",
        140: generate_text(140, 30_000),
        None: generate_text(141, 200),
    }
    rows = [
        (n, text, "xx", "hot" if (n or 0) % 3 else None, None)
        for n, text in texts.items()
    ]
    rows += [rows[7], (150, "no model", None, "b", 8), (151, None, None, None, None)]
    data_dir = write_corpus(spark, tmp_path, rows)
    expected_dropped_ids = [[100, 101, 102], [7, 110, 111], [122, 151], [130]]

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, apply_mix) = corpus_pipeline.STAGES
    for (_, apply_filter), dropped_ids in zip(
        filter_stages, expected_dropped_ids, strict=True
    ):
        input_docs, docs = docs, stage(apply_filter(spark, docs, data_dir))
        ids_before, ids_after = (
            Counter(row.doc_id for row in df.collect()) for df in (input_docs, docs)
        )
        assert (
            docs.dtypes == input_docs.dtypes
            and ids_after + Counter(dropped_ids) == ids_before
        )
    remaining_docs = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    texts |= {121: f" {generate_text(121, 150)}", 150: "no model"}
    assert remaining_docs == {
        doc_id: (texts[doc_id], len(texts[doc_id])) for doc_id in remaining_docs
    }

    mixed = apply_mix(spark, docs, data_dir).collect()
    assert set(Counter(row.doc_id for row in mixed).values()) == {
        1,
        2,
    } and preserves_conflicting_columns(mixed)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
