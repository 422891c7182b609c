import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from tests.support import collect_sorted_rows
from wayfold.workspace import materialize


def write_table(data_dir, name, rows, **column_types):
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(column_types)))
    pq.write_table(table, data_dir / f"{name}.parquet")


def write_auxiliary_tables(data_dir, labels, benchmark_items):
    write_table(data_dir, "labels", labels, doc_id="int64", quality="int32")
    write_table(data_dir, "benchmark", benchmark_items, item_id="int64", text="string")


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    passage = prose(rng)
    benchmark_item = prose(rng, 2)
    unique_text = prose(rng, 20) + " "
    clean = {doc_id: prose(rng, rng.choice([8, 20, 40, 900])) for doc_id in range(80)}
    clean |= {80: prose(rng, 900), 81: f"{prose(rng, 20)} {passage}"}
    menu_texts = [
        prose(rng, rng.choice([8, 900])).replace(" ", " | ") for _ in range(20)
    ]
    low_quality = dict(enumerate(menu_texts, 100))
    injected = {200: clean[0], 201: clean[80] + " Ba.", 202: unique_text + passage}
    injected |= {203: prose(rng) + benchmark_item}
    write_auxiliary_tables(
        tmp_path,
        [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality],
        [(1, benchmark_item)],
    )

    docs = create_documents_df(
        spark, [*(clean | low_quality | injected).items(), *make_edge_case_rows(rng)]
    )
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    expected, schema = clean | low_quality | injected, docs.dtypes
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, (low_quality, (200, 201), (), (203,)), strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        expected |= {202: unique_text} if name == "substring_dedup" else {}
        assert docs.dtypes == schema
        result = collect_sorted_rows(
            docs.filter("doc_id < 9000"), "doc_id", "text", "n_chars"
        )
        assert result == [
            (doc_id, text, len(text)) for doc_id, text in expected.items()
        ]

    tokenized_rows = collect_sorted_rows(
        tokenize(spark, docs, str(tmp_path)), "lossless", "n_tokens", "ids"
    )
    assert len(tokenized_rows) == docs.count()
    assert all(
        lossless and n_tokens == len(ids) for lossless, n_tokens, ids in tokenized_rows
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_corpus_without_text(spark, tmp_path, rows):
    write_auxiliary_tables(tmp_path, [], [])
    write_table(tmp_path, "documents", rows, doc_id="int64", text="string")
    result = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    )
    assert result == [(None, [])] * len(rows)
