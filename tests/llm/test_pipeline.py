"""End-to-end tests that each pipeline stage is applied, using a synthetic corpus."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from forecourt.sources.tables import create_local_df
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import to_multiset, rows

FOOTER = random_text(50, 60)
QUESTION = random_text(51, 20)


def write_inputs(
    spark, data_dir, corpus: list[tuple], benchmark_items: list[tuple]
) -> str:
    tables = {
        "documents": documents(spark, corpus, "score", "n_words", "fingerprint"),
        "labels": create_local_df(spark, [], "doc_id bigint, toxic int"),
        "benchmark": create_local_df(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_only_clean_text_is_packed(spark, plain_ids, tmp_path):
    clean_rows = [
        (1, random_text(1, 2000)),
        (7, None),
        (None, random_text(8, 40)),
        (9, random_text(9, 30_000)),
    ]
    corpus = [
        *clean_rows * 2,
        (0, f"{random_text(1, 2000)} {'you idiot ' * 3}"),
        (2, random_text(1, 2001)),
        (3, f"{random_text(3, 90)}\n{FOOTER}"),
        (4, f"{FOOTER}\n{random_text(4, 90)}"),
        (5, f"{random_text(5, 90)} {QUESTION.upper()}"),
    ]
    pieces = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, corpus, [(1, QUESTION)])
    )
    packed = defaultdict(list)
    for doc_id, _, ids in rows(pieces, "doc_id", "start", "ids"):
        packed[doc_id] += np.frombuffer(ids, "<u4").tolist()
    expected = [*clean_rows, (3, f"{random_text(3, 90)}\n"), (4, random_text(4, 90))]
    assert packed == {doc_id: plain_ids(text) for doc_id, text in expected}


def test_passage_removal_preserves_schema_and_recomputes_n_chars(spark):
    corpus = [(1, f"a {FOOTER}"), (2, f"{FOOTER} bé"), *edge_case_rows()[:3]]
    docs = documents(spark, corpus, "n_removed").withColumn(
        "n_chars", lit(-1).cast("bigint")
    )
    result_df = corpus_pipeline.without_repeated_passages(spark, docs, "unused")
    assert result_df.dtypes == docs.dtypes
    assert to_multiset(result_df.select("text", "n_chars").collect()) == to_multiset(
        [("a ", 2), ("bé", 2), *[(text, -1) for _, text in edge_case_rows()[:3]]]
    )


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).collect()
        == []
    )
