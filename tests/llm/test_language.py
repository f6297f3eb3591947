"""Tests for language ID training and full-text classification, using synthetic languages."""

import random
import zlib
from dataclasses import fields, replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries
from forecourt.llm.language import (
    WINDOW_BYTES,
    identify_language,
    train_language_network,
    init_network,
)
from forecourt.sources.tables import create_local_df
from tests.llm.support import (
    documents,
    preserves_other_columns,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, rows

# The first two languages share an alphabet, so only filters wider than a byte can distinguish them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "rare": ["жу", "ки"],
}


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def examples(spark, labelled: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, labelled, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def network(spark):
    languages = ["up"] * 400 + ["down"] * 400 + ["rare"] * 5
    labelled = [
        (n, generate_text(language, 40, n), language)
        for n, language in enumerate(languages)
    ]
    labelled += [(None, None, "up"), (1, "123", "digits"), (2, "abc", None)]
    return train_language_network(examples(spark, labelled), max_examples=80, steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = init_network(["a", "b", "c"], rng)
    param_names = [field.name for field in fields(model)[1:]]
    model = replace(
        model, **{name: getattr(model, name).astype(float) for name in param_names}
    )
    windows = rng.integers(256, size=(WINDOW_BYTES, 5))
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        logits = replace(model, **{name: getattr(model, name) + delta}).logits(windows)
        return np.mean(
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(5), labels]
        )

    for name, gradient in model.gradients(windows, labels).items():
        trainable_mask = model.filters != 0 if name == "filters" else 1
        delta = 1e-7 * rng.normal(size=gradient.shape) * trainable_mask
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert central_diff == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_classifies_unseen_documents_using_full_text(spark, network):
    assert network.languages == ["down", "rare", "up"]
    corpus = [
        (language, generate_text(language, n, 5000 + n))
        for language in SYLLABLES
        for n in (2, 90)
    ]
    corpus.append(
        (
            "down",
            f"{generate_text('up', 20_000, 1)} {generate_text('down', 30_000, 2)}".upper(),
        )
    )
    docs = documents(spark, [(n, text) for n, (_, text) in enumerate(corpus)])
    result = rows(identify_language(docs, network), "doc_id", "lang_pred", "score")
    assert [language for _, language, _ in result] == [
        language for language, _ in corpus
    ]
    assert result[-1][2] == pytest.approx(0.6, abs=0.02)


def test_returns_prediction_for_every_edge_case_row(spark, network):
    corpus = [*edge_case_rows(), (1, "12 + 3 = 15 😀")]
    result = identify_language(documents(spark, corpus, "score"), network).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        corpus
    ) and preserves_other_columns(result)
    assert {r.doc_id: r.score for r in result if r.lang_pred == "und"} == dict.fromkeys(
        [1, 900, 901, 902], 0
    )
    assert all(0 <= row.score <= 1 for row in result)


def test_empty_tables(spark, network):
    assert identify_language(documents(spark, []), network).collect() == []
    untrained_network = train_language_network(examples(spark, []))
    result = identify_language(documents(spark, [(1, "abc")]), untrained_network)
    assert rows(result, "lang_pred", "score") == [("und", 0)]


def test_held_out_accuracy(spark, data_root):
    result = queries.document_languages(spark, str(data_root / "sf0.01")).toPandas()
    docs = result.merge(
        pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pandas()
    )
    assert list(docs.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert (docs.lang == docs.lang_pred)[docs.held_out].mean() > 0.97
