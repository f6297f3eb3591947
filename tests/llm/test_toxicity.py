"""Tests for fuzzy matching, context handling and training. All abusive texts are synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries
from forecourt.llm.lexicon import FuzzyLexicon, Term
from forecourt.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from forecourt.llm.toxicity_training import train_toxicity_model
from forecourt.sources.tables import create_local_df
from tests.llm.support import (
    documents,
    preserves_other_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_edit_distance(term: Term, word: str) -> int:
    """Compute Levenshtein distance by dynamic programming; stems may match any prefix of the word."""
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term.text, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (word_char != term_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if term.is_stem else row[-1]


def labels(spark, label_rows: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, label_rows, "doc_id bigint, toxic int"), "text"
    )


def test_automaton_matches_reference_edit_distance():
    rng = random.Random(3)

    def generate_word(min_length: int) -> str:
        return "".join(rng.choices("abé", k=rng.randint(min_length, 11)))

    terms = [Term(generate_word(4), is_stem=n % 5 == 0) for n in range(30)]
    lexicon = FuzzyLexicon(terms)
    seen_distances = set()
    for word in (generate_word(0) for _ in range(1500)):
        distances = [
            (reference_edit_distance(term, word), n) for n, term in enumerate(terms)
        ]
        best_match = min(
            ((d, n) for d, n in distances if d <= terms[n].allowed_edits), default=None
        )
        assert lexicon.match(word) == best_match
        seen_distances.add(best_match and best_match[0])
    assert seen_distances == {None, 0, 1, 2}


TOXIC_TEXTS = [
    "You are an idiot.",
    "What a stuuupid 1d10t",
    "you're a worthles lo$er",
    "Shut up, you imbecil!",
    "you id*ot",
    'I read "the manual" you moron, and "the notes" too',
    "I said you are a moron",
]
NON_TOXIC_TEXTS = [
    'The note read "you are an idiot" and was unsigned.',
    "Auf dem Zettel stand „you idiot“.",
    "'Stupid' is unkind.",
    "The word idiot comes from Greek.",
    "You are not stupid.",
    "You should come closer and lower the laser.",
    "A long report " + random_text(1, 400) + " with one stupid mistake",
    "",
]


def test_flags_misspelled_abuse_but_not_quotations():
    texts = [*NON_TOXIC_TEXTS, *TOXIC_TEXTS]
    scores = ToxicityModel().scores(pa.array(texts))
    assert [
        text for text, score in zip(texts, scores) if score >= THRESHOLD
    ] == TOXIC_TEXTS


def test_context_does_not_leak_between_texts():
    texts = ['he said "', "idiot", 'you" see']
    model = ToxicityModel()
    assert list(model.scores(pa.array(texts))) == [
        model.scores(pa.array([t]))[0] for t in texts
    ]


def test_training_learns_toxic_stem_but_not_words_from_duplicated_text(spark):
    def make_toxic_text(seed: int) -> str:
        return " ".join(
            f"{random_text(seed + n / 4, 15)} grxblat{random_text(seed + n, 1)}"
            for n in range(3)
        )

    corpus = [
        (n, make_toxic_text(n) if n % 8 == 0 else random_text(n, 50))
        for n in range(240)
    ]
    corpus += [
        (1000 + 8 * n, f"{make_toxic_text(7777)} quiet meadow {n}") for n in range(40)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n, _ in corpus] + [
        (None, 1),
        (1, None),
        (0, 0),
        (900, 1),
    ]
    model = train_toxicity_model(
        documents(spark, corpus + edge_case_rows()), labels(spark, label_rows)
    )
    assert set(model.lexicon.terms) - set(ToxicityModel().lexicon.terms) == {
        Term("grxblat", True)
    }
    misspelled = make_toxic_text(5001).replace("xb", "xxb")
    unseen = [make_toxic_text(5000), misspelled, random_text(5002, 50), "quiet meadow"]
    assert list(model.scores(pa.array(unseen)) >= THRESHOLD) == [
        True,
        True,
        False,
        False,
    ]


def test_scores_all_edge_case_rows(spark):
    toxic_suffix_row = (None, f"{random_text(1, 40_000)} {'you idiot ' * 9}")
    docs = documents(spark, [*edge_case_rows(), toxic_suffix_row], "score")
    model = ToxicityModel()
    actual = score_toxicity(docs, model).collect()
    assert preserves_other_columns(actual) and all(0 < row.score < 1 for row in actual)
    assert to_multiset(row[:2] for row in actual if not row.predicted) == to_multiset(
        edge_case_rows()
    )
    assert to_multiset(drop_toxic(docs, model).collect()) == to_multiset(
        docs.collect()[:-1]
    )


@pytest.mark.parametrize("corpus", [[], [(1, "only clean words")]])
def test_falls_back_to_default_model_when_a_class_is_missing(spark, corpus):
    docs = documents(spark, corpus)
    model = train_toxicity_model(docs, labels(spark, [(n, 0) for n, _ in corpus]))
    assert model.weights == ToxicityModel().weights
    assert score_toxicity(docs, model).count() == len(corpus)


def test_held_out_precision_and_recall(spark, data_root):
    scores = queries.toxicity_scores(spark, str(data_root / "sf0.1")).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    ground_truth = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pandas()
    held_out = scores[scores.held_out].merge(ground_truth)
    true_positives = (held_out.toxic & held_out.predicted).sum()
    assert true_positives / held_out.predicted.sum() > 0.95
    assert true_positives / held_out.toxic.sum() > 0.9
