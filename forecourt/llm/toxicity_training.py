"""Train a toxicity lexicon and its weights on labelled documents in any language."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    left,
    lit,
    log,
    min_by,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.batches import map_slices, ragged_indices, with_computed_columns
from forecourt.llm.corpus import stored, sanitize_text
from forecourt.llm.lexicon import FuzzyLexicon, Match, Term
from forecourt.llm.toxicity import (
    PRIOR_STRENGTHS,
    ToxicityModel,
    logistic,
    tokenize_deobfuscated,
)

# Size limits for the training sample and the model.
MAX_EXAMPLES = 30_000
MAX_CANDIDATE_TERMS = 10_000
MAX_HARMLESS_WORDS = 50_000

# A term's minimum share of toxic occurrences, and log-likelihood ratio against the base rate.
MIN_TOXIC_SHARE = 0.75
MIN_EVIDENCE = 10.0
STEM_LENGTHS = range(4, 11)
MAX_TERM_LENGTH = 40

# Pseudocount for smoothing match strengths, and standard deviation of the prior on the weights.
_PRIOR_PSEUDOCOUNT = 2
_PRIOR_SCALE = 3.0

_SKETCH_SIZE = 16


def _sample_examples(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` ids by hash, returning ``doc_id``, ``toxic`` and ``text``."""
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic") > 0).alias("toxic")
    )
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("doc_id")).limit(sample_size)
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep examples that are the first occurrence of most of their bottom-k shingle hashes.

    Otherwise, many copies of one toxic text would make all its rare words look like insults.
    """
    shingles = expr("transform(words, (word, n) -> xxhash64(slice(words, n + 1, 3)))")
    sketch = F.slice(sort_array(array_distinct(shingles)), 1, _SKETCH_SIZE)
    originals = (
        examples.select("doc_id", "toxic", split("text", r"\s+").alias("words"))
        .select("doc_id", "toxic", explode(array(sketch)).alias("sketch"))
        .select("*", size("sketch").alias("size"), explode("sketch").alias("hash"))
        .groupBy("toxic", "hash")
        .agg(F.min("doc_id").alias("doc_id"), min_by("size", "doc_id").alias("size"))
        .groupBy("doc_id", "size")
        .count()
        .filter(2 * col("count") > col("size"))
    )
    return examples.join(
        broadcast(stored(originals, "originals")), "doc_id", "left_semi"
    )


def _aggregate_by_word(occurrences: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    id_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    return occurrences.groupBy("word").agg(*totals, *id_bounds)


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` examples per ``word``, with the min and max toxic doc id."""

    def extract_distinct_words(batch: pa.RecordBatch) -> list:
        words = tokenize_deobfuscated(batch["text"])
        text_indices, _ = ragged_indices(np.diff(words.offsets))
        packed_pairs = pa.array(text_indices << 32 | words.codes).unique().to_numpy()
        decoded_words = pa.array(words.vocabulary, pa.string()).take(
            packed_pairs & 0xFFFFFFFF
        )
        return [
            decoded_words,
            *batch.select(["doc_id", "toxic"]).take(packed_pairs >> 32).columns,
        ]

    occurrences = map_slices(
        examples, extract_distinct_words, "word string, doc_id bigint, toxic boolean"
    )
    toxic_id = when(col("toxic"), col("doc_id"))
    counts = {"toxic": col("toxic").cast("int"), "clean": (~col("toxic")).cast("int")}
    occurrences = occurrences.filter(F.length("word").between(2, MAX_TERM_LENGTH))
    return _aggregate_by_word(
        occurrences.withColumns(counts | {"first": toxic_id, "last": toxic_id})
    )


def _mine_terms(word_counts: DataFrame, base_rate: float) -> list[Term]:
    """Select predictive words and stems seen in multiple toxic examples.

    Among overlapping terms, keep the one with the highest log-likelihood ratio.
    """
    lengths = F.filter(
        lit(list(STEM_LENGTHS)), lambda length: length <= F.length("word")
    )
    stem = explode(transform(lengths, lambda length: left(col("word"), length)))
    stem_counts = _aggregate_by_word(word_counts.withColumn("word", stem)).withColumn(
        "is_stem", lit(True)
    )
    toxic_share = col("toxic") / (col("toxic") + col("clean"))

    def compute_llr(count_column: str, ratio: Column) -> Column:
        return coalesce(col(count_column) * log(ratio), lit(0.0))

    llr = compute_llr("toxic", toxic_share / base_rate) + compute_llr(
        "clean", (1 - toxic_share) / (1 - base_rate)
    )
    candidates = (
        stem_counts.unionByName(word_counts.withColumn("is_stem", lit(False)))
        .filter(toxic_share >= max(MIN_TOXIC_SHARE, (1 + base_rate) / 2))
        .filter((llr >= MIN_EVIDENCE) & (col("first") < col("last")))
        .orderBy(llr.desc(), "is_stem", F.length("word").desc(), "word")
        .limit(MAX_CANDIDATE_TERMS)
    )
    terms = []
    selected_stems = set()
    selected_prefixes = set()
    for word, is_stem in candidates.select("word", "is_stem").collect():
        prefixes = {word[:length] for length in range(len(word) + 1)}
        if selected_stems.isdisjoint(prefixes) and not (
            is_stem and word in selected_prefixes
        ):
            terms.append(Term(word, is_stem))
            selected_prefixes |= prefixes
            selected_stems |= {word} if is_stem else set()
    return terms


def _add_terms(
    model: ToxicityModel,
    terms: Sequence[Term],
    word_counts: DataFrame,
    base_rate: float,
) -> ToxicityModel:
    """Add terms to the lexicon, estimate match strengths and identify harmless fuzzy matches."""
    lexicon = FuzzyLexicon(list(dict.fromkeys([*terms, *model.lexicon.terms])))

    def match_words(words: pa.Array) -> Sequence:
        return np.array(
            [lexicon.match(word) or (-1, -1) for word in words.to_pylist()]
        ).T

    matches = with_computed_columns(
        word_counts, [col("word")], match_words, "edits int, term int"
    )
    matches = stored(matches.filter(col("term") >= 0), "lexicon-hits")
    is_harmless = (col("edits") > 0) & (col("clean") > col("toxic"))
    harmless_matches = (
        matches.filter(is_harmless)
        .orderBy(desc("clean"), "word")
        .limit(MAX_HARMLESS_WORDS)
    )
    # Harmless words seen only once serve as a proxy for unseen harmless words.
    training_matches = matches.filter(~is_harmless | (col("clean") == 1))
    totals = training_matches.groupBy("edits", "term").agg(
        F.sum("toxic"), F.sum("clean")
    )
    strengths = {}
    for edits, term, n_toxic, n_clean in totals.collect():
        excess_toxic = max(0.0, n_toxic - n_clean * base_rate / (1 - base_rate))
        prior_toxic = _PRIOR_PSEUDOCOUNT * PRIOR_STRENGTHS[edits]
        strengths[Match(edits, term)] = (excess_toxic + prior_toxic) / (
            n_toxic + n_clean + _PRIOR_PSEUDOCOUNT
        )
    harmless_words = model.harmless | {
        row["word"] for row in harmless_matches.collect()
    }
    return replace(model, lexicon=lexicon, harmless=harmless_words, strengths=strengths)


def _fit_weights(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression by damped Newton steps, using the current weights as the prior."""
    prior = np.array(model.weights)
    schema = ", ".join(
        ["toxic boolean", *[f"feature_{n} double" for n in range(len(prior))]]
    )
    table = map_slices(
        examples,
        lambda batch: [batch["toxic"], *model.features(batch["text"]).T],
        schema,
    ).toArrow()
    rows = np.column_stack([column.to_numpy() for column in table.columns])
    # Sort so that floating-point sums are deterministic regardless of Spark's row order.
    rows = rows[np.lexsort(rows.T)]
    labels = rows[:, 0]
    features = rows[:, 1:]
    weights = prior.copy()
    prior_precision = np.eye(len(prior)) / _PRIOR_SCALE**2
    for _ in range(60):
        scores = logistic(features @ weights)
        gradient = features.T @ (scores - labels) + prior_precision @ (weights - prior)
        step = np.linalg.solve(
            (features.T * scores * (1 - scores)) @ features + prior_precision, gradient
        )
        weights -= step / max(1.0, np.linalg.norm(step))
    return replace(model, weights=tuple(weights.tolist()))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Extend the default model using ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Trains on the full text of at most ``max_examples`` labelled ids. Labels with a null are
    ignored. Rows are deduplicated to one example per id, which is toxic if any of its labels is.
    Returns the default model unless both classes are present.
    """
    examples = _drop_near_duplicate_examples(
        stored(_sample_examples(docs, labels, max_examples), "examples")
    )
    word_counts = stored(_count_word_occurrences(examples), "word-uses")
    n_toxic, n_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic or not n_clean:
        return ToxicityModel()
    base_rate = n_toxic / (n_toxic + n_clean)
    model = _add_terms(
        ToxicityModel(), _mine_terms(word_counts, base_rate), word_counts, base_rate
    )
    return _fit_weights(model, examples)
