"""Entry points that apply each operator to the Parquet tables in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url). Where an
operator's output is large, its query returns a checksum instead. The SQL constants are DuckDB
reference implementations used to test the queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, regexp_replace, sha2, trim

from forecourt.llm.corpus import read_table, sanitize_text
from forecourt.llm.decontamination import mark_contamination
from forecourt.llm.language import identify_language, train_language_network
from forecourt.llm.neighbours import build_index, search
from forecourt.llm.packing import pack_sequences, sequence_pieces
from forecourt.llm.simhash import near_duplicate_groups
from forecourt.llm.substrings import remove_repeated_passages
from forecourt.llm.token_store import fetch_tokens, stored_keys, write_token_store
from forecourt.llm.tokens import load_encoder
from forecourt.llm.toxicity import ToxicityModel, score_toxicity
from forecourt.llm.toxicity_training import train_toxicity_model
from forecourt.llm.urls import ALLOW, BLOCK, classify_urls
from forecourt.sources.scratch import scratch_folder
from forecourt.sources.tables import create_local_df

# Crawl policy rules as (host, path, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def _in_holdout_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_holdout_fold(2, 4)
    )
    network = train_language_network(docs.filter(~col("held_out")))
    return identify_language(docs, network).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read each back via the index and summarize it."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs, scratch_folder(spark, "tokens"), load_encoder(spark)
    )
    fetched = fetch_tokens(store, stored_keys(spark, store))
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark passages in each document, allowing for a few changed words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "overlaps"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a hash of each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(sanitize_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *,
        CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece's position, ``ids`` and checksum."""
    pieces = sequence_pieces(pack_sequences(docs, load_encoder(docs.sparkSession)))
    doc_columns = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(
        *doc_columns, "sequence_id", "offset", "tier", "step_id", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in training sequences of at most 1024 tokens."""
    return checksummed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels of two thirds of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_holdout_fold(1, 3))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third's labels from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_holdout_fold(1, 3)
    )
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", "held_out", "score", "predicted")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product for every id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 20 == 0))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict (allow or block) and the matching rule."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, rule_verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
    coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""
