"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from forecourt.llm.corpus import row_metadata_struct, read_table
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.queries import checksummed_pieces, toxicity_model
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.llm.substrings import remove_repeated_passages
from forecourt.llm.toxicity import drop_toxic
from forecourt.sources.files import FileSystem
from forecourt.sources.scratch import scratch_folder


def without_abuse(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on ``labels``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining duplicate passages and recompute ``n_chars`` for modified documents."""
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", row_metadata_struct().alias("row"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("n_removed") > 0, F.length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return deduped_df.select(row.alias("row")).select("row.*")


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, sequence, offset and step."""
    return checksummed_pieces(docs)


STAGES = [
    ("toxicity", without_abuse),
    ("simhash_near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    executor loss never recomputes an earlier stage. It is deleted once the next output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{name}.parquet")
        if previous_dir:
            FileSystem(spark).release_temporary_folder(previous_dir)
        docs = read_table(spark, stage_dir, name)
        previous_dir = stage_dir
    return docs
