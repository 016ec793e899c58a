"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus data directory.
All but the last are filters that leave the retained rows unchanged. Handling of nulls, duplicate
rows and empty tables follows each stage's underlying operator.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.jobs import read_table
from martwright.llm.language_id import fit_language_identifier
from martwright.llm.packing import pack_documents
from martwright.llm.toxicity import fit_toxicity
from martwright.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.55
MAX_TOXICITY = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low-confidence language prediction."""
    prediction = fit_language_identifier(docs).identify(col("text"))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the documents listed in `labels` and drop documents predicted toxic."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(model.score(col("text")) < MAX_TOXICITY)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a `benchmark` item, or an entire shorter item."""
    return drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark"), passage_words=10
    )


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return the documents' token ids as segments packed into 1,024-token sequences."""
    return pack_documents(docs, capacity=1024)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each result as Parquet."""
    docs = read_table(spark, data_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
