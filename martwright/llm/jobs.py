"""Jobs that run each corpus operator with its production settings on a directory of tables.

The directory holds `documents`, `pages`, `benchmark` and `labels`, each as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size, sort_array

from martwright.functions.columns import literal
from martwright.llm.decontamination import find_contamination
from martwright.llm.jaccard_join import jaccard_components
from martwright.llm.language_id import fit_language_identifier
from martwright.llm.language_model import score_documents
from martwright.llm.packing import pack_documents
from martwright.llm.search import search_index, write_index
from martwright.llm.sharding import assign_shards
from martwright.llm.text import assign_fold
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.toxicity import fit_toxicity
from martwright.llm.url_filter import ALLOW, BLOCK, classify_urls
from martwright.sources.scratch import scratch_path

URL_RULES = [
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
]


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = literal(
        URL_RULES, "array<struct<verdict: string, host: string, path: string>>"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), spark.tvf.inline(rules))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each chunk's position."""
    return pack_documents(read_table(spark, data_dir), capacity=1024).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model of the corpus, with 10% held out."""
    return score_documents(read_table(spark, data_dir), held_out=assign_fold(10) == 0)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of roughly equal byte size."""
    return assign_shards(read_table(spark, data_dir), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by ten-word benchmark passages."""
    contamination = find_contamination(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        passage_words=10,
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 85% Jaccard threshold."""
    return jaccard_components(
        read_table(spark, data_dir), shingle_words=4, min_percent=85
    )


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's top ten BM25 matches for the full text of every twentieth document."""
    documents = read_table(spark, data_dir)
    index_path = scratch_path(spark, "index")
    write_index(documents, index_path)
    queries = documents.filter(col("doc_id") % 20 == 0).selectExpr(
        "doc_id AS query_id", "text"
    )
    return search_index(spark, index_path, queries, k=10)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token ids, and report each document as it is read back."""
    token_dir = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir), token_dir)
    return read_token_files(spark, token_dir, with_ids=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with 20% of the labels held out from training."""
    documents = read_table(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = _with_split(documents, held_out, model.score(col("text")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    documents = read_table(spark, data_dir)
    held_out = assign_fold(3) == 1
    model = fit_language_identifier(documents.filter(~held_out))
    predictions = _with_split(
        documents, held_out, model.identify(col("text")).alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def _with_split(
    documents: DataFrame, held_out: Column, prediction: Column
) -> DataFrame:
    return documents.select("doc_id", held_out.alias("held_out"), prediction)
