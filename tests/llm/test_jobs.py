"""Test the corpus jobs on sample data, using reference SQL or accuracy on held-out rows."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from martwright.llm import jobs
from martwright.plain_sql import build_query
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.benchmark_overlap, jobs.similar_document_groups]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        expected = pa.table(conn.sql(build_query(job.__name__)))
    assert_same_table(job(spark, sample_dir).toArrow(), expected)


def test_language_accuracy_on_held_out_documents(spark, large_sample_dir):
    predictions = jobs.document_languages(spark, large_sample_dir).where("held_out")
    labelled = predictions.join(
        jobs.read_table(spark, large_sample_dir), "doc_id"
    ).toPandas()
    assert (labelled.lang_pred == labelled.lang).groupby(
        labelled.lang
    ).mean().min() > 0.98
    assert labelled.score.between(0, 1).all()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_sample_dir
):
    predictions = jobs.toxicity_scores(spark, large_sample_dir).where("held_out")
    labelled = predictions.join(
        jobs.read_table(spark, large_sample_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rates = labelled.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005
    # Some low-quality documents are labelled toxic despite containing no toxic words.
    assert labelled.query("toxic == 1 and quality == 1").predicted.mean() > 0.97


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = jobs.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    assert (scores.score - scores.base_score).sum() / scores.n_tokens.sum() > 0.2


def test_packing_leaves_little_padding(spark, sample_dir):
    pieces = jobs.packed_sequences(spark, sample_dir)
    num_tokens, num_sequences = pieces.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_tokens / (1024 * num_sequences) > 0.99


def test_shards_are_balanced_by_bytes_tokens_and_rows(spark, large_sample_dir):
    manifest = jobs.shard_manifest(spark, large_sample_dir).toPandas().assign(n_rows=1)
    shard_totals = manifest.groupby("shard")[["size", "n_tokens", "n_rows"]].sum()
    assert len(shard_totals) == 8
    assert (shard_totals.max() / shard_totals.min() < [1.001, 1.02, 1.02]).all()
