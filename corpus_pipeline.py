"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack."""

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import stages

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("toxicity", stages.keep_non_toxic),
    ("near_duplicates", stages.keep_one_per_group),
    ("decontamination", stages.keep_uncontaminated),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the tables in `sf_dir` and return the packed training sequences."""
    return stages.run_stages(spark, sf_dir, STAGES)
