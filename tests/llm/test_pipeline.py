"""End-to-end pipeline tests on a synthetic corpus with known bad records for each stage."""

import random

import pytest

import corpus_pipeline
from martwright.llm.jobs import read_table
from martwright.sources.scratch import materialize
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, corpus_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(create_df(spark, schema, tables.get(name, [])))
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, token_ids):
    rng = random.Random(1)
    passage = generate_text(rng, 12)
    clean_rows = [
        (n, generate_text(rng, 100 if n else 30_000), "en") for n in range(150)
    ]
    clean_rows += [
        (n, generate_text(rng, 100).replace("w", "é"), "fr") for n in range(150, 250)
    ]
    clean_rows += [(None, generate_text(rng, 100), None)]
    drops_by_stage = {
        "language_id": [(300, None, "en"), (301, "", None), (302, "12 34", "fr")],
        "toxicity": [
            (n, f"{generate_text(rng, 100)} snarglewump", "en") for n in range(400, 440)
        ],
        "near_duplicates": [
            clean_rows[1],
            (500, clean_rows[2][1], "en"),
            (501, f"{clean_rows[3][1]} w1", "en"),
        ],
        "decontamination": [
            (600, f"{generate_text(rng, 80)} {passage.upper()}.", "en")
        ],
    }
    labels = [(n, int(n >= 400)) for n in [*range(0, 250, 2), *range(400, 425)]]
    remaining_rows = [
        *clean_rows,
        *(row for rows in drops_by_stage.values() for row in rows),
    ]
    tables = {
        "documents": remaining_rows,
        "labels": labels,
        "benchmark": [(1, passage)],
    }
    corpus_dir = write_corpus(spark, tmp_path, **tables)

    docs_df = source_df = read_table(spark, corpus_dir)
    *filters, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(drops_by_stage)
    for name, stage in filters:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        for row in drops_by_stage[name]:
            remaining_rows.remove(row)
        assert docs_df.dtypes == source_df.dtypes
        assert collect_sorted(docs_df, "doc_id", "text", "lang") == sort_rows(
            remaining_rows
        )
    packed_lengths_df = pack(spark, docs_df, corpus_dir).groupBy("doc_id").sum("length")
    assert dict(packed_lengths_df.collect()) == {
        doc_id: len(token_ids(text)) for doc_id, text, _ in clean_rows
    }


def test_invalid_utf8_passes_through_all_stages(spark, tmp_path, token_ids):
    corpus_dir = write_corpus(
        spark, tmp_path, labels=[(1, 0)], benchmark=[(1, "other words")]
    )
    # Deliberately corrupted: an invalid UTF-8 byte (0xFF) between "a" and "b".
    docs_df = materialize(
        spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text, 'en' AS lang")
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    assert collect_sorted(docs_df, "ids") == [
        (token_ids("a\N{REPLACEMENT CHARACTER}b"),)
    ]


@pytest.mark.parametrize("documents", [[], [(1, None, None)]])
def test_corpus_without_text_produces_no_sequences(spark, tmp_path, documents):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=documents)
    ).isEmpty()
