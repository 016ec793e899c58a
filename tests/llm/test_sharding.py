"""Test that sharding assigns each row once, co-locates duplicate texts and balances shard sizes."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq

from martwright.llm import sharding
from martwright.llm.sharding import assign_shards, place_by_dot_product, write_shards
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted


def test_manifest_has_metrics_and_slot_for_every_edge_case_row(any_plan, token_ids):
    documents = edge_case_documents()
    manifest = assign_shards(
        create_documents_df(any_plan, documents), shards=4
    ).toArrow()
    assert collect_sorted(
        manifest, "doc_id", "size", "n_tokens", "text_crc32"
    ) == sort_rows(
        (doc_id, len(text_bytes) + 1, len(token_ids(text)), zlib.crc32(text_bytes))
        for doc_id, text in documents
        for text_bytes in [(text or "").encode()]
    )
    manifest_pdf = manifest.to_pandas()
    assert (manifest_pdf.groupby("text_crc32").shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest_pdf.groupby("shard").slot
    )


def test_splits_only_oversized_groups_and_balances_shard_bytes(
    spark, scattered, monkeypatch
):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", 100)
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(6000)]
    hot_text = generate_text(rng, 40)
    texts += [hot_text] * 4000 + [None] * 4000 + [generate_text(rng, 50)] * 300
    rows = list(enumerate(rng.sample(texts, len(texts))))
    manifest = assign_shards(create_documents_df(spark, rows)).toArrow()
    assert collect_sorted(manifest) == collect_sorted(
        assign_shards(create_documents_df(scattered, rows[::-1]))
    )

    manifest_pdf = manifest.to_pandas()
    shards_per_text = manifest_pdf.groupby("text_crc32").shard.nunique()
    assert shards_per_text[shards_per_text > 1].to_dict() == {
        zlib.crc32(hot_text.encode()): 8
    }
    shard_sizes = manifest_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.max() / shard_sizes.min() < 1.01


def test_written_shards_contain_all_documents_in_slot_order(scattered, tmp_path):
    docs_df = create_documents_df(scattered, edge_case_documents())
    output_dir = tmp_path / "shards"
    write_shards(docs_df, assign_shards(docs_df, shards=3), str(output_dir))
    written_rows = []
    for shard_dir in output_dir.glob("shard=*"):
        table = pq.read_table(sorted(shard_dir.glob("*.parquet")))
        assert table["slot"].to_pylist() == list(range(len(table)))
        written_rows += collect_sorted(table, "doc_id", "text")
    assert sort_rows(written_rows) == sort_rows(
        (doc_id, text or "") for doc_id, text in edge_case_documents()
    )


def test_dot_product_placement_matches_group_demand_to_shard_capacity():
    capacity = np.array([[1.0, 3, 1], [1, 1, 3], [0.5, 99, 99]])
    assert place_by_dot_product(
        np.array([[1.0, 1, 3], [1, 3, 1]]), capacity
    ).tolist() == [1, 0]


def test_empty_input_produces_empty_manifest(spark):
    assert assign_shards(create_documents_df(spark, [])).isEmpty()
