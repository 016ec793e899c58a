"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.llm.lookups import BROADCAST_SETTING
from martwright.llm.tokens import read_tokenizer_definition


@pytest.fixture(params=["broadcast", "shuffled"])
def any_plan(request, spark: SparkSession, tuned) -> SparkSession:
    """A session parametrized to run with broadcast joins enabled and disabled."""
    if request.param == "broadcast":
        return spark
    return tuned(
        {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture(scope="session")
def token_ids():
    """A reference encoder that calls `tokenizers` directly and appends the end-of-text id."""
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
