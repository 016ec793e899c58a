"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Documents = list[tuple[int | None, str | None]]

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "words",
        "block",
        "digest",
        "size",
        "shard",
        "score",
        "position",
        "draw",
        "row",
    ),
    *(
        "host",
        "path",
        "rule",
        "verdict",
        "held_out",
        "start",
        "count",
        "_salt",
        "positive",
    ),
)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to `num_edits` random word replacements, insertions or deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(4)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def edge_case_documents() -> Documents:
    """Build a corpus with nulls, blanks, duplicates, unusual characters and one very long text."""
    rng = random.Random(1)
    plain = [generate_text(rng, rng.randint(1, 120)) for _ in range(40)]
    edge_cases = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "one",
        "ÉCOLE école İ ΟΔΟΣ",
        "12 !!",
    ]
    edge_cases += [
        "a\x00b\x1cc\xa0d",
        "😀 日本語 e\u0301",
        "  <|endoftext|> it's.\n\nNew",
    ]
    texts = [
        *plain,
        *edge_cases,
        generate_text(rng, 60_000),
        plain[0],
        plain[0].upper(),
    ]
    rows: Documents = list(enumerate(texts, start=-3))
    return [
        *rows,
        rows[5],
        rows[5],
        (7, "another text of id 7"),
        (None, plain[1]),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Documents) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows to match `tests.support.collect_sorted`, provided they contain no doubles."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
