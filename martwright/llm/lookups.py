"""Choose between a broadcast join and a salted join based on the lookup table's measured size."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from martwright.session import shuffle_partitions
from martwright.sources.scratch import materialize_with_metrics

BROADCAST_SETTING = "spark.martwright.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_BYTES_PER_ENTRY = 32


class Lookup(NamedTuple):
    """A materialized lookup table that records whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool
    is_empty: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize `df` and check its estimated size against `BROADCAST_SETTING` in one pass."""
        row_bytes = octet_length(to_json(struct(*df.columns))) + _BYTES_PER_ENTRY
        materialized, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
        threshold = df.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return cls(
            materialized, (metrics["size"] or 0) <= int(threshold), not metrics["size"]
        )

    def hinted(self) -> DataFrame:
        """Return the lookup DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows

    def attach_to(
        self, df: DataFrame, join_key: str, salt_by: Column, how: str = "left"
    ) -> DataFrame:
        """Join this table to `df`, which may be arbitrarily skewed on `join_key`.

        A large table is first joined to the distinct (key, salt) pairs of `df`, then back to `df`,
        so a hot key is spread across tasks. The salt is a hash of `salt_by`.
        """
        if self.is_small:
            return df.join(self.hinted(), join_key, how)
        n_salts = shuffle_partitions(df.sparkSession)
        salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
        salted_lookup = (
            salted_df.select(join_key, "_salt").distinct().join(self.rows, join_key)
        )
        return salted_df.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")
