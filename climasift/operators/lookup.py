"""Join a per-key aggregate back to its source rows, using a broadcast join or a salted join to handle skew."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climasift.frames import aggregate_row, select, with_columns
from climasift.functions.sql import literal, quote
from climasift.storage import checkpoint

# Session config key for the maximum size, in bytes, of a broadcast table.
BROADCAST_LIMIT_SETTING = "spark.climasift.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this size is within the session's broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per join key (e.g. per source file), and its size statistics.

    ``weight`` names the column holding each key's row count in the large table.
    """

    table: DataFrame
    key: str
    weight: str
    keys: int
    total_weight: int
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, key: str, weight: str) -> Lookup:
        """Checkpoint ``table`` and compute its size statistics."""
        return cls.of_stored(checkpoint(table), key, weight)

    @classmethod
    def of_stored(cls, table: DataFrame, key: str, weight: str) -> Lookup:
        """Compute size statistics for a table that is already cheap to rescan."""
        agg_exprs = {
            "keys": "count(*)",
            "total_weight": f"coalesce(sum({quote(weight)}), 0)",
            "size_bytes": "coalesce(sum(octet_length(to_json(struct(*)))), 0)",
        }
        return cls(table, key, weight, **aggregate_row(table, agg_exprs).asDict())

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast limit."""
        return can_broadcast(self.table.sparkSession, self.size_bytes)

    def where(self, condition: str) -> Lookup:
        """Filter the table, keeping the existing size statistics as upper bounds."""
        return replace(self, table=self.table.where(condition))

    def join(
        self,
        df: DataFrame,
        columns: dict[str, str],
        how: Literal["inner", "left"] = "inner",
    ) -> DataFrame:
        """Join ``df`` to this table on the key, adding ``columns`` computed once per key.

        A table within the broadcast limit is broadcast to avoid a shuffle. A larger one uses a salted
        shuffle join that spreads each key across tasks in proportion to its row count.
        The join is null-safe: null keys match each other.
        """
        join_condition = f"{quote(self.key)} <=> _key"
        projection = {"_key": quote(self.key), **columns}
        if self.is_small:
            return df.join(
                F.broadcast(select(self.table, [], projection)),
                F.expr(join_condition),
                how,
            ).drop("_key")

        rows_per_task = max(
            self.total_weight
            / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            1.0,
        )
        num_salts = (
            f"greatest(int(ceil({quote(self.weight)} / {literal(rows_per_task)})), 1)"
        )
        replicated_df = select(
            self.table,
            [],
            {**projection, "_copy": f"explode(sequence(0, {num_salts} - 1))"},
        )
        # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
        hot_keys_df = select(
            self.table, [], {"_hot_key": quote(self.key), "_salts": num_salts}
        ).where("_salts > 1")
        salted_df = with_columns(
            df.join(
                F.broadcast(hot_keys_df),
                F.expr(f"{quote(self.key)} <=> _hot_key"),
                "left",
            ),
            {"_salt": "coalesce(pmod(spark_partition_id(), _salts), 0)"},
        )
        joined_df = salted_df.join(
            replicated_df.hint("shuffle_hash"),
            F.expr(f"{join_condition} AND _salt = _copy"),
            how,
        )
        return joined_df.drop("_key", "_copy", "_hot_key", "_salts", "_salt")
