"""Rules for merging the records that share a key into a table's current rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowloom.operators.ordering import latest_per_key


@dataclass(frozen=True)
class MergeRule:
    """Deduplicate on the non-null ``keys``, keeping the row with the highest ``recency`` values.

    Columns in ``totals`` are instead aggregated over all rows for the key with 'sum', 'min' or
    'max'. ``keep_ties`` retains all rows tied for latest, such as the passages of one fetch. Rows
    can be merged incrementally and in any order. The rule is plain data, so a table can store it.
    """

    keys: Sequence[str]
    recency: Sequence[str] = ()
    totals: Mapping[str, str] = field(default_factory=dict)
    keep_ties: bool = False

    def __post_init__(self) -> None:
        if (
            not set(self.totals.values()) <= {"sum", "min", "max"}
            or self.totals
            and self.keep_ties
        ):
            raise ValueError(
                f"Totals are a sum, min or max, and need a single winner: {self}"
            )

    def resolve(self, df: DataFrame) -> DataFrame:
        """Return the current rows for each key. Hot keys are reduced map-side before the shuffle."""
        if self.keep_ties:
            recency_window = Window.partitionBy(*self.keys).orderBy(
                *map(F.desc, self.recency)
            )
            ranked = df.withColumn("_rank", F.rank().over(recency_window))
            return ranked.filter("_rank = 1").drop("_rank")
        if not self.totals:
            return latest_per_key(df, self.keys, self.recency)
        value_cols = df.drop(*self.keys, *self.recency, *self.totals).columns
        latest_record = F.max(F.struct(*self.recency, *value_cols)).alias("_winner")
        agg_exprs = (
            F.call_function(agg_func, F.col(name)).alias(name)
            for name, agg_func in self.totals.items()
        )
        aggregated = df.groupBy(*self.keys).agg(latest_record, *agg_exprs)
        return aggregated.select(*self.keys, "_winner.*", *self.totals).select(
            *df.columns
        )
