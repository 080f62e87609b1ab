"""Join strategies with explicit size checks and skew handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that a dimension may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is
    returned as is, and the optimizer falls back to a shuffled join (with
    adaptive skew splitting) instead of shipping an unbounded table to every
    executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def salted_scope_join(
    facts: DataFrame,
    scopes: DataFrame,
    fact_store: str,
    scope_store: str,
    every_store: str,
    salts: int,
) -> DataFrame:
    """Join each scope row to the fact rows it may see.

    A scope whose store is ``every_store`` sees every fact row. Such scopes are
    one hot key holding all facts, so that key is split ``salts`` ways: each
    fact row goes to one salt bucket of the ``every_store`` key (by a hash of
    the row) and each every-store scope is copied to all buckets. A scope of
    one store joins on that store with salt 0. The result is an equi-join whose
    heaviest key is ``1/salts`` of the facts. It is never a broadcast: Spark
    doesn't count the copies when it estimates a side. The rows of one scope
    come out together.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salts)).cast("int")
    keyed_facts = facts.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.col(fact_store).alias("_scope_key"), F.lit(0).alias("_salt")),
                F.struct(F.lit(every_store).alias("_scope_key"), bucket.alias("_salt")),
            )
        ).alias("_k"),
    ).select("*", "_k._scope_key", "_k._salt").drop("_k")
    keyed_scopes = scopes.select(
        "*",
        F.explode(
            F.when(
                F.col(scope_store) == every_store, F.sequence(F.lit(0), F.lit(salts - 1))
            ).otherwise(F.array(F.lit(0)))
        ).alias("_salt"),
    ).withColumn("_scope_key", F.col(scope_store))
    return keyed_scopes.join(keyed_facts.hint("merge"), ["_scope_key", "_salt"], "inner").drop("_scope_key", "_salt")
