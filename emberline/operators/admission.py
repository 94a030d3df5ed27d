"""Resolve key conflicts between batches on a first-come, first-served basis.

Each claim is a (batch, key) pair. Batches are processed in order, and a batch is admitted unless
an earlier admitted batch holds one of its keys. Rejected batches hold no keys, so the outcome for
one batch can depend on a chain of earlier batches.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, when

from emberline.functions.numbers import floor_divide
from emberline.operators.columns import empty_dataframe
from emberline.operators.components import connected_components
from emberline.operators.lookup import lookup, mark_matches
from emberline.operators.totals import running_totals
from emberline.sources.location import Location
from emberline.sources.scratch import materialize, new_scratch_path

# Soft limit on the claims one task resolves sequentially. The actual count stays below twice this.
MAX_CLAIMS_PER_TASK = 250_000

_ADMITTED = -1


def find_rejected_batches(claims: DataFrame, batch: str, key: str) -> DataFrame:
    """Return the batches that share a key with an earlier admitted batch.

    `claims` must be materialized, distinct and non-null. Each pass admits every batch that is
    first for all its keys and rejects those that conflict with it, which resolves most batches
    (Blelloch, Fineman and Shun, 2012). Passes continue while each at least halves the pending
    claims. The remaining dependency chains are resolved per connected component.
    """
    claims = claims.select(col(batch).alias("batch"), col(key).alias("key"))
    pending, pending_count = claims, claims.count()
    admitted = claims.select("batch").limit(0)
    previous_count = 2 * pending_count
    while 0 < 2 * pending_count <= previous_count:
        winners = materialize(_find_winning_batches(pending))
        admitted = admitted.union(winners)
        pending = _get_pending_claims(pending, winners)
        previous_count = pending_count
        pending_count = pending.count()
    if pending_count:
        admitted = admitted.union(_resolve_by_component(pending))
    return (
        claims.select("batch")
        .distinct()
        .join(admitted, "batch", "left_anti")
        .toDF(batch)
    )


def _find_winning_batches(claims: DataFrame) -> DataFrame:
    """Return the batches that have the earliest claim on all of their keys."""
    first_claim_counts = (
        claims.groupBy("key")
        .agg(F.min("batch").alias("batch"))
        .groupBy("batch")
        .count()
    )
    return first_claim_counts.intersect(claims.groupBy("batch").count()).select("batch")


def _get_pending_claims(claims: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the claims of batches that share no key with `winners`."""
    reserved_keys = materialize(lookup(claims, winners, ["batch"]).select("key"))
    return materialize(_drop_conflicting_batches(claims, reserved_keys))


def _drop_conflicting_batches(claims: DataFrame, reserved_keys: DataFrame) -> DataFrame:
    conflicting_batches = materialize(
        lookup(claims, reserved_keys, ["key"]).select("batch").distinct()
    )
    return (
        mark_matches(claims, conflicting_batches, "_settled")
        .filter(~col("_settled"))
        .drop("_settled")
    )


def _resolve_by_component(claims: DataFrame) -> DataFrame:
    """Return the admitted batches, resolving the conflict graph's components in parallel."""
    first_batches = materialize(
        claims.groupBy("key").agg(F.min("batch").alias("first"))
    )
    edges = (
        lookup(claims, first_batches, ["key"])
        .select("batch", "first")
        .distinct()
        .toDF("a", "b")
    )
    components = connected_components(materialize(edges)).toDF("batch", "group")
    component_claims = lookup(claims, components, ["batch"])
    component_sizes, _ = running_totals(
        component_claims.groupBy("group").count(), ["group"], ["count"]
    )
    fits_in_task = col("count") <= MAX_CLAIMS_PER_TASK
    partition_id = when(
        fits_in_task, floor_divide(col("count_before"), MAX_CLAIMS_PER_TASK)
    ).alias("share")
    partitioned = materialize(
        lookup(
            component_claims, component_sizes.select("group", partition_id), ["group"]
        ).drop("group")
    )
    admitted = _settle(partitioned.dropna(), "share").filter("admitted").select("batch")
    oversized = partitioned.filter(col("share").isNull()).drop("share")
    return (
        admitted
        if oversized.isEmpty()
        else admitted.union(_resolve_by_range(oversized))
    )


def _resolve_by_range(claims: DataFrame) -> DataFrame:
    """Return the admitted batches of components too large for one task, one batch range at a time.

    Each range forwards a reserved key to the next range that claims it, so claims are read once.
    """
    spark = claims.sparkSession
    batch_sizes, totals = running_totals(
        claims.groupBy("batch").count(), ["batch"], ["count"]
    )
    range_column = floor_divide(col("count_before"), MAX_CLAIMS_PER_TASK).alias("turn")
    partitioned = materialize(
        lookup(claims, batch_sizes.select("batch", range_column), ["batch"]), ["turn"]
    )
    next_range = lead("turn").over(Window.partitionBy("key").orderBy("turn"))
    key_counts = materialize(
        partitioned.groupBy("key", "turn").count().withColumn("to", next_range),
        ["turn"],
    )
    folder = new_scratch_path(spark, "turns")

    def read_partition(range_id: int) -> DataFrame:
        if not Location(spark, f"{folder}/to={range_id}").exists():
            return empty_dataframe(spark, claims.schema)
        return spark.read.schema(claims.schema).parquet(f"{folder}/to={range_id}")

    for range_id in range((totals["count"] - 1) // MAX_CLAIMS_PER_TASK + 1):
        range_keys = key_counts.filter(col("turn") == range_id)
        reserved_keys = read_partition(range_id).select("key")
        candidates = _drop_conflicting_batches(
            partitioned.filter(col("turn") == range_id), reserved_keys
        )
        # Only keys contested within the range go to the task, so the last batch can be any size.
        contested = candidates.join(
            range_keys.filter(col("count") > 1), "key", "left_semi"
        )
        admitted_claims = materialize(
            candidates.join(
                _settle(contested).filter("NOT admitted"), "batch", "left_anti"
            )
        )
        forwarded_keys = range_keys.dropna().join(
            reserved_keys.union(admitted_claims.select("key")), "key", "left_semi"
        )
        winners = admitted_claims.select("batch", lit(_ADMITTED).alias("to")).distinct()
        range_output = forwarded_keys.select("key", "to").unionByName(
            winners, allowMissingColumns=True
        )
        range_output.write.partitionBy("to").parquet(folder, mode="append")
    return read_partition(_ADMITTED).select("batch")


def _settle(claims: DataFrame, *partition_columns: str) -> DataFrame:
    """Return each `batch` with an `admitted` flag, using one task per bounded claim partition."""

    def admit_batches(partition: pa.Table) -> pa.Table:
        keys_by_batch = {}
        reserved_keys = set()
        admitted = {}
        for batch, key in zip(
            partition["batch"].to_pylist(), partition["key"].to_pylist()
        ):
            keys_by_batch.setdefault(batch, []).append(key)
        for batch in sorted(keys_by_batch):
            admitted[batch] = reserved_keys.isdisjoint(keys_by_batch[batch])
            if admitted[batch]:
                reserved_keys.update(keys_by_batch[batch])
        return pa.table({"batch": list(admitted), "admitted": list(admitted.values())})

    return claims.groupBy(*partition_columns).applyInArrow(
        admit_batches, "batch long, admitted boolean"
    )
