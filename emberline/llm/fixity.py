"""Fixity (integrity) auditing of replicated WARC archives using Merkle trees.

Each leaf is the SHA-256 of a record's stored bytes. Leaves roll up into ordered offset ranges,
files, hash buckets of files and a single root, so no node has more than a few thousand children.
The digests recorded in the index form a reference tree, which identifies the correct copy when
replicas differ and detects corruption shared by all replicas.
"""

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    format_string,
    inline,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)

from emberline.llm.text import alias_columns
from emberline.llm.warc import resolve_filesystem
from emberline.operators.lookup import lookup
from emberline.sources.location import Location
from emberline.sources.scratch import materialize

INDEX_REPLICA = "index"

# Offset ranges span 64 MiB and 256 KiB. Tasks read files in 8 MiB chunks.
_RANGE_BITS = (26, 18)
_READ_BITS = 23
_TREE_DEPTH = 4 + len(_RANGE_BITS)


def audit_replicas(index: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Check the named replica folders against `index` and return one row per damaged record copy.

    The columns are `replica`, `file`, `offset`, `length`, `record_id`, `url`, `fault` and
    `intact_in` (the replicas to repair from). `fault` is `altered`, `truncated`, `missing` (the
    file does not exist) or `appended` (bytes follow the file's last record). Index rows without a
    location or digest are skipped, and the rest are deduplicated. The result is empty for intact
    or empty archives.
    """
    if INDEX_REPLICA in replicas:
        raise ValueError(f"the name {INDEX_REPLICA} is taken by the recorded digests")
    records = materialize(_byte_ranges(index))
    mismatched = find_mismatched_leaves(
        build_merkle_trees(_hash_records(records, replicas))
    )
    is_index = col("replica") == INDEX_REPLICA
    copies = collect_list(when(~is_index, struct("replica", "digest", "found")))
    copies_by_record = materialize(
        mismatched.groupBy("node").agg(sort_array(copies).alias("copies"))
    )
    intact_copies = F.filter("copies", lambda copy: copy["digest"] == col("sha256"))
    intact_replicas = intact_copies["replica"].alias("intact_in")
    record_copies = records.join(copies_by_record, "node").select("*", inline("copies"))
    fault = (
        when(col("found").isNull(), "missing")
        .when(col("found") < col("length"), "truncated")
        .when(col("length") == 0, "appended")
        .otherwise("altered")
    )
    columns = [
        "replica",
        "file",
        "offset",
        "length",
        "record_id",
        "url",
        fault.alias("fault"),
    ]
    return record_copies.filter(col("digest") != col("sha256")).select(
        *columns, intact_replicas
    )


def build_merkle_trees(leaves: DataFrame) -> list[DataFrame]:
    """Return the materialized tree levels, roots first, with a `digest` per `replica` and `node`.

    A node's ID is its path from the root. Its digest hashes its children's sorted names and digests.
    """
    levels = [materialize(leaves)]
    for depth in reversed(range(1, _TREE_DEPTH)):
        child = concat_ws("=", substring_index("node", "/", -1), F.hex("digest"))
        children = array_join(sort_array(collect_list(child)), ",")
        parents = levels[0].groupBy(
            "replica", substring_index("node", "/", depth).alias("up")
        )
        level = parents.agg(unhex(sha2(children, 256)).alias("digest"))
        levels.insert(0, materialize(level.withColumnRenamed("up", "node")))
    return levels


def find_mismatched_leaves(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the leaves that differ between replicas, descending only into mismatched nodes."""
    nodes = levels[0]
    for depth, children in enumerate([*levels[1:], levels[-1]], 1):
        differs = (F.min("digest") != F.max("digest")).alias("differs")
        compared = nodes.groupBy(col("node").alias("branch")).agg(differs)
        branches = materialize(compared.filter("differs").select("branch"))
        if branches.isEmpty():
            return levels[-1].filter(lit(False))
        children = children.withColumn("branch", substring_index("node", "/", depth))
        nodes = lookup(children, branches, ["branch"]).drop("branch")
    return nodes


def _byte_ranges(index: DataFrame) -> DataFrame:
    """Return each record's byte range and `node`, plus a zero-length EOF sentinel per file."""
    valid_index = index.dropna(subset=["file", "offset", "length", "sha256"])
    records = valid_index.select(
        "file", "offset", "length", "sha256", "record_id", "url"
    )
    sentinels = records.groupBy("file").agg(
        F.max(col("offset") + col("length")).alias("offset")
    )
    sentinels = sentinels.withColumns(
        {"length": lit(0), "sha256": lit(sha256().digest())}
    )
    ranges = records.unionByName(sentinels, allowMissingColumns=True).dropDuplicates(
        ["file", "offset"]
    )
    return ranges.withColumn("node", _leaf_path(col("file"), col("offset")))


def _leaf_path(file: Column, offset: Column) -> Column:
    file_hash = substring(sha2(file, 256), 1, 24)
    offset_segments = (
        format_string("%012x", shiftright(offset, bits)) for bits in (*_RANGE_BITS, 0)
    )
    return concat_ws(
        "/", lit(""), substring(file_hash, 1, 3), file_hash, *offset_segments
    )


def _hash_records(records: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Compute the leaves of all trees. `found` is the byte count, or null if the file is missing."""
    uris = {
        replica: Location(records.sparkSession, path).uri()
        for replica, path in replicas.items()
    }

    def hash_chunk(chunk: pa.Table) -> pa.Table:
        offsets = chunk["offset"].to_numpy()
        # Reading one byte at the EOF sentinel is enough to detect appended data.
        stops = offsets + chunk["length"].to_numpy().clip(min=1)
        chunk_start, leaves = offsets.min(), []
        for replica, uri in uris.items():
            data = _read_range(uri, chunk["file"][0].as_py(), chunk_start, stops.max())
            raw_records = [
                (data or b"")[start:stop]
                for start, stop in zip(offsets - chunk_start, stops - chunk_start)
            ]
            bytes_read = pa.array(
                [None if data is None else len(record) for record in raw_records],
                pa.int64(),
            )
            digests = [sha256(record).digest() for record in raw_records]
            columns = [[replica] * len(raw_records), chunk["node"], digests, bytes_read]
            leaves.append(pa.table(columns, ["replica", "node", "digest", "found"]))
        return pa.concat_tables(leaves)

    chunk_id = shiftright("offset", _READ_BITS).alias("stretch")
    ranges = records.select("file", "offset", "length", "node", chunk_id)
    schema = "replica string, node string, digest binary, found long"
    index_leaves = records.select(
        *alias_columns(replica=lit(INDEX_REPLICA)), "node", "sha256", "length"
    )
    return (
        ranges.groupBy("file", "stretch")
        .applyInArrow(hash_chunk, schema)
        .union(index_leaves)
    )


def _read_range(uri: str, filename: str, start: int, stop: int) -> bytes | None:
    filesystem, folder = resolve_filesystem(uri)
    try:
        source = filesystem.open_input_file(f"{folder}/{filename}")
    except FileNotFoundError:
        return None
    with source:
        return source.read_at(stop - start, start) if start < source.size() else b""
