"""Shards chosen by weighted hash draws down a tree of regions, racks and shards.

On each level every branch draws a pseudo-random number from the document's key,
scaled by the branch's weight, and the smallest draw wins. A branch is chosen in
proportion to its weight, and a change of weights moves documents only into or
out of the branches whose weights change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Documents of a shard are numbered in this many runs at once.
RUNS = 1024


@dataclass(frozen=True)
class Shard:
    """A shard, its place in the tree and its share of the documents."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Equal shards, two to a rack and two racks to a region.

    A shard that opens a new region takes documents only into itself.
    """
    return [Shard(i, f"region-{i // 4}", f"rack-{i // 2}") for i in range(shards)]


def _draw(key: Column, branch: str, weight: float) -> Column:
    """An exponentially distributed number with the branch's weight as its rate."""
    uniform = (F.xxhash64(key, F.lit(branch)).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(uniform) / F.lit(weight)


def _descend(key: Column, shards: list[Shard], levels: list[str]) -> Column:
    """The shard reached from a node that has these shards below it."""
    if not levels:
        return F.lit(shards[0].number)
    branches: dict[str, list[Shard]] = {}
    for shard in shards:
        branches.setdefault(str(getattr(shard, levels[0])), []).append(shard)
    results = {name: _descend(key, below, levels[1:]) for name, below in branches.items()}
    if len(results) == 1:
        return next(iter(results.values()))
    draws = {name: _draw(key, f"{levels[0]} {name}", sum(s.weight for s in below)) for name, below in branches.items()}
    least = F.least(*draws.values())
    return F.coalesce(*[F.when(draws[name] == least, result) for name, result in results.items()])


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The shard of a document, decided by its key and the tree alone; shards of weight 0 get nothing."""
    return _descend(key, [s for s in shards if s.weight > 0], ["region", "rack", "number"])


def place_documents(documents: DataFrame, shards: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """Put every row of (doc_id, text) into a shard: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's bytes plus 1, a null text having none; ``slot`` numbers
    a shard's documents from 0 without gaps. ``grown_shard`` is the shard under the
    tree ``grown``, if given. Rows that repeat a ``doc_id`` go to the same shard, as
    do all rows without one. Extra columns are ignored.
    """
    placed = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(RUNS)).alias("run"),
    )
    # Slots are numbered within runs, after the documents of the shard's earlier runs.
    runs = placed.groupBy("shard", "run").count()
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")
    runs = runs.select("shard", "run", earlier.alias("earlier"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")) - 1
    numbered = placed.withColumn("within", within).join(F.broadcast(runs), ["shard", "run"])  # at most RUNS rows a shard
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("within")).alias("slot"), "grown_shard")
