"""Documents dealt to the shards of a store by a tree of weighted hash draws, and written there.

Shards stand in racks and these in regions. A document descends from level to level: every child of the node that it
has reached makes a draw, a hash of the document's id and the child's name, in proportion to the child's weight, and the
best one wins. Draws depend on nothing else. So when a weight grows, documents only move into the subtree that it
belongs to; when it shrinks, only out of it.

A new shard stands in a region of its own, the one subtree whose weight changes then. It takes documents from all others
in proportion, and these exchange none.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import fresh_dir
from tabulon.sources.tables import table

REGIONS, RACKS, SHARDS = 4, 2, 5
#: Documents in a file of a shard, about.
FILE_ROWS = 100_000
#: Bytes that a stored document takes besides its text.
OVERHEAD = 16


@dataclass(frozen=True)
class Node:
    """A shard, with its number and weight, or a rack, region or store with its children."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children) if self.shard is None else self.own_weight

    @property
    def depth(self) -> int:
        return 1 + max((child.depth for child in self.children), default=-1)

    def nodes(self) -> list[Node]:
        return [self, *(node for child in self.children for node in child.nodes())]


def shard_numbers(store: Node) -> list[int]:
    return [node.shard for node in store.nodes() if node.shard is not None]


def even_store(regions: int = REGIONS, racks: int = RACKS, shards: int = SHARDS) -> Node:
    """A store of ``regions`` x ``racks`` x ``shards`` equal shards, numbered from 0."""
    def rack(region: int, i: int) -> Node:
        first = (region * racks + i) * shards
        return Node(f"rack {region}/{i}", tuple(Node(f"shard {n}", shard=n) for n in range(first, first + shards)))

    return Node("store", tuple(Node(f"region {r}", tuple(rack(r, i) for i in range(racks))) for r in range(regions)))


def with_new_shard(store: Node, weight: float = 1.0) -> Node:
    """The store with one more shard, which has the next number and a region of its own."""
    number = max(shard_numbers(store)) + 1
    shard = Node(f"shard {number}", shard=number, own_weight=weight)
    return replace(store, children=(*store.children, Node(f"region of {number}", (Node(f"rack of {number}", (shard,)),))))


def place(key: Column, store: Node) -> Column:
    """The number of the shard that a key descends to. Nodes without weight get nothing. Null is a key like others."""
    nodes = store.nodes()
    number = {id(node): i for i, node in enumerate(nodes)}

    def family(node: Node) -> Column:
        members = [child for child in node.children if child.weight > 0] or [node]
        return F.array(*(F.struct(F.lit(number[id(m)]).alias("node"), F.lit(m.name).alias("name"), F.lit(float(m.weight or 1)).alias("weight"))
                         for m in members))

    def draw(child: Column) -> Column:
        # The least of some exponential draws falls to each in proportion to its rate.
        part = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + 0.5) / float(1 << 52)
        return F.struct((-F.log(part) / child["weight"]).alias("draw"), child["node"].alias("node"))

    families, at = F.array(*(family(node) for node in nodes)), F.lit(0)
    for _ in range(store.depth):
        at = F.array_min(F.transform(F.get(families, at), draw))["node"]
    return F.get(F.array(*(F.lit(node.shard) for node in nodes)), at)


def write_shards(docs: DataFrame, store: Node, path: str) -> DataFrame:
    """Write the documents below a new folder, with one folder ``shard=N`` for each shard that gets any, and read them back.

    All columns are kept; ``shard`` and ``slot``, a document's place in its shard from 0, are added or replaced. A shard has
    a file for about every ``FILE_ROWS`` documents, each in the order of their ids. Slots count through the files, whose
    sizes, one row for each, are sent to all tasks.
    """
    shards = max(shard_numbers(store)) + 1
    files = 1 + docs.count() // (FILE_ROWS * len(shard_numbers(store)))
    placed = docs.drop("slot").withColumn("shard", place(F.col("doc_id"), store)).withColumn(
        "_file", F.col("shard") + shards * F.pmod(F.xxhash64("doc_id"), F.lit(files)).cast("int"))
    placed = placed.repartitionById(shards * files, "_file").sortWithinPartitions("shard", "_file", "doc_id").withColumn(
        "_row", F.monotonically_increasing_id())
    placed.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(placed.schema).parquet(path)
    sizes = written.groupBy("shard", "_file").agg(F.min("_row").alias("first"), F.count("*").alias("rows"))
    until = F.sum("rows").over(Window.partitionBy("shard").orderBy("_file"))
    offsets = sizes.select("_file", (until - F.col("rows") - F.col("first")).alias("_offset"))
    return written.join(F.broadcast(offsets), "_file").withColumn("slot", F.col("_row") + F.col("_offset")).drop("_file", "_row", "_offset")


def run_sharding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each stored document lies among 40 shards, its size and checksum, and its shard if there were one more."""
    store, text = even_store(), F.coalesce("text", F.lit(""))
    return write_shards(table(spark, base_dir, "documents"), store, fresh_dir(spark, "shards")).select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", place(F.col("doc_id"), with_new_shard(store)).alias("grown_shard"))
