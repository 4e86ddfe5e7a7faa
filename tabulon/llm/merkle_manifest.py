"""A Merkle manifest of a table: one digest for every source, one for all, and for every row the proof that leads there.

Rows are the leaves, in the order of their ids within their source. Sixteen neighbours at a time become one node, until
one is left. The digits of a leaf's rank to the base 16 say where it stands, so a tree is built by grouping them away one
after the other: each group becomes a node that holds its children as nested structs. This happens in blocks of 4,096
leaves, whose size is fixed. The blocks' own digests go through the same steps, and so do those of the sources.

On the way back every block is given the path from its digest to the root. Its nested nodes are then unfolded level by
level, each taking the digests beside it along, so that the proofs of its leaves need no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import stored
from tabulon.llm.ranks import ranked
from tabulon.sources.tables import table

FAN_OUT = 16
DIGITS = ("low", "middle", "high")
BLOCK = FAN_OUT ** len(DIGITS)

PROOF = "array<struct<before:string,after:string>>"
#: The share of rows that the check of the proofs tampers with: one in so many.
TAMPERED_ONE_IN = 5


def row_digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of values that are each written with their length, or as ``-`` where null.

    So neither a null and an empty text nor texts that are cut elsewhere give the same digest.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a digest leads to by its proof."""
    return F.aggregate(proof, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def _nest(nodes: DataFrame) -> DataFrame:
    """Blocks of a tree's neighbouring nodes: tree, members, rank and digest of each block, and its nested ``children``.

    ``nodes`` has tree, members, rank, digest and ``content``, what the node stands for.
    """
    digits = {name: F.floor(F.col("rank") / FAN_OUT ** i) % FAN_OUT for i, name in enumerate(DIGITS)}
    keys = ["tree", "members", "block"]
    blocks = nodes.select("tree", "members", F.floor(F.col("rank") / BLOCK).alias("block"),
                          *(digit.cast("int").alias(name) for name, digit in digits.items()), "digest", "content").repartition(*keys)
    for i, name in enumerate(DIGITS):
        children = F.sort_array(F.collect_list(F.struct(name, "digest", "content")))
        joined = F.sha2(F.array_join("content.digest", ""), 256)
        blocks = blocks.groupBy(*keys, *DIGITS[i + 1:]).agg(children.alias("content")).withColumn(
            "digest", F.when(F.col("members") > FAN_OUT ** i, joined).otherwise(F.col("content")[0]["digest"]))
    return blocks.select("tree", "members", F.col("block").alias("rank"), "digest", F.col("content").alias("children"))


def _unfold(blocks: DataFrame) -> DataFrame:
    """The nodes of the blocks with their content and the proof that leads from each to the root.

    ``blocks`` has members, children, and the proof and ``above`` of the block, which its nodes inherit.
    """
    nodes = blocks.select("members", "above", "proof", F.lit("").alias("digest"), F.col("children").alias("content"))
    for i in reversed(range(len(DIGITS))):
        nodes = nodes.select("members", "above", "proof", F.col("content.digest").alias("beside"), F.posexplode("content").alias("at", "child"))
        step = F.struct(F.array_join(F.slice("beside", F.lit(1), F.col("at")), "").alias("before"),
                        F.array_join(F.slice("beside", F.col("at") + 2, F.lit(FAN_OUT)), "").alias("after"))
        nodes = nodes.select(
            "members", "above", F.when(F.col("members") > FAN_OUT ** i, F.concat(F.array(step), "proof")).otherwise(F.col("proof")).alias("proof"),
            "child.digest", "child.content")
    return nodes.select("above", "proof", "digest", "content")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks of all trees, then blocks of these blocks, until each tree has a single one."""
    levels = [stored(_nest(nodes), "manifest-blocks")]
    while not levels[-1].where(F.col("members") > BLOCK).isEmpty():
        upper = levels[-1].select("tree", F.ceil(F.col("members") / BLOCK).alias("members"), "rank", "digest", F.col("rank").alias("content"))
        levels.append(stored(_nest(upper), "manifest-blocks"))
    return levels


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The nodes that the lowest blocks were made of. ``roots`` has the tree, proof and ``above`` of every tree."""
    nodes = _unfold(levels[-1].join(roots, "tree").select("members", "children", "proof", F.struct("tree", "above").alias("above")))
    for blocks in reversed(levels[:-1]):
        known = nodes.select("above.tree", F.col("content").alias("rank"), "proof", "above")
        nodes = _unfold(blocks.join(known, ["tree", "rank"]))
    return nodes.withColumn("above", F.col("above.above"))


def prove_rows(rows: DataFrame) -> DataFrame:
    """The rows (doc_id, source, leaf and any others) as ``row``, with proof, subroot and root.

    ``leaf`` is the row's digest, ``subroot`` that of its source and ``root`` that of all sources, in the order of their
    names, null first. ``proof`` has the digests before and after the row's own at every level, from the lowest;
    ``fold`` leads from a leaf to the root by it. Rows with the same doc_id stand in the order of their leaves, null ids
    first. A source with one row has its leaf as subroot. An empty table has no root.
    """
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").alias("id"), F.col("leaf").alias("digest"),
        F.struct("*").alias("content")), "manifest-leaves")
    sources = _climb(ranked(leaves, "tree", ["id", "digest"]))
    tops = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("content"), "digest")
    whole = _climb(ranked(tops, "tree", ["content"]))
    root = whole[-1].select("tree", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("above"))
    roots = _descend(whole, root).select(
        F.col("content").alias("tree"), "proof", F.struct(F.col("digest").alias("subroot"), F.col("above").alias("root")).alias("above"))
    return _descend(sources, roots).select(F.col("content").alias("row"), "proof", "above.subroot", "above.root")


def _lower_ascii(text: Column) -> Column:
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(text, capitals, capitals.lower())


def check_manifest(docs: DataFrame) -> DataFrame:
    """Digests and proof of every document, and whether the proof still leads to the root after tampering.

    Tampering lower-cases the text of every fifth document, chosen by its id. Only documents whose text has capital
    letters fail. ``proof_sha256`` is the digest of all digests in the proof.
    """
    def leaf(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    chosen = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % TAMPERED_ONE_IN == 0
    rows = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(chosen, leaf(_lower_ascii(F.col("text")))).alias("tampered"))
    proven = prove_rows(rows)
    beside = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    folded = fold(F.coalesce("row.tampered", "row.leaf"), F.col("proof"))
    return proven.select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def run_merkle_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests, proofs and their check for all documents."""
    return check_manifest(table(spark, base_dir, "documents"))
