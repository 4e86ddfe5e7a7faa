"""Groups of documents whose sets of word shingles overlap, through a matrix of tokens and groups.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Every link is found:

1. Documents with equal sets become one *set*. A set can only link if enough of its shingles occur in other sets,
   which the lowest third of its hashes already shows for most. The rest drop out.
2. The remaining sets are partitioned: those that share a minimum hash are compared with one leader, and what
   links that way forms a group. Large families of near copies collapse here without being paired up.
3. The token-group matrix has a row of bits for each group, the union of its members' shingles hashed to
   ``BITS`` places. A set's bits that a group lacks bound its overlap with every member, so only groups that may
   reach the threshold are opened, and only those that share one of the set's rarest shingles are looked at. Sets are
   compared with the members of an opened group in blocks inside tasks; as these are connected already, one link counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.sets import shared_counts
from tabulon.llm.components import connected_components, stored
from tabulon.llm.flags import flagged, hash_flags
from tabulon.llm.words import hash_words, map_batches, mix, shingle_sets, slices
from tabulon.sources.tables import table

WORDS = 5
LEAST_PERCENT = 75
#: Share of a set's shingles, the lowest by hash, that the first look takes.
PROBE_PERCENT = 30
LEADER_ROUNDS = 4
BITS = 2048
#: Sets of each side that are compared in one task.
CELL_SETS = 1000
#: Sets that share a shingle are paired as rows up to this number, and compared in blocks inside tasks beyond it.
MOST_PAIRED = 32


def needed(size: Column, percent: int) -> Column:
    """The fewest shingles that a set of this size must share with another to link with it."""
    return F.ceil(size * percent / 100)


def _as_long(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of hashes, whatever their order."""
    return int(_as_long(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True))[0])


def bit_row(shingles: np.ndarray) -> np.ndarray:
    """``BITS`` bits, set where a shingle of the set has its place, as 64-bit integers."""
    flags = np.zeros(BITS, bool)
    flags[shingles >> np.uint64(64 - 11)] = True
    return np.packbits(flags).view(np.int64)


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles and set_id of each row's shingle set. Empty sets have a null set_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in slices(batch.column(2)):
                sets = shingle_sets(hash_words(texts), WORDS)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                ], ["doc_id", "text_hash", "n_shingles", "set_id"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").transform(
        map_batches, run, "doc_id long, text_hash long, n_shingles long, set_id long")


def first_hashes(docs: DataFrame, probe_percent: int = PROBE_PERCENT) -> DataFrame:
    """set_id and token, one row for each of the first hashes of every set. They are cheaper to compute again than to store."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                sets = [s for s in shingle_sets(hash_words(texts), WORDS) if len(s)]
                if sets:
                    firsts = [s[:-(-len(s) * probe_percent // 100)] for s in sets]
                    owners = np.repeat(np.array([set_id(s) for s in sets]), [len(f) for f in firsts])
                    yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(_as_long(np.concatenate(firsts)))], ["set_id", "token"])

    return docs.select("text").transform(map_batches, run, "set_id long, token long")


def most_private(size: Column, percent: int, probe_percent: int = PROBE_PERCENT) -> Column:
    """The most first hashes that a set of this size can seem to have for itself although it links with another.

    It may lack as many shingles as the threshold allows. Or the other set is larger, and its own shingles push shared
    ones out of its first hashes: most of all where it holds the whole smaller set and is as large as the threshold allows.
    """
    pushed_out = F.floor((F.ceil(size * probe_percent / 100) * percent + size * (100 - probe_percent - percent)) / percent)
    return F.greatest(size - needed(size, percent), pushed_out)


def possible_sets(described: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Sets that enough other sets share shingles with, judged by their first hashes.

    Returns set_id, n_shingles, one doc_id that has it, and ``own_share``, how much of it no other set has.
    """
    private = (
        firsts.groupBy("token")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other")).where("set_id = other")
        .groupBy("set_id").agg(F.count("*").alias("private"))
    )
    sets = described.where("set_id is not null").groupBy("set_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("doc_id", F.lit(-1))).alias("holder"))
    return sets.join(private, "set_id", "left").where(
        F.coalesce("private", F.lit(0)) <= most_private(F.col("n_shingles"), percent)
    ).select("set_id", "n_shingles", "holder", (F.coalesce("private", F.lit(0)) / F.col("n_shingles")).alias("own_share"))


def _id_hash(doc_id: Column) -> Column:
    return F.xxhash64(F.coalesce(doc_id, F.lit(-1)))


def place_flags(doc_ids: DataFrame) -> np.ndarray:
    """Flags of fixed size that say which ids may be among those in the first column."""
    return hash_flags(doc_ids.select(_id_hash(F.col(doc_ids.columns[0])).alias("hash")))


def rows_by_flag(docs: DataFrame, flags: np.ndarray, wanted: bool) -> DataFrame:
    """The rows whose doc_id may be among the flagged ids, or those that surely are not.

    This keeps most texts out of a later exact join, and so out of its shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(flags)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = flagged(shared.value, batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)) == wanted
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(picked))

    unused = max(docs.columns, key=len) + "_"
    return docs.withColumn(unused, _id_hash(F.col("doc_id"))).transform(map_batches, run, docs.schema)


def full_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """set_id, n_shingles, own_share, hashes, bits and ``LEADER_ROUNDS`` minimum hashes of the given sets, one row each.

    Texts are read again where their doc_id may be that of a set's holder. They are not moved, only their hashes are.
    """
    holders = docs.sparkSession.sparkContext.broadcast(place_flags(sets.select("holder")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = flagged(holders.value, batch.column(1).to_numpy().view(np.uint64))
            for _, _, texts in slices(batch.column(0).filter(pa.array(held))):
                found = [s for s in shingle_sets(hash_words(texts), WORDS) if len(s)]
                lows = [[int(_as_long(mix(s ^ np.uint64(r + 1)).min(keepdims=True))[0]) for r in range(LEADER_ROUNDS)] for s in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array([set_id(s) for s in found], pa.int64()), pa.array(map(_as_long, found), pa.list_(pa.int64())),
                    pa.array([bit_row(s) for s in found], pa.list_(pa.int64())), pa.array(lows, pa.list_(pa.int64())),
                ], ["set_id", "tokens", "bits", "lows"])

    return (
        docs.select("text", _id_hash(F.col("doc_id")).alias("place"))
        .transform(map_batches, run, "set_id long, tokens array<long>, bits array<long>, lows array<long>")
        .dropDuplicates(["set_id"]).join(sets.select("set_id", "n_shingles", "own_share"), "set_id")
    )


def missing(bits: Column, other: Column) -> Column:
    """How many bits of one row the other lacks: at least so many shingles are not shared."""
    return F.aggregate(F.zip_with(bits, other, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))), F.lit(0), lambda n, x: n + x)


def most_shared(size: Column, bits: Column, other_size: Column, other_bits: Column) -> Column:
    """The most shingles that two sets can share, judged by their sizes and bits."""
    return F.least(size - missing(bits, other_bits), other_size - missing(other_bits, bits))


def linked(pairs: DataFrame, sets: DataFrame, percent: int, nearest: bool = False) -> DataFrame:
    """The pairs (a, b) of set ids whose shingle sets are similar enough.

    The bits alone rule most of the others out, so that few hashes have to be moved. With ``nearest`` only one pair is
    looked at for each a, that which the bits take for the most similar.
    """
    def side(name: str, column: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"{name}_size"), F.col(column).alias(f"{name}_{column}"))

    most = most_shared(F.col("a_size"), F.col("a_bits"), F.col("b_size"), F.col("b_bits"))
    near = pairs.join(side("a", "bits"), "a").join(side("b", "bits"), "b").where(
        100 * most >= percent * (F.col("a_size") + F.col("b_size") - most))
    if nearest:
        near = near.groupBy("a").agg(F.max_by("b", F.struct(most / (F.col("a_size") + F.col("b_size") - most), "b")).alias("b"))
    near = near.select("a", "b")
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return stored(near, "near-pairs").join(side("a", "tokens"), "a").join(side("b", "tokens"), "b").where(
        100 * shared >= percent * (F.col("a_size") + F.col("b_size") - shared)).select("a", "b")


def leader_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links of sets to a leader, one for each set at most, among those with the same minimum hash in some round.

    The leader is the set with the smallest share of its own: of near copies, the one that was changed least. These links
    only form the groups; all others between groups are found through the matrix.
    """
    lows = sets.select("set_id", "own_share", F.posexplode("lows").alias("round", "low"))
    leaders = lows.groupBy("round", "low").agg(
        F.min_by("set_id", F.struct("own_share", F.xxhash64("set_id", "round"))).alias("b"), F.count("*").alias("members")).where("members > 1")
    leaders = stored(leaders, "leaders")  # read back, it lets Spark split a frequent hash
    pairs = lows.join(leaders, ["round", "low"]).where("set_id <> b")
    return linked(pairs.select(F.col("set_id").alias("a"), "b").distinct(), sets, percent, nearest=True)


def opened_groups(sets: DataFrame, percent: int) -> DataFrame:
    """set_id and the groups (other) in which the token-group matrix cannot rule out a link, with their ``members``.

    ``sets`` has set_id, n_shingles, tokens, bits and group_id. Of a group with one member that is ``member``.
    """
    size, least = F.col("n_shingles"), needed(F.col("n_shingles"), percent)
    tokens = sets.select("set_id", "group_id", F.explode("tokens").alias("token"))
    contested = tokens.groupBy("token").agg(
        F.min("group_id").alias("low"), F.max("group_id").alias("high"), F.count("*").alias("holders")).where("low < high")
    contested = stored(contested.select("token", "holders"), "contested-shingles")
    ranked = (
        tokens.select("set_id", "token").join(contested, "token")
        .groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("ranked"))
        .join(sets.select("set_id", "n_shingles", "group_id"), "set_id").where(F.size("ranked") >= least)
    )
    # Of so many of the rarest shingles, those of a single group counted, a similar set must share one; a set that is
    # not the smaller one must share one of an even shorter list of the other's.
    rarest = F.slice("ranked", F.lit(1), (F.size("ranked") - least + 1).cast("int"))
    short = F.size("ranked") - F.ceil(2 * percent * size / (100 + percent)) + 1
    firsts = stored(ranked.select(
        "set_id", "n_shingles", "group_id", rarest["token"].alias("first"), short.alias("short"),
        F.size(F.filter(rarest, lambda x: x["holders"] <= MOST_PAIRED)).alias("rare")), "rarest-shingles")
    firsts = firsts.select("set_id", "n_shingles", "group_id", "short", "rare", F.posexplode("first").alias("at", "token"))

    def columns(shingles: DataFrame) -> DataFrame:
        lists = shingles.where("at < short").select(F.col("group_id").alias("other"), "token", F.col("n_shingles").alias("least_size"))
        return lists.groupBy("other", "token").agg(F.min("least_size").alias("least_size"))

    matrix = stored(sets.groupBy(F.col("group_id").alias("other")).agg(
        F.array(*(F.bit_or(F.col("bits")[i]) for i in range(BITS // 64))).alias("group_bits"),
        F.count("*").alias("members"), F.min("set_id").alias("member"), F.min("n_shingles").alias("member_size")), "group-matrix")
    most = most_shared(size, F.col("bits"), F.col("member_size"), F.col("group_bits"))
    rare, frequent = firsts.where("at < rare"), firsts.where("at >= rare")
    near = rare.join(columns(rare), "token").where((F.col("group_id") != F.col("other")) & (size >= F.col("least_size")))
    near = (
        near.select("set_id", "n_shingles", "other").distinct().join(sets.select("set_id", "bits"), "set_id").join(matrix, "other")
        .where(F.when(F.col("members") > 1, size - missing(F.col("bits"), F.col("group_bits")) >= least)
               .otherwise(100 * most >= percent * (size + F.col("member_size") - most)))
        .select("set_id", "other")
    )
    more = compare_bits(frequent.join(sets.select("set_id", "bits"), "set_id"), columns(frequent).join(matrix, "other"), percent)
    return stored(near.unionAll(more).distinct().join(matrix.select("other", "members", "member"), "other"), "opened-groups")


def _blocks(rows: DataFrame, key: str) -> DataFrame:
    """token and the number of blocks, of about ``CELL_SETS`` each, into which its rows are dealt."""
    return rows.groupBy("token").agg(F.ceil(F.count("*") / CELL_SETS).alias(key))


def compare_bits(asking: DataFrame, columns: DataFrame, percent: int) -> DataFrame:
    """set_id and the groups (other) whose bits cannot rule out a link, among those that share a frequent shingle.

    ``asking`` has a row for each shingle of a set, ``columns`` one for each of a group. Both are dealt into blocks, and only
    what is found becomes a row.
    """
    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        asks = cell.column("asks").to_numpy(zero_copy_only=False)
        names, groups, sizes, leasts = (cell.column(c).to_numpy() for c in ("name", "group_id", "size", "least_size"))
        bits = np.unpackbits(cell.column("bits").combine_chunks().flatten().to_numpy().view(np.uint8).reshape(len(asks), -1), axis=1).astype(np.float32)
        common, held = bits[asks] @ bits[~asks].T, bits.sum(axis=1)
        size, other = sizes[asks][:, None], sizes[~asks][None, :]
        most = size - held[asks][:, None] + common
        most = np.where(other > 0, np.minimum(most, other - held[~asks] + common), most)
        union = np.where(other > 0, size + other - most, size)
        a, b = np.nonzero((100 * most >= percent * union) & (groups[asks][:, None] != groups[~asks]) & (size >= leasts[~asks]))
        return pa.table({"set_id": names[asks][a], "other": groups[~asks][b]})

    counts = _blocks(asking, "rows").join(_blocks(columns, "columns"), "token")

    def side(rows: DataFrame, asks: bool, name: str, group: str, length: Column, least: Column, bits: str) -> DataFrame:
        own, across = ("rows", "columns") if asks else ("columns", "rows")
        dealt = rows.join(counts, "token").select(
            "token", F.pmod(F.xxhash64(name), own).alias("own"), F.explode(F.sequence(F.lit(0), F.col(across) - 1)).alias("across"),
            F.lit(asks).alias("asks"), F.col(name).alias("name"), F.col(group).alias("group_id"), length.alias("size"), least.alias("least_size"), F.col(bits).alias("bits"))
        return dealt.withColumnsRenamed({"own": "row", "across": "column"} if asks else {"own": "column", "across": "row"})

    # A group of several sets has no size of its own: what its members' sizes allow is seen when it is opened.
    length = F.when(F.col("members") > 1, F.lit(0).cast("long")).otherwise(F.col("member_size"))
    cells = side(asking, True, "set_id", "group_id", F.col("n_shingles"), F.lit(0).cast("long"), "bits").unionByName(
        side(columns, False, "other", "other", length, F.col("least_size"), "group_bits"))
    return cells.groupBy("token", "row", "column").applyInArrow(compare, "set_id long, other long")


def group_links(opened: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of sets with members of the groups opened for them, one at most for each block of a group.

    Both sides are dealt into blocks of about ``CELL_SETS``, so no task holds a large group, and pairs never become rows.
    """
    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        asks, names = cell.column("asks").to_numpy(zero_copy_only=False), cell.column("set_id").to_numpy()
        lists = cell.column("tokens").combine_chunks()
        offsets, tokens = lists.offsets.to_numpy(), lists.values.to_numpy()
        found = [[tokens[offsets[i]:offsets[i + 1]] for i in np.flatnonzero(side)] for side in (asks, ~asks)]
        if not all(found):
            return pa.table({"a": names[:0], "b": names[:0]})
        shared, (a, b) = shared_counts(*found), ([len(s) for s in side] for side in found)
        links = 100 * shared.astype(np.int64) >= percent * (np.add.outer(a, b) - shared.astype(np.int64))
        linked_ones = links.any(axis=1)
        return pa.table({"a": names[asks][linked_ones], "b": names[~asks][links.argmax(axis=1)[linked_ones]]})

    blocks = opened.groupBy("other").agg(F.ceil(F.count("*") / CELL_SETS).alias("rows"), F.ceil(F.max("members") / CELL_SETS).alias("columns"))
    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), count)

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    asking = opened.select("set_id", "other").join(blocks, "other").select("set_id", "other", block("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("asks"))
    members = sets.select("set_id", F.col("group_id").alias("other")).join(blocks, "other").select(
        "set_id", "other", every("rows").alias("row"), block("columns").alias("column"), F.lit(False).alias("asks"))
    cells = asking.unionAll(members).join(sets.select("set_id", "tokens"), "set_id")
    return cells.groupBy("other", "row", "column").applyInArrow(compare, "a long, b long")


def grouped_rows(docs: DataFrame, percent: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and component of every row. Rows without words have a null component."""
    described = stored(describe_sets(docs), "shingle-sets")
    sets = stored(full_sets(docs, stored(possible_sets(described, first_hashes(docs), percent), "possible-sets")), "full-sets")
    links = stored(leader_links(sets, percent), "leader-links")
    groups = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "group_id"})
    grouped = sets.drop("lows").join(groups, "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    opened = opened_groups(grouped, percent)
    single = opened.where("members = 1").select(F.greatest("set_id", "member").alias("a"), F.least("set_id", "member").alias("b")).distinct()
    more = linked(single, sets, percent).unionAll(group_links(opened.where("members > 1"), grouped, percent))
    found = connected_components(links.unionAll(more)).withColumnRenamed("node", "set_id")
    return described.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def group_similar(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    ``component_id`` is the smallest doc_id that chains of links reach, the row's own included. Rows with equal
    shingle sets always link, whatever their ids; rows without words link with nothing. Null ids count only
    where a group has no other. Other columns are ignored.
    """
    rows = grouped_rows(docs, percent)
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows, with all their columns, less all but one row of each group.

    The row with the smallest doc_id stays, null ids last; the text's hash decides between texts with one id, and of
    rows that repeat both, one stays. Rows without words belong to no group and all stay.
    """
    rows = grouped_rows(docs, percent).where("component is not null")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    firsts = rows.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("members")).where("members > 1")
    fates = rows.join(firsts, "component").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), (place == F.col("first")).alias("stays"))
    fates = stored(fates.groupBy("_id", "_hash").agg(F.max("stays").alias("stays"), F.count("*").alias("copies")).where("not stays or copies > 1"), "dropped")
    repeated, flags = fates.where("stays"), place_flags(fates.select("_id"))

    def marked(texts: DataFrame, marks: DataFrame, how: str) -> DataFrame:
        return texts.join(marks, (F.xxhash64(texts["text"]) == marks["_hash"]) & texts["doc_id"].eqNullSafe(marks["_id"]), how)

    return (
        rows_by_flag(docs, flags, False).unionAll(marked(rows_by_flag(docs, flags, True), fates, "left_anti"))
        .unionAll(marked(rows_by_flag(docs, place_flags(repeated.select("_id")), True), repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
    )


def run_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The similarity group of every document."""
    return group_similar(table(spark, base_dir, "documents"))
