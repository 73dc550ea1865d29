"""What conversations share: a prefix tree of their turns, with totals of every subtree.

Conversations that begin with the same turns share the nodes of those turns,
so a model's work on a shared beginning can be kept and reused. The tree is
rolled up in bands of a fixed depth: each node adds its values only to its
ancestors in the same band. The tops of the bands then form a far flatter
tree, which is rolled up in the same way, and their finished totals go to the
nodes of the band above. A tree of depth 1,000,000 needs five such levels, and
no node is ever copied more than ``band`` times a level.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.ordering import with_global_position
from clickwise.session import fresh_path, ship_package

BAND = 16
# Ids that are joined to one string before they are hashed.
ID_RANGE = 4096
MANY = 10_000


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Columns conv_id, position (from 1), turn_key and bytes: every turn in its conversation's order.

    Turns are ordered by ``turn``, null first; turns of equal number by their
    content. A null role or text counts as empty. Rows without a conv_id are
    left out. Rows are sorted over all tasks together, so a conversation of any
    length is spread over several.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("turn_key"),
        F.octet_length(text).cast("long").alias("bytes"))
    placed = with_global_position(turns, ["conv_id", "turn", "turn_key"], "place")
    first = placed.groupBy(F.col("conv_id").alias("id")).agg(F.min("place").alias("first"))
    return placed.join(first, F.col("conv_id") == F.col("id")).select(
        "conv_id", (F.col("place") - F.col("first") + 1).alias("position"), "turn_key", "bytes")


def with_shared_openings(turns: DataFrame, group: int = 5, longest: int = 9) -> tuple[DataFrame, DataFrame]:
    """Give each conversation the opening turns of its group's first one: (turns, lengths).

    Conversation c takes the first h turns of conversation c - c % ``group``
    (all, if it has fewer; none, if it doesn't exist), then its own turns after
    its first h; h is the CRC-32 of c in decimal, modulo ``longest``.
    """
    own = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own_length")).select(
        "*", (F.col("conv_id") - F.col("conv_id") % group).alias("model"),
        (F.crc32(F.col("conv_id").cast("string").cast("binary")) % longest).alias("taken"))
    models = own.select(F.col("conv_id").alias("model"), F.col("own_length").alias("model_length"))
    lengths = own.join(models, "model", "left").select(
        "conv_id", "model", "taken", F.least("taken", F.coalesce("model_length", F.lit(0))).alias("opening"),
        F.greatest(F.col("own_length") - F.col("taken"), F.lit(0)).alias("rest"))
    openings = turns.filter(F.col("position") < longest).withColumnRenamed("conv_id", "model").join(
        lengths.select("conv_id", "model", "taken"), "model").filter("position <= taken").select(*turns.columns)
    rests = turns.join(lengths.select("conv_id", "taken", "opening"), "conv_id").filter("position > taken").select(
        "conv_id", (F.col("opening") + F.col("position") - F.col("taken")).alias("position"), "turn_key", "bytes")
    return openings.unionByName(rests), lengths.select("conv_id", (F.col("opening") + F.col("rest")).alias("length"))


def _paths(turns: DataFrame, lengths: DataFrame, band: int, root: str) -> DataFrame:
    """Each conversation's nodes: member, depth, conv_id (the node's smallest member), n_convs, bytes, ends, n_ends.

    A node is known by a 128-bit hash of its turns and their positions. The
    hashes of a conversation's turns are combined within bands first and over
    its bands afterwards.
    """
    hashes = [F.xxhash64(F.lit(salt), "position", "turn_key").alias(name) for salt, name in ((1, "x"), (2, "y"))]
    turns = _written(turns.select("conv_id", F.col("position").alias("depth"), "bytes", F.floor(F.col("position") / band).alias("band"), *hashes),
                     f"{root}/turns")
    before = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = turns.groupBy("conv_id", "band").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).select(
        "conv_id", "band", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "xy"])
    within = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    steps = turns.select("conv_id", "band", "depth", "bytes", *[F.bit_xor(c).over(within).alias(c) for c in "xy"]).join(
        bands, ["conv_id", "band"]).select("conv_id", "depth", "bytes", *[F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "xy"])
    top = lengths.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "bytes", "x", "y")])
    steps = _written(steps.unionByName(top).join(lengths, "conv_id").select(
        F.col("conv_id").alias("member"), "depth", "bytes", "x", "y", (F.col("depth") == F.col("length")).alias("ends")), f"{root}/steps")
    key = ["depth", "x", "y"]
    nodes = _written(steps.groupBy(*key).agg(
        F.min("member").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends")), f"{root}/shared")
    # Fewer than MANY nodes can hold more than 1 / MANY of all steps each, so those fit a broadcast.
    busy = F.col("n_convs") > steps.count() / MANY
    common = F.broadcast(nodes.filter(busy))
    rest = steps.join(common, key, "left_anti").join(nodes.filter(~busy), key)
    return steps.join(common, key).unionByName(rest).drop("x", "y")


def subtree_sums(paths: DataFrame, values: list[str], band: int = BAND) -> DataFrame:
    """Columns conv_id, depth and ``values``, summed over each node's subtree, the node included.

    ``paths``: member, depth, conv_id and the values of the node, for every
    conversation's nodes. A node is the pair (conv_id, depth).
    """
    spark, root = paths.sparkSession, fresh_path(paths.sparkSession, "subtree-sums")

    def add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("conv_id", "depth").agg(*[F.sum(v).alias(v) for v in values])

    def level(paths: DataFrame, number: int) -> DataFrame:
        # At most ``band`` nodes of one conversation meet in a row.
        bands = _written(paths.groupBy("member", F.floor(F.col("depth") / band).alias("band")).agg(
            F.array_sort(F.collect_list(F.struct("depth", "conv_id", *values))).alias("nodes")), f"{root}/{number}/bands")
        own = bands.select("member", "nodes", F.explode("nodes").alias("node")).filter("node.conv_id = member")
        above = F.explode(F.filter("nodes", lambda a: a["depth"] <= F.col("node.depth"))).alias("above")
        local = _written(add_up(own.select(above, "node").select("above.conv_id", "above.depth", *[f"node.{v}" for v in values])),
                         f"{root}/{number}/local")
        if (bands.agg(F.max("band")).first()[0] or 0) == 0:
            return local
        # Only a node's own conversation carries its values, so no node's key is hot here.
        tops = paths.filter(F.col("depth") % band == 0).select("member", "conv_id", "depth").join(
            local.withColumnRenamed("conv_id", "member"), ["member", "depth"], "left").select(
            "member", "conv_id", (F.col("depth") / band).cast("long").alias("depth"), *values)
        totals = _written(level(tops, number + 1), f"{root}/{number}/tops")
        # A finished top adds its total to the nodes above it in the band before.
        passed = totals.filter("depth > 0").select(F.col("conv_id").alias("member"), (F.col("depth") - 1).alias("band"), *values).join(
            bands.select("member", "band", F.col("nodes").alias("above")), ["member", "band"])
        return add_up(local.unionByName(passed.select(F.explode("above").alias("above"), *values).select(
            "above.conv_id", "above.depth", *values)))

    return level(paths, 0)


def _hashes_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's member ids in ascending order, joined by commas.

    Ids are joined in ranges first. One pass over sorted ranges then feeds the
    hash piece by piece, so a node with very many members needs no memory.
    """
    pieces = ends.groupBy("conv_id", "depth", F.expr(f"member div {ID_RANGE}").alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        node = state = None
        for batch in batches:
            done = []
            for conv_id, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids"))):
                if (conv_id, depth) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                             ["conv_id", "depth", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "ends_sha256": [state.hexdigest()]})

    ship_package(ends.sparkSession)
    return pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range").select(
        "conv_id", "depth", "ids").mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, lengths: DataFrame, band: int = BAND) -> DataFrame:
    """One row per node of the prefix tree of conversations.

    ``turns``: conv_id, position (from 1 without gaps), turn_key (equal for
    equal turns), bytes. ``lengths``: conv_id, length, for every conversation,
    those without turns included. Returns conv_id (the smallest that begins
    with the node's turns), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (nodes without children in the subtree), saved_tokens
    (bytes that need no second reading in the subtree) and ends_sha256 (hash of
    the ids of conversations that end here). Without conversations there are
    no rows.
    """
    root = fresh_path(turns.sparkSession, "conversation-trie")
    paths = _written(_paths(turns, lengths, band, root), f"{root}/paths")
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("long")
    sums = subtree_sums(paths.select("member", "depth", "conv_id", leaf.alias("n_leaves"), (
        (F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"], band)
    known = paths.filter("member = conv_id").select("conv_id", "depth", "n_convs", F.lit(None).cast("long").alias("parent_conv_id"))
    above = paths.select(F.col("member").alias("conv_id"), F.col("depth") + 1, F.lit(None).cast("long"), "conv_id")
    nodes = _written(known.union(above).groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs")).filter("n_convs is not null"), f"{root}/nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    ends, key = _hashes_of_ids(paths.filter("ends").select("conv_id", "depth", "member")), ["conv_id", "depth"]
    return nodes.join(sums, key).join(children, key, "left").join(ends, key, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
