"""The tree of shared beginnings of a set of rebuilt conversations.

A rebuilt conversation is the head of one stored conversation and the tail of
another. Its text is never put together. Every turn has a content address (a
SHA-256 digest), and a sequence of turns has a fingerprint, the sum of its turns'
numbers times powers of a base. Fingerprints compose: the one of a rebuilt
beginning follows from those of two stored beginnings by shifting and adding.

Conversations with the same fingerprint at a depth share a node. The addresses
of their last turns are compared for every node; should different turns ever
meet, all fingerprints are taken again with other numbers.

Figures of whole subtrees need no walk over the tree. Along a conversation, the
nodes of which it is the smallest member are the last ones of its path, so each
conversation adds what it owns to the nodes it passes.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import saved

PRIME = 2**31 - 1
BASE = 1_103_515_245
LANES = 4
# A conversation's head comes from the first one of its hundred and has fewer turns than HEADS.
FAMILY = 100
HEADS = 6
# Conversation ids that are joined into one text before they are hashed.
IDS_PER_CHUNK = 1000

NODE = ["depth", "f0", "f1"]
SUMS = [f"s{lane}" for lane in range(LANES)]


def power(exponent: Column) -> Column:
    """BASE ** exponent modulo PRIME, by repeated squaring."""
    squares = F.array(*[F.lit(pow(BASE, 1 << bit, PRIME)).cast("long") for bit in range(40)])
    start = F.struct(F.lit(1).cast("long").alias("product"), exponent.cast("long").alias("rest"))

    def step(state: Column, square: Column) -> Column:
        product = F.when(state["rest"] % 2 == 1, state["product"] * square % PRIME).otherwise(state["product"])
        return F.struct(product.alias("product"), F.shiftright(state["rest"], 1).alias("rest"))

    return F.aggregate(squares, start, step, lambda state: state["product"])


def numbered_turns(conversations: DataFrame, salt: int) -> DataFrame:
    """Each turn's ``pos`` in its conversation, with figures of the beginning that it ends.

    Those are ``s0`` to ``s3`` (the fingerprint's parts) and ``upto`` (code
    points). ``ref`` is the turn's content address. All turns are sorted in
    ranges, and beginnings are composed where a conversation goes on in the
    next range, so one of any length is never a single task's work.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    address = F.unhex(F.sha2(F.concat(F.length(role), F.lit(" "), role, text).cast("binary"), 256))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", address.alias("ref"), F.length(text).cast("long").alias("chars"))
    placed = saved(turns.orderBy("conv_id", F.asc_nulls_first("turn"), "ref").withColumn("place", F.monotonically_increasing_id()))
    # The place holds the range's number above 33 bits.
    own = Window.partitionBy("conv_id", "range").orderBy("place")
    number = {f"x{lane}": F.pmod(F.xxhash64("ref", F.lit(salt), F.lit(lane)), F.lit(PRIME)) for lane in range(LANES)}
    local = placed.withColumn("range", F.shiftright("place", 33)).withColumn("pos", F.row_number().over(own).cast("long")).withColumn("power", power(F.col("pos")))
    local = local.withColumns(number).withColumns({f"s{lane}": F.sum(F.col(f"x{lane}") * F.col("power") % PRIME).over(own) % PRIME for lane in range(LANES)} | {"upto": F.sum("chars").over(own)})
    local = saved(local)
    pieces = local.groupBy("conv_id", "range").agg(F.max("pos").alias("n"), F.max("upto").alias("upto"), *[F.max_by(s, "pos").alias(s) for s in SUMS])
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    later = pieces.withColumn("pos_before", F.sum("n").over(before))
    later = later.withColumns({f"{s}_before": F.sum(F.col(s) * power(F.coalesce("pos_before", F.lit(0))) % PRIME).over(before) % PRIME for s in SUMS} | {"upto_before": F.sum("upto").over(before)})
    # A range has at most one conversation that began in an earlier one.
    later = later.where("pos_before IS NOT NULL").select("conv_id", "range", "pos_before", "upto_before", *[f"{s}_before" for s in SUMS])
    joined = local.join(F.broadcast(later), ["conv_id", "range"], "left")
    shift = F.when(F.col("pos_before").isNull(), F.lit(1).cast("long")).otherwise(power(F.col("pos_before")))
    moved = joined.withColumn("shift", shift)
    whole = [F.pmod(F.col(s) * F.col("shift") + F.coalesce(f"{s}_before", F.lit(0)), F.lit(PRIME)).alias(s) for s in SUMS]
    return moved.select("conv_id", (F.col("pos") + F.coalesce("pos_before", F.lit(0))).alias("pos"), "ref", "chars", (F.col("upto") + F.coalesce("upto_before", F.lit(0))).alias("upto"), *whole)


def rebuilt_beginnings(turns: DataFrame) -> DataFrame:
    """One row per beginning of each rebuilt conversation, the empty one included.

    ``conv_id``, ``depth``, ``f0`` and ``f1`` (the fingerprint), ``ref`` (the
    last turn's address), ``before`` and ``upto`` (code points up to the turn
    before and up to this one) and, of the whole rebuilt conversation,
    ``depth_all`` and ``upto_all``.
    """
    part = F.struct("pos", "ref", "chars", "upto", *SUMS)
    whole = turns.groupBy("conv_id").agg(F.max("pos").alias("n"), F.max("upto").alias("chars_all"), F.array_sort(F.collect_list(F.when(F.col("pos") < HEADS, part))).alias("own"))
    base = whole.where(F.col("conv_id") % FAMILY == 0).select(F.col("conv_id").alias("base"), F.col("own").alias("heads"))
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % HEADS
    joints = whole.withColumns({"base": F.col("conv_id") - F.col("conv_id") % FAMILY, "head": head}).join(base, "base", "left")
    joints = joints.withColumn("heads", F.slice(F.coalesce("heads", F.array().cast(joints.schema["own"].dataType)), F.lit(1), F.col("head").cast("int")))
    joints = joints.withColumn("n_head", F.size("heads").cast("long"))
    # Figures where the head ends, and where the tail begins in the conversation that gives it.
    joints = joints.withColumns({"ends": F.get("heads", F.col("n_head").cast("int") - 1), "cut": F.get("own", F.col("head").cast("int") - 1)})
    tail = F.col("n") > F.col("head")
    rest = F.when(tail, F.col("chars_all") - F.coalesce("cut.upto", F.lit(0))).otherwise(0)
    joints = joints.withColumns({"depth_all": F.col("n_head") + F.greatest(F.col("n") - F.col("head"), F.lit(0)), "upto_all": F.coalesce("ends.upto", F.lit(0)) + rest})
    joints = saved(joints.select("conv_id", "head", "heads", "n_head", "ends", "cut", "depth_all", "upto_all"))

    def packed(sums: list[Column]) -> list[Column]:
        return [(sums[2 * i] * 2**31 + sums[2 * i + 1]).alias(f"f{i}") for i in range(LANES // 2)]

    always = ["conv_id", "depth_all", "upto_all"]
    zero = F.lit(0).cast("long")
    roots = joints.select(*always, zero.alias("depth"), *packed([zero] * LANES), F.lit(b"").alias("ref"), zero.alias("before"), zero.alias("upto"))
    heads = joints.select(*always, F.explode("heads").alias("h")).select(
        *always, F.col("h.pos").alias("depth"), *packed([F.col(f"h.{s}") for s in SUMS]), "h.ref", (F.col("h.upto") - F.col("h.chars")).alias("before"), "h.upto"
    )
    tails = turns.join(joints.drop("heads"), "conv_id").where("pos > head")
    back = F.get(F.array(*[F.lit(pow(BASE, -by, PRIME)).cast("long") for by in range(HEADS)]), (F.col("head") - F.col("n_head")).cast("int"))
    tails = tails.withColumn("back", back)
    sums = [F.pmod(F.coalesce(f"ends.{s}", F.lit(0)) + F.pmod(F.col(s) - F.coalesce(f"cut.{s}", F.lit(0)), F.lit(PRIME)) * F.col("back"), F.lit(PRIME)) for s in SUMS]
    upto = F.coalesce("ends.upto", F.lit(0)) + F.col("upto") - F.coalesce("cut.upto", F.lit(0))
    tails = tails.select(*always, (F.col("pos") - F.col("head") + F.col("n_head")).alias("depth"), *packed(sums), "ref", (upto - F.col("chars")).alias("before"), upto.alias("upto"))
    return roots.unionByName(heads).unionByName(tails)


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` values, ascending and joined by commas.

    Ids are sorted in ranges and joined to long chunks first; then one task
    reads a node's chunks in order and holds one at a time.
    """
    in_order = saved(ends.select(*NODE, "conv_id")).repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")

    def runs(batches: Iterator[pa.RecordBatch], value: str) -> Iterator[tuple[tuple, Iterator]]:
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in (*NODE, value, "conv_id")], strict=True))
        return itertools.groupby(rows, lambda row: row[:3])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for node, rows in runs(batches, "conv_id"):
            while ids := [row[3] for row in itertools.islice(rows, IDS_PER_CHUNK)]:
                yield *node, ids[0], ",".join(map(str, ids))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for node, rows in runs(batches, "ids"):
            digest, comma = hashlib.sha256(), b""
            for row in rows:
                digest.update(comma + row[3].encode())
                comma = b","
            yield *node, digest.hexdigest()

    def batched(rows_of: Callable, names: list[str]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in itertools.batched(rows_of(batches), IDS_PER_CHUNK):
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)

        return run

    joined = in_order.mapInArrow(batched(chunks, [*NODE, "conv_id", "ids"]), "depth long, f0 long, f1 long, conv_id long, ids string")
    by_node = joined.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return by_node.mapInArrow(batched(digests, [*NODE, "ends_sha256"]), "depth long, f0 long, f1 long, ends_sha256 string")


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go
    by ``turn``, null first; those that share one go by content. Conversation c
    is rebuilt as the first h turns of conversation c - c % 100, then its own
    turns after its first h, where h is the CRC-32 of its id modulo 6. A null
    role or text counts as empty, and rows without ``conv_id`` are left out.

    Returns ``conv_id`` (the smallest that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children below it, itself included), ``saved_tokens`` (code points
    that needn't be stored again, summed over the subtree) and ``ends_sha256``
    (of the ids that end here). An empty table gives no rows. Other columns are
    ignored.
    """
    known = conversations.where("conv_id IS NOT NULL")
    for salt in itertools.count():
        rows = saved(rebuilt_beginnings(numbered_turns(known, salt)))
        nodes = saved(
            rows.groupBy(*NODE).agg(
                F.min("conv_id").alias("first"), F.min("before").alias("before"), F.count("*").alias("n_convs"),
                F.count_if(F.col("depth") == F.col("depth_all")).alias("n_ends"), F.min("ref").alias("low"), F.max("ref").alias("high"),
            )
        )
        if nodes.where("low != high").isEmpty():
            break
    # The shallowest node that a conversation is the smallest member of; so it is of all below on its path.
    owned = nodes.groupBy(F.col("first").alias("conv_id")).agg(F.min("depth").alias("branch"), F.min("before").alias("reach"), F.bool_or(F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaf"))
    passed = saved(rows.join(owned, "conv_id", "left"))
    found = passed.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if((F.col("branch") <= F.col("depth") + 1) & (F.col("depth") < F.col("depth_all"))).alias("n_children"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.greatest(F.coalesce("reach", "upto_all") - F.col("before"), F.lit(0))).alias("saved_tokens"),
    )
    top = nodes.where("depth = 0").select("first").scalar()
    forks = passed.where("depth = branch - 1 AND depth > 0").select(*NODE, F.col("conv_id").alias("child"))
    parents = forks.join(nodes.select(*NODE, "first"), NODE).select("child", F.col("first").alias("fork"))
    branches = owned.select(F.col("conv_id").alias("child"), "branch")
    digests = id_digests(passed.where("depth = depth_all"))
    result = found.join(digests, NODE, "left").join(branches, F.col("conv_id") == F.col("child")).drop("child").join(parents, F.col("conv_id") == F.col("child"), "left")
    parent = F.when(F.col("depth") == 0, None).when(F.col("depth") == 1, top).when(F.col("depth") == F.col("branch"), F.col("fork")).otherwise(F.col("conv_id"))
    return result.select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
