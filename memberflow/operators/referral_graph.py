"""The referral graph: chain depth, cycles, families and downline sizes.

A member m points to r when ``m.referred_by = r.member_id`` for an
existing member r (0, NULL and unknown ids give no edge; a self-referral
is an edge to itself).  Every member has at most one outgoing edge, so the
graph is a forest whose roots may be replaced by cycles.

All walks use pointer jumping: each round joins the node table with
itself on the current pointer, so a chain of length d is resolved in about
log2(d) rounds rather than d.  Every round is written to a fresh folder under
the session's shared checkpoint folder and read back, which keeps the plans
short and lets a lost executor recompute one round instead of the whole
walk.  Subtree sizes and heights
use binary lifting: every member adds itself to the log-many ancestor
ranges that cover its path, and the ranges are pushed down level by level.
Member ids are assumed unique, as in the member export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.session import materialize, shared_root


def _ckpt(df: DataFrame) -> DataFrame:
    return materialize(df, "referral-graph")


def referral_edges(members: DataFrame) -> DataFrame:
    """``id, parent``: every member with its referrer if that referrer exists."""
    ids = members.select(F.col("member_id").alias("_pid"))
    named = F.coalesce(F.col("referred_by") != 0, F.lit(False))
    resolved = members.where(named).join(ids, F.col("referred_by") == F.col("_pid"), "left")
    # Members without referrer, more than half of all, skip the join.
    return resolved.select(F.col("member_id").alias("id"), F.col("_pid").alias("parent")).unionByName(
        members.where(~named).select(F.col("member_id").alias("id"), F.lit(None).cast("long").alias("parent"))
    )


def walk_to_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from every node.

    Returns ``id, ptr, dist, root, done``: for nodes whose walk ends at a
    node without parent, ``done`` is true, ``root`` that node and ``dist``
    the number of edges walked; for nodes whose walk enters a cycle
    ``done`` is false.  Each round moves every unfinished pointer to its
    target's pointer; the walk stops after a round that finishes no node,
    which happens only when all unfinished nodes lead into cycles.
    """
    shared_root(nodes.sparkSession)
    p = F.col("parent")
    state = _ckpt(nodes.select(
        "id",
        p.alias("ptr"),
        F.when(p.isNull(), 0).otherwise(1).cast("long").alias("dist"),
        F.when(p.isNull(), F.col("id")).alias("root"),
        p.isNull().alias("done"),
    ))
    finished = state.where("done").count()
    while True:
        active = state.where(~F.col("done"))
        target = state.select(
            F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"),
            F.col("root").alias("t_root"), F.col("done").alias("t_done"),
        )
        stepped = active.join(target, F.col("ptr") == F.col("t_id")).select(
            "id",
            F.when(F.col("t_done"), F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(F.col("t_done"), F.col("t_root")).alias("root"),
            F.col("t_done").alias("done"),
        )
        state = _ckpt(state.where("done").unionByName(stepped))
        now = state.where("done").count()
        if now == finished:
            return state
        finished = now


def referral_chain_depth(members: DataFrame) -> DataFrame:
    """Per member: hops to the first member of its chain, that member, and whether it loops."""
    walked = walk_to_roots(referral_edges(members))
    return walked.select(
        F.col("id").alias("member_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("root")).alias("root_id"),
        (~F.col("done")).alias("in_cycle"),
    )


def _cycle_structure(nodes: DataFrame, walked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For nodes that lead into cycles: (every such node with the cycle node it reaches,
    the cycle nodes with ``cycle_id`` = smallest id on the cycle).

    Pointers are doubled until the set of pointed-at nodes stops shrinking;
    that set is then exactly the nodes on cycles.
    """
    looping = walked.where(~F.col("done")).select("id")
    bound = _ckpt(nodes.join(looping, "id").select("id", F.col("parent").alias("ptr")))
    seen = bound.select("ptr").distinct().count()
    while True:
        nxt = bound.select(F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"))
        bound = _ckpt(bound.join(nxt, F.col("ptr") == F.col("t_id")).select("id", F.col("t_ptr").alias("ptr")))
        now = bound.select("ptr").distinct().count()
        if now == seen:
            break
        seen = now
    on_cycle = bound.select(F.col("ptr").alias("id")).distinct()
    # Smallest id on each cycle: windows of doubling length along the cycle.
    state = _ckpt(nodes.join(on_cycle, "id").select("id", F.col("parent").alias("nxt"), F.col("id").alias("m")))
    while True:
        t = state.select(F.col("id").alias("t_id"), F.col("nxt").alias("t_nxt"), F.col("m").alias("t_m"))
        new = _ckpt(state.join(t, F.col("nxt") == F.col("t_id")).select(
            "id", F.col("t_nxt").alias("nxt"), F.least("m", "t_m").alias("m"), (F.col("t_m") < F.col("m")).alias("_chg")
        ))
        changed = new.where("_chg").count()
        state = new.drop("_chg")
        if changed == 0:
            break
    cycles = state.select("id", F.col("m").alias("cycle_id"))
    reach = bound.join(cycles.select(F.col("id").alias("ptr"), "cycle_id"), "ptr").select("id", "cycle_id")
    return reach, cycles


def referral_cycles(members: DataFrame) -> DataFrame:
    """Members on a referral loop, with the loop's smallest id and its size."""
    nodes = _ckpt(referral_edges(members))
    walked = walk_to_roots(nodes)
    _, cycles = _cycle_structure(nodes, walked)
    sizes = cycles.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("cycle_size"))
    return cycles.join(sizes, "cycle_id").select(F.col("id").alias("member_id"), "cycle_id", "cycle_size")


def referral_communities(members: DataFrame) -> DataFrame:
    """Referral families: connected groups when links are taken in both directions.

    A family is a root with everything that leads to it, or a cycle with
    everything that leads into it; its id is its smallest member id.
    """
    nodes = _ckpt(referral_edges(members))
    walked = walk_to_roots(nodes)
    reach, _ = _cycle_structure(nodes, walked)
    keyed = walked.join(reach, "id", "left").select(
        "id", F.coalesce(F.col("root"), F.col("cycle_id")).alias("_family")
    )
    stats = keyed.groupBy("_family").agg(
        F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return keyed.join(stats, "_family").select(F.col("id").alias("member_id"), "group_id", "group_size")


def _subtree_totals(forest: DataFrame, depth: DataFrame) -> DataFrame:
    """Per node of a forest: proper descendants and the deepest descendant's depth.

    ``forest``: ``id, parent`` without cycles; ``depth``: ``id, dist``.
    Binary lifting: jump tables J_k (the 2^k-th ancestor) are built by
    squaring; each node then marks the O(log depth) aligned ancestor ranges
    that make up its path to the root, and marks on a range of length 2^k
    are pushed down to its two halves until every mark sits on one node.
    """
    jumps = [_ckpt(forest.select("id", F.col("parent").alias("up")).where(F.col("up").isNotNull()))]
    max_depth = depth.agg(F.max("dist")).first()[0] or 0
    while (1 << len(jumps)) <= max_depth:
        j = jumps[-1]
        t = j.select(F.col("id").alias("t_id"), F.col("up").alias("t_up"))
        jumps.append(_ckpt(j.join(t, F.col("up") == F.col("t_id")).select("id", F.col("t_up").alias("up"))))
    top = len(jumps) - 1
    cursor = _ckpt(forest.join(depth, "id").where(F.col("dist") >= 1).select(
        F.col("parent").alias("cur"), F.col("dist").alias("rem"), F.col("dist").alias("d")
    ))
    marks = {}
    for k in range(top, -1, -1):
        size = 1 << k
        hit = cursor.where(F.col("rem") >= size)
        marks[k] = hit.groupBy(F.col("cur").alias("id")).agg(
            F.count(F.lit(1)).alias("cnt"), F.max("d").alias("mx")
        )
        if k > 0:
            moved = hit.join(jumps[k].withColumnRenamed("id", "cur"), "cur").select(
                F.col("up").alias("cur"), (F.col("rem") - size).alias("rem"), "d"
            )
            cursor = _ckpt(cursor.where(F.col("rem") < size).unionByName(moved))
    pushed = _ckpt(marks[top])
    for k in range(top, 0, -1):
        half = jumps[k - 1].withColumnRenamed("id", "_from")
        second = pushed.join(half, F.col("id") == F.col("_from")).select(F.col("up").alias("id"), "cnt", "mx")
        pushed = _ckpt(
            pushed.unionByName(second).unionByName(marks[k - 1])
            .groupBy("id").agg(F.sum("cnt").alias("cnt"), F.max("mx").alias("mx"))
        )
    return pushed.select("id", F.col("cnt").cast("long").alias("downline"), F.col("mx").alias("deepest"))


def _range_max_table(on: DataFrame) -> DataFrame:
    """Sparse table over cycle positions: ``cycle_id, k, p, m`` = max ``w`` at positions p .. p+2^k-1.

    Level k is built from level k-1 by a join on (cycle, position), so no
    task ever holds a whole cycle.
    """
    level = _ckpt(on.select("cycle_id", F.lit(0).alias("k"), F.col("s").alias("p"), F.col("w").alias("m")))
    levels = [level]
    longest = on.agg(F.max("L")).first()[0] or 1
    k = 1
    while (1 << k) <= longest:
        half = 1 << (k - 1)
        shifted = level.select("cycle_id", (F.col("p") - half).alias("p"), F.col("m").alias("_m2"))
        level = _ckpt(level.join(shifted, ["cycle_id", "p"], "left").select(
            "cycle_id", F.lit(k).alias("k"), "p", F.greatest("m", F.coalesce("_m2", "m")).alias("m")
        ))
        levels.append(level)
        k += 1
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def _range_max(on: DataFrame, table: DataFrame, start, end, name: str) -> DataFrame:
    """Per row: max ``w`` over cycle positions [start, end), from two overlapping table windows."""
    length = end - start
    rows = on.select("id", "cycle_id", start.alias("_a"), end.alias("_b"), length.alias("_len")).where(F.col("_len") > 0)
    rows = rows.withColumn("_k", (F.length(F.bin("_len")) - 1).cast("int"))
    rows = rows.withColumn("_b2", F.col("_b") - F.pow(F.lit(2), F.col("_k")).cast("long"))
    t1 = table.select("cycle_id", F.col("k").alias("_k"), F.col("p").alias("_a"), F.col("m").alias("_m1"))
    t2 = table.select("cycle_id", F.col("k").alias("_k"), F.col("p").alias("_b2"), F.col("m").alias("_m2"))
    return rows.join(t1, ["cycle_id", "_k", "_a"]).join(t2, ["cycle_id", "_k", "_b2"]).select(
        "id", F.greatest("_m1", "_m2").alias(name)
    )


def referral_downline_size(members: DataFrame) -> DataFrame:
    """Per member with direct referrals: direct, total downline and levels below it.

    Members on a cycle reach each other, so a cycle member's downline is
    the rest of its cycle plus everything leading into the cycle, and its
    levels come from the longest tail entering the cycle plus the steps
    around the cycle to it (range maxima over cycle positions, looked up
    in a sparse table, so a long cycle is spread over many tasks).
    """
    nodes = _ckpt(referral_edges(members))
    walked = walk_to_roots(nodes)
    _, cycles = _cycle_structure(nodes, walked)
    cyc = cycles.select("id", "cycle_id")
    forest = _ckpt(nodes.join(cyc.select("id", F.lit(True).alias("_oc")), "id", "left").select(
        "id", F.when(F.col("_oc").isNull(), F.col("parent")).alias("parent")
    ))
    depth = walk_to_roots(forest).select("id", "dist")
    totals = _subtree_totals(forest, depth)
    tree = depth.join(totals, "id", "left").select(
        "id", F.coalesce("downline", F.lit(0)).alias("downline"),
        F.greatest(F.coalesce(F.col("deepest") - F.col("dist"), F.lit(0)), F.lit(0)).alias("levels"),
    )
    # Cycle members: positions s = steps to the cycle's smallest id.
    broken = nodes.join(cyc, "id").select(
        "id", F.when(F.col("id") == F.col("cycle_id"), F.lit(None)).otherwise(F.col("parent")).alias("parent")
    )
    pos = walk_to_roots(broken).select("id", F.col("dist").alias("s"))
    per_cycle = cyc.join(tree, "id").groupBy("cycle_id").agg(
        F.count(F.lit(1)).alias("L"), F.sum("downline").alias("tails")
    )
    on = _ckpt(cyc.join(pos, "id").join(tree, "id").join(per_cycle, "cycle_id").select(
        "id", "cycle_id", "s", "L", "tails", (F.col("levels") + F.col("s")).alias("w")
    ))
    table = _range_max_table(on)
    suffix = _range_max(on, table, F.col("s"), F.col("L"), "_suf")
    prefix = _range_max(on, table, F.lit(0), F.col("s"), "_pre")
    cycle_rows = on.join(suffix, "id").join(prefix, "id", "left").select(
        "id",
        (F.col("L") - 1 + F.col("tails")).alias("downline"),
        (F.greatest("_suf", F.coalesce(F.col("_pre") + F.col("L"), F.col("_suf"))) - F.col("s")).alias("levels"),
    )
    final = tree.join(cyc.select("id"), "id", "left_anti").unionByName(cycle_rows)
    direct = nodes.where(F.col("parent").isNotNull() & (F.col("parent") != F.col("id"))).groupBy(
        F.col("parent").alias("id")
    ).agg(F.count(F.lit(1)).alias("direct"))
    return direct.join(final, "id").select(
        F.col("id").alias("member_id"), F.col("direct").cast("long").alias("direct"),
        F.col("downline").cast("long").alias("downline"), F.col("levels").cast("int").alias("levels"),
    )
