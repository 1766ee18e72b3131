"""Walking a parent-child table: depth, reachability and level order.

Following parents one level per join would take as many jobs as the tree
is deep. Pointer jumping doubles the distance covered in every round
instead, so a line of several hundred levels resolves in a handful of
rounds. Each round plans two doubling self-joins of the node table,
written as Parquet to a run folder under the shared folder and read back,
which cuts the lineage. The number of rows
still moving is observed while the round is written, so no extra job is
needed to decide whether to stop.

Each node carries the steps walked so far, from just below its current
ancestor pointer down to itself, as one binary key. A step is the node's
rank among its siblings (by sibling position, then node id), written as a
length byte followed by the rank in big-endian bytes: usually two bytes, and
byte order of the concatenation equals step-by-step order. When the walk ends at a root the key is
the full path from the root, which also orders the level listing. A walk
that comes back to its own node, or grows longer than the number of
nodes, has revisited a node: a cycle.

A node is *reached* when following parents ends at a root (NULL parent).
Otherwise the walk arrives at a parent that is no node (``missing_parent``)
or comes back to a node it has passed (``cycle``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from sluice.operators.ordering import rank_within_groups
from sluice.plans.workspace import new_run_dir, remove_own_folder

ROOT, MISSING, CYCLE = "root", "missing_parent", "cycle"


def _save(df: DataFrame, folder: str) -> tuple[DataFrame, int, int]:
    """Write one round, counting all rows and those whose walk continues; read it back."""
    obs = Observation("tree_walk_round")
    active = F.count(F.when(F.col("ptr").isNotNull(), 1)).alias("active")
    df.observe(obs, active, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(folder)
    got = obs.get
    return df.sparkSession.read.parquet(folder), int(got["active"]), int(got["rows"])


# Doubling steps planned into one written round: 2 covers four times the distance per job.
STEPS_PER_ROUND = 2


def _jump(state: DataFrame, total: int) -> DataFrame:
    """One doubling step: every moving node takes over its pointer target's walk."""
    s, t = state.alias("s"), state.alias("t")
    moving = F.col("s.ptr").isNotNull()
    dist = F.when(moving, F.col("s.dist") + F.col("t.dist")).otherwise(F.col("s.dist"))
    new_term = F.when(moving, F.col("t.term")).otherwise(F.col("s.term"))
    # back at itself, or longer than any simple path: the walk loops
    looped = new_term.isNull() & ((F.col("t.ptr") == F.col("s.n")) | (dist > F.lit(total)))
    return s.join(t, F.col("s.ptr") == F.col("t.n"), "left").select(
        F.col("s.n").alias("n"),
        F.when(looped, F.lit(CYCLE)).otherwise(new_term).alias("term"),
        F.when(moving & F.col("t.term").isNull() & ~looped, F.col("t.ptr")).alias("ptr"),
        dist.alias("dist"),
        # a looping walk keeps no key, so its key stops growing
        F.when(looped, F.lit(None)).when(moving, F.concat(F.col("t.key"), F.col("s.key")))
        .otherwise(F.col("s.key")).alias("key"),
    )


def _step_key(rank):
    """Prefix-free, order-preserving bytes of a positive rank: length byte, then big-endian."""
    digits = F.hex(rank.cast("bigint"))
    even = F.lpad(digits, (F.ceil(F.length(digits) / 2) * 2).cast("int"), "0")
    length = F.lpad(F.hex((F.length(even) / 2).cast("int")), 2, "0")
    return F.unhex(F.concat(length, even))


def walk(nodes: DataFrame, node: str = "node_id", parent: str = "parent_id",
         order: str = "sibling_pos", with_keys: bool = True) -> DataFrame:
    """One row per node: ``node_id``, ``status``, ``depth`` and ``path_key``.

    ``status`` is ``root`` for reached nodes, else ``missing_parent`` or
    ``cycle``; ``depth`` (roots 0) is set for reached nodes only, and so is
    ``path_key`` (binary, ordered like the path of ``(order, node)`` steps
    from the root) when ``with_keys`` is set.
    """
    if with_keys:
        ranked = rank_within_groups(nodes.select(node, parent, order), [parent], [order, node], "__sib")
        key = _step_key(F.col("__sib"))
    else:
        ranked = nodes.select(node, parent)
        key = F.lit(None).cast("binary")
    base = ranked.select(F.col(node).alias("n"), F.col(parent).alias("p"), key.alias("key"))
    ids = base.select(F.col("n").alias("m"))
    term = F.when(F.col("p").isNull(), F.lit(ROOT)).when(F.col("m").isNull(), F.lit(MISSING))
    start = base.join(ids, base.p == ids.m, "left").select(
        "n", term.alias("term"), F.when(term.isNull(), F.col("p")).alias("ptr"),
        F.lit(1).cast("bigint").alias("dist"), "key",
    )
    folder = new_run_dir(nodes.sparkSession, "tree_walk")
    state, active, total = _save(start, f"{folder}/round=0")
    rnd = 0
    while active > 0:
        rnd += 1
        nxt = state
        for _ in range(STEPS_PER_ROUND):
            nxt = _jump(nxt, total)
        state, active, _ = _save(nxt, f"{folder}/round={rnd}")
        # the previous round was only input to this one
        remove_own_folder(nodes.sparkSession, f"{folder}/round={rnd - 1}")
    reached = F.col("term") == ROOT
    return state.select(
        F.col("n").alias(node),
        F.col("term").alias("status"),
        F.when(reached, (F.col("dist") - 1).cast("int")).alias("depth"),
        F.when(reached, F.col("key")).alias("path_key"),
    )
