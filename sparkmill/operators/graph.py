"""Undirected graphs from adjacency lists, and their connected components.

The graph is held as two tables: ``vertices(id)`` and symmetric
``edges(src, dst)``.  Components are found with the alternating large-star /
small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014), which needs O(log^2 n) rounds instead of the diameter's
worth of rounds that plain label propagation takes on long chains.  Every
round is a pair of aggregations and joins; the edge table is materialised
after each round in the session's checkpoint directory (or a caller-given
state folder, from which a stopped run resumes), so lineage stays short and
a lost executor costs at most one round.

All per-vertex minima are partial aggregations.  Once a graph has more edges
than one task should handle, joins on hub vertices are split as well: the edges
of a hub stay where they are, and its minimum is sent to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.parse import to_long
from sparkmill.functions.text import tokens
from sparkmill.operators.skew import by_shuffle, join_spread
from sparkmill.operators.states import STATES, distinct_rows, marks
from sparkmill.sources.records import parse_adjacency
from sparkmill.sources.stored import read_stored

DEFAULT_MAX_ROUNDS = 64
# Graphs with more edges than this have their hubs split.
SPLIT_EDGES = 1_000_000


class NotConverged(RuntimeError):
    """Raised when components are still changing after the round limit."""


# ---------------------------------------------------------------- building
def adjacency_edges(accepted: DataFrame) -> DataFrame:
    """Symmetric, repeat-free edges ``src, dst`` (no self-loops) from parsed lines."""
    listed = (accepted.select(F.col("vertex").alias("a"), F.explode("neighbours").alias("b"), *marks(accepted))
              .filter(F.col("a") != F.col("b")))
    # Both directions come from one pass over the lines.
    ways = F.inline(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                            F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    return distinct_rows(listed.select(ways, *marks(accepted)), ["src", "dst"])


def graph_vertices(accepted: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """``id, degree, has_line`` for every id listed as a vertex or a neighbour."""
    edges = adjacency_edges(accepted) if edges is None else edges
    heads = accepted.groupBy(F.col("vertex").alias("id")).agg(F.lit(True).alias("has_line"))
    mentioned = accepted.select(F.explode("neighbours").alias("id")).distinct()
    ids = heads.select("id").unionByName(mentioned).distinct()
    degree = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return (ids.join(degree, "id", "left").join(heads, "id", "left")
            .select("id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("has_line", F.lit(False)).alias("has_line")))


def vertex_ids(accepted: DataFrame) -> DataFrame:
    """Distinct ids appearing as a line's vertex or as a neighbour."""
    ids = accepted.select(F.explode(F.concat(F.array("vertex"), "neighbours")).alias("id"), *marks(accepted))
    return distinct_rows(ids, ["id"])


def degree_distribution(vertices: DataFrame) -> DataFrame:
    """``degree, n_vertices``."""
    return vertices.groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def graph_input_report(lines: DataFrame) -> DataFrame:
    """One row describing how far adjacency input departs from a clean graph.

    ``n_lines, n_blank, n_malformed, n_self_loops, n_repeated_vertices,
    n_missing_lines, n_one_way``.  Line-level counts come from one pass over
    the lines; the others are aggregations over the listed pairs, each
    reduced by partial aggregation before it is shuffled.
    """
    parsed = parse_adjacency(lines)
    acc = parsed.accepted
    # The one-element generator splits and parses each line once, not once per neighbour.
    ids = lines.select(F.explode(F.array(F.transform(tokens("value"), to_long))).alias("ids"))
    malformed = F.exists("ids", lambda x: x.isNull())
    self_loops = F.size(F.filter("ids", lambda x, i: (i > 0) & (x == F.get("ids", F.lit(0)))))
    per_line = ids.select(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.size("ids") == 0).alias("n_blank"),
        F.count_if((F.size("ids") > 0) & malformed).alias("n_malformed"),
        F.sum(F.when((F.size("ids") > 0) & ~malformed, self_loops).otherwise(0)).alias("n_self_loops"))
    pairs = acc.select(F.col("vertex").alias("a"), F.explode("neighbours").alias("b"))
    n_repeated = (acc.groupBy("vertex").agg(F.count(F.lit(1)).alias("c"))
                  .agg(F.count_if(F.col("c") >= 2))).scalar()
    heads = acc.select(F.col("vertex").alias("id")).distinct()
    n_missing = (pairs.select(F.col("b").alias("id")).distinct()
                 .join(heads, "id", "left_anti").agg(F.count(F.lit(1)))).scalar()
    directed = (pairs.filter(F.col("a") != F.col("b"))
                .select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"),
                        (F.col("a") < F.col("b")).cast("int").alias("from_lo"))
                .groupBy("lo", "hi").agg(F.max("from_lo").alias("f"), F.min("from_lo").alias("g")))
    n_one_way = directed.agg(F.count_if(F.col("f") == F.col("g"))).scalar()
    return per_line.select(
        F.col("n_lines").cast("bigint"), F.col("n_blank").cast("bigint"),
        F.col("n_malformed").cast("bigint"),
        F.coalesce(F.col("n_self_loops"), F.lit(0)).cast("bigint").alias("n_self_loops"),
        n_repeated.cast("bigint").alias("n_repeated_vertices"),
        n_missing.cast("bigint").alias("n_missing_lines"),
        n_one_way.cast("bigint").alias("n_one_way"))


# ---------------------------------------------------------------- label propagation
def seed_labels(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, active``: the smaller of each id and its neighbours' ids."""
    low = edges.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("m"))
    return (vertices.select("id").join(low, "id", "left")
            .select("id", F.least("id", "m").alias("component"), F.lit(True).alias("active")))


def propagate_labels(state: DataFrame, edges: DataFrame) -> DataFrame:
    """One label-propagation round.

    Active vertices send their label to every neighbour; a vertex whose
    smallest received label is strictly below its own adopts it and becomes
    active, every other vertex goes inactive.  Messages are reduced by a
    partial aggregation before the shuffle to their receivers.  The edges of a
    hub are not gathered: its label goes to them.
    """
    edges = edges.checkpoint()
    senders = (state.filter("active").select(F.col("id").alias("src"), F.col("component").alias("label"))
               .join(edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")), "src"))
    messages = (join_spread(edges, senders, "src")
                .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("candidate")))
    joined = state.join(messages, "id", "left")
    improved = F.coalesce(F.col("candidate") < F.col("component"), F.lit(False))
    return joined.select("id", F.when(improved, F.col("candidate")).otherwise(F.col("component"))
                         .alias("component"), improved.alias("active"))


# ---------------------------------------------------------------- components
def _with_least(edges: DataFrame, least: DataFrame, key: str, store: str | None) -> DataFrame:
    """Join edges with a value of the vertex in ``key``.

    ``least`` has one row per vertex, and in ``n`` the number of its edges.  With a folder to
    ``store`` it in, the edges of hubs are spread over tasks.
    """
    if store is None:
        return edges.join(by_shuffle(least.drop("n")), key)
    least.write.mode("overwrite").parquet(store)
    return join_spread(edges, edges.sparkSession.read.parquet(store), key)


def _large_star(e: DataFrame, store: str | None) -> DataFrame:
    """Large-star step: every neighbour larger than ``u`` links to the
    smallest id around ``u``."""
    low = (_both_ways(e).groupBy(F.col("hi").alias("u"))
           .agg(F.min("lo").alias("m"), F.count_if(F.col("lo") > F.col("hi")).alias("n")).filter("n > 0")
           .select("u", F.least("u", "m").alias("m"), "n"))
    bigger = e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    return _with_least(bigger, low, "u", store).select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _both_ways(e: DataFrame) -> DataFrame:
    """Every edge from either end, in one pass over the edges."""
    return e.select(F.inline(F.array(F.struct("hi", "lo"), F.struct(F.col("lo").alias("hi"), F.col("hi").alias("lo")))))


def _unsettled(e: DataFrame) -> tuple[int, int]:
    """How many vertices show that the edge set is not yet a star forest, and how many edges it has.

    Such a vertex has more than one smaller neighbour, or both smaller and larger neighbours.  Zero
    means every component is a star around its minimum.  One aggregation job."""
    per_vertex = _both_ways(e).groupBy("hi").agg(
        F.count_if(F.col("lo") < F.col("hi")).alias("n_smaller"),
        F.count_if(F.col("lo") > F.col("hi")).alias("n_bigger"))
    bad = (F.col("n_smaller") > 1) | ((F.col("n_smaller") > 0) & (F.col("n_bigger") > 0))
    return tuple(per_vertex.agg(F.count_if(bad), F.coalesce(F.sum("n_smaller"), F.lit(0))).first())


def _small_star(e: DataFrame, store: str | None) -> DataFrame:
    """Small-star step: ``u`` and its smaller neighbours link to the smallest of them."""
    if store is None:
        e = e.repartition("hi")  # The least neighbours and the join with them share this shuffle.
    low = e.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n"))
    # The edge to the smallest neighbour stays; at the others that neighbour takes the place of ``u``.
    far = F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo"))
    return _with_least(e, low, "hi", store).select(far.alias("hi"), F.col("m").alias("lo")).distinct()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def _last_round(spark: SparkSession, state_dir: str) -> int:
    """The last round that was written as a whole; 0 before the first."""
    finished = read_stored(spark, f"{state_dir}/finished", "round int")
    return 0 if finished is None else finished.agg(F.max("round")).first()[0] or 0


def _fingerprint(edges: DataFrame) -> str:
    """Names an edge set, whatever the order and direction of its rows."""
    pair = F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst"))
    pairs = edges.select(pair.alias("pair")).distinct()
    n, total = pairs.agg(F.count("*"), F.sum(F.col("pair").cast("decimal(38,0)"))).first()
    return f"{n}-{total or 0}"


def connected_components(vertices: DataFrame, edges: DataFrame, state_dir: str | None = None,
                         max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """``id, component``: every vertex labelled with its component's smallest id.

    ``edges`` may list a pair in either or both directions.  Ids may be any
    ordered type (integers or text).  The working edge set is snapshotted
    after each round under ``state_dir/rounds/round=N`` (default: a fresh folder in
    the checkpoint directory); a rerun with the same ``state_dir`` and the same
    edges resumes from the last completed round, other edges start anew.  Raises :class:`NotConverged` after
    ``max_rounds`` rounds instead of returning unfinished labels.
    """
    spark, resumable = vertices.sparkSession, state_dir is not None
    state_dir = (f"{state_dir}/{_fingerprint(edges)}" if resumable
                 else f"{checkpoint_root(spark)}/components-{uuid.uuid4().hex}")
    done = _last_round(spark, state_dir) if resumable else 0
    if done:
        current = spark.read.parquet(f"{state_dir}/rounds/round={done}")
    else:
        (edges.filter(F.col("src") != F.col("dst"))
         .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
         .distinct().write.mode("overwrite").parquet(f"{state_dir}/edges"))
        current = spark.read.parquet(f"{state_dir}/edges")
    while True:
        unsettled, n_edges = _unsettled(current)
        if not unsettled:
            break
        if done >= max_rounds:
            raise NotConverged(f"components still changing after {max_rounds} rounds")
        done += 1
        # Small-star reads the large-star result several times, so it is
        # materialised next to the round's snapshot instead of recomputed.
        large_dir, split = f"{state_dir}/large/round={done}", n_edges > SPLIT_EDGES
        _large_star(current, f"{state_dir}/least/large={done}" if split else None).write.mode("overwrite").parquet(large_dir)
        _small_star(spark.read.parquet(large_dir), f"{state_dir}/least/small={done}" if split else None).write.mode(
            "overwrite").parquet(f"{state_dir}/rounds/round={done}")
        if resumable:
            spark.createDataFrame([(done,)], "round int").coalesce(1).write.mode("append").parquet(f"{state_dir}/finished")
        current = spark.read.parquet(f"{state_dir}/rounds/round={done}")
    leaves = current.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return (vertices.select("id").join(by_shuffle(leaves), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def components_by_state(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``state, component``: the components of a graph before and after a change, each once.

    Both tables have the column ``states``.  Components of the edges that both states have are found once.  The
    other edges then connect these components, in a much smaller graph that holds the two states side by side.
    """
    spark = vertices.sparkSession
    store = f"{checkpoint_root(spark)}/states-{uuid.uuid4().hex}"
    # Each edge is listed both ways, and one is enough.
    edges.filter("src < dst").write.parquet(f"{store}/edges")
    vertices.write.parquet(f"{store}/vertices")
    edges, vertices = spark.read.parquet(f"{store}/edges"), spark.read.parquet(f"{store}/vertices")
    shared = F.col("states.before") & F.col("states.after")
    connected_components(vertices, edges.filter(shared)).join(by_shuffle(vertices), "id").write.parquet(f"{store}/labels")
    labels = spark.read.parquet(f"{store}/labels")
    component = labels.select("id", "component")
    further = (edges.filter(~shared)
               .join(component.select(F.col("id").alias("src"), F.col("component").alias("a")), "src")
               .join(component.select(F.col("id").alias("dst"), F.col("component").alias("b")), "dst"))
    state = F.explode(F.array_compact(F.array(*(F.when(F.col(f"states.{s}"), F.lit(s)) for s in STATES)))).alias("state")
    nodes = distinct_rows(labels, ["component"]).select("component", state).select(F.struct("state", "component").alias("id"))
    links = further.select("a", "b", state).select(F.struct("state", F.col("a").alias("component")).alias("src"),
                                                   F.struct("state", F.col("b").alias("component")).alias("dst"))
    return connected_components(nodes, links).select("component.*").distinct()


def component_sizes(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``component, n_vertices, n_edges`` (undirected edges counted once)."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    inner = (edges.filter(F.col("src") < F.col("dst"))
             .join(labels.select(F.col("id").alias("src"), "component"), "src")
             .groupBy("component").agg(F.count(F.lit(1)).alias("n_edges")))
    return (sizes.join(inner, "component", "left")
            .select("component", "n_vertices", F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges")))


def component_size_histogram(sizes: DataFrame) -> DataFrame:
    """``n_vertices, n_components``."""
    return sizes.groupBy("n_vertices").agg(F.count(F.lit(1)).alias("n_components"))


def component_count(labels: DataFrame) -> DataFrame:
    """``n_components``: exact number of distinct labels (0 for no vertices).

    For the components of two states it is a struct of both numbers.
    """
    if "state" in labels.columns:
        return labels.agg(F.struct(*(F.count_if(F.col("state") == s).alias(s) for s in STATES)).alias("n_components"))
    return labels.agg(F.count_distinct("component").cast("bigint").alias("n_components"))
