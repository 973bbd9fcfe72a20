"""Features on the customer-merchant graph.

The graph is undirected, weighted and bipartite. Vertices are every customer
and every merchant seen in the clean transactions (the two sides kept apart
even when ids coincide). An edge joins a customer and a merchant with at least
one transaction; its weight is ``ln(1 + count) * ln(1 + total)`` over the
pair's non-null amounts, and edges with a negative or undefined weight (net
refunds) are dropped. ``N`` counts all vertices, isolated ones included.

Graphs are tables: ``edges(customer_id, merchant_id, weight, ...)`` and
``vertices(node_type, id)``. Per-vertex algorithms address a vertex by the key
``v`` = ``'C:' + id`` or ``'M:' + id``. One-hop features are grouped
aggregations over the edge table. Betweenness is searched in blocks of vertices
(``operators/shortest_paths``). Other iterative algorithms (PageRank, Louvain) are driver
loops of joins and aggregations whose state is checkpointed to the shared checkpoint folder so
that lineage stays short; only scalars (convergence measures, counts) are
collected.

Hot vertices, such as a marketplace merchant used by most customers, become
hot join keys. Aggregations are partial (map-side) and joins rely on adaptive
execution's skew-join splitting; no per-vertex group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from riskloom.operators.shortest_paths import passing_paths
from riskloom.session import checkpoint_root, stored

CUSTOMER, MERCHANT = "customer", "merchant"
HIGH_RISK_ABOVE = 0.5
SAMPLED_BETWEENNESS_SOURCES = 500


def ckey(c: str | Column) -> Column:
    return F.concat(F.lit("C:"), F.col(c) if isinstance(c, str) else c)


def mkey(c: str | Column) -> Column:
    return F.concat(F.lit("M:"), F.col(c) if isinstance(c, str) else c)


# ------------------------------------------------------------------ construction

def edge_aggregates(txns: DataFrame) -> DataFrame:
    """Spending per customer-merchant pair over rows that name a merchant."""
    return (txns.filter(F.col("merchant_id").isNotNull())
            .groupBy("customer_id", "merchant_id")
            .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
                 F.avg("amount").alias("avg_amount"),
                 F.count("amount").cast("long").alias("txn_count"),
                 F.min("txn_time").alias("first_txn"),
                 F.max("txn_time").alias("last_txn")))


def graph_vertices(txns: DataFrame) -> DataFrame:
    """Distinct customers and merchants with their type, taken before edges are filtered."""
    cust = txns.select(F.lit(CUSTOMER).alias("node_type"), F.col("customer_id").alias("id"))
    merch = (txns.filter(F.col("merchant_id").isNotNull())
             .select(F.lit(MERCHANT).alias("node_type"), F.col("merchant_id").alias("id")))
    return cust.unionByName(merch).distinct()


def weighted_edges(aggregates: DataFrame, min_weight: float = 0.0) -> DataFrame:
    """``weight = ln(1 + txn_count) * ln(1 + total_amount)``, kept when ``>= min_weight``.

    A total of -1 or less has no logarithm, and a net refund above -1 gives a
    negative weight; both drop the pair. A zero total gives weight 0 and stays.
    """
    w = F.log1p(F.col("txn_count").cast("double")) * F.log1p(F.col("total_amount"))
    return (aggregates.select("customer_id", "merchant_id", "txn_count", "total_amount",
                              w.alias("weight"))
            .filter(F.col("weight") >= F.lit(float(min_weight))))


def vertex_count(vertices: DataFrame) -> int:
    return vertices.count()


def customers_of(vertices: DataFrame) -> DataFrame:
    return vertices.filter(F.col("node_type") == CUSTOMER).select(F.col("id").alias("customer_id"))


def arcs(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as ``(src, dst, weight)`` on vertex keys."""
    fwd = edges.select(ckey("customer_id").alias("src"), mkey("merchant_id").alias("dst"), "weight")
    back = edges.select(mkey("merchant_id").alias("src"), ckey("customer_id").alias("dst"), "weight")
    return fwd.unionByName(back)


def vertex_keys(vertices: DataFrame) -> DataFrame:
    return vertices.select(
        F.when(F.col("node_type") == CUSTOMER, ckey("id")).otherwise(mkey("id")).alias("v"),
        "node_type", "id")


def _per_customer(vertices: DataFrame, values: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Left-join per-customer values onto every customer vertex, filling the gaps."""
    out = customers_of(vertices).join(values, "customer_id", "left")
    return out.fillna(fills) if fills else out


# ------------------------------------------------------------------ one-hop features

def degree_centrality(vertices: DataFrame, edges: DataFrame, n_vertices: int | None = None
                      ) -> DataFrame:
    """Kept edges at each customer divided by ``N - 1``; null when ``N = 1``."""
    n = vertex_count(vertices) if n_vertices is None else n_vertices
    deg = edges.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_d"))
    out = _per_customer(vertices, deg, {"_d": 0})
    denom = F.lit(float(n - 1)) if n > 1 else F.lit(None).cast("double")
    return out.select("customer_id", (F.col("_d") / denom).alias("degree_centrality"))


def weighted_degree(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    s = edges.groupBy("customer_id").agg(F.sum("weight").alias("weighted_degree"))
    return _per_customer(vertices, s, {"weighted_degree": 0.0})


def num_merchants(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    s = edges.groupBy("customer_id").agg(F.countDistinct("merchant_id").cast("long")
                                         .alias("num_merchants"))
    return _per_customer(vertices, s, {"num_merchants": 0})


def avg_neighbor_degree(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weight-averaged degree of each customer's merchants; 0 when the weights sum to 0."""
    mdeg = edges.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_md"))
    e = edges.join(mdeg, "merchant_id")
    s = e.groupBy("customer_id").agg(F.sum(F.col("weight") * F.col("_md")).alias("_num"),
                                     F.sum("weight").alias("_den"))
    out = _per_customer(vertices, s, {})
    val = F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).otherwise(F.lit(0.0))
    return out.select("customer_id", val.alias("avg_neighbor_degree"))


def clustering_coefficient(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Local clustering coefficient of each customer.

    A triangle through a customer needs an edge between two of its
    neighbours, and every neighbour of a customer is a merchant; the edge
    table only ever joins a customer to a merchant, so no such edge exists and
    every coefficient is 0. The value is therefore set directly rather than by
    enumerating neighbour pairs.
    """
    return customers_of(vertices).select("customer_id",
                                         F.lit(0.0).alias("clustering_coefficient"))


def merchant_scores(merchants: DataFrame) -> DataFrame:
    """Merchant risk seeds ``(merchant_id, risk)``; null risk means unscored."""
    return merchants.select(F.upper(F.trim("merchant_id")).alias("merchant_id"),
                            F.col("risk_score").cast("double").alias("risk"))


def customer_scores(score_log: DataFrame) -> DataFrame:
    """Latest logged risk per customer (greatest prediction time, then id).

    A partially aggregated ``max_by``, so a customer scored thousands of times
    costs one row per task.
    """
    order = F.struct("prediction_timestamp", "prediction_id")
    return (score_log.groupBy("customer_id")
            .agg(F.max_by("risk_score", order).cast("double").alias("risk")))


def merchant_risk(vertices: DataFrame, edges: DataFrame, merchant_risk_scores: DataFrame
                  ) -> DataFrame:
    """One-hop exposure to merchant risk; unscored merchants count as 0."""
    e = edges.join(merchant_risk_scores, "merchant_id", "left").withColumn(
        "risk", F.coalesce(F.col("risk"), F.lit(0.0)))
    s = e.groupBy("customer_id").agg(
        F.sum("risk").alias("merchant_risk_exposure"),
        F.avg(F.when(F.col("risk") > HIGH_RISK_ABOVE, 1.0).otherwise(0.0)).alias("high_risk_merchant_ratio"),
        F.max("risk").alias("max_merchant_risk"),
        F.sum(F.col("weight") * F.col("risk")).alias("_wr"), F.sum("weight").alias("_w"),
        F.avg("risk").alias("_mean"))
    s = s.withColumn("weighted_avg_merchant_risk",
                     F.when(F.col("_w") != 0, F.col("_wr") / F.col("_w")).otherwise(F.col("_mean")))
    cols = ["merchant_risk_exposure", "high_risk_merchant_ratio", "max_merchant_risk",
            "weighted_avg_merchant_risk"]
    out = _per_customer(vertices, s.select("customer_id", *cols), {c: 0.0 for c in cols})
    return out.select("customer_id", *cols)


def peer_risk(vertices: DataFrame, edges: DataFrame, customer_risk_scores: DataFrame) -> DataFrame:
    """Exposure to the risk of other customers at the same merchants.

    A peer is counted once per shared merchant; unscored customers count 0.
    Rather than listing peer pairs (quadratic at a popular merchant), each
    merchant's customer count, risk sum and high-risk count are aggregated
    once, and each customer sums them over its merchants minus itself.
    """
    e = edges.select("customer_id", "merchant_id").join(customer_risk_scores, "customer_id", "left")
    e = e.withColumn("risk", F.coalesce(F.col("risk"), F.lit(0.0))).withColumn(
        "_hi", F.when(F.col("risk") > HIGH_RISK_ABOVE, 1).otherwise(0))
    per_m = e.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_k"), F.sum("risk").alias("_s"),
                                         F.sum("_hi").alias("_h"))
    x = e.join(per_m, "merchant_id")
    s = x.groupBy("customer_id").agg(
        F.sum(F.col("_k") - 1).alias("_peers"),
        F.sum(F.col("_s") - F.col("risk")).alias("_rs"),
        F.sum(F.col("_h") - F.col("_hi")).alias("_hs"))
    peers = F.col("_peers")
    s = s.select("customer_id",
                 F.when(peers > 0, F.col("_rs") / peers).otherwise(0.0).alias("peer_risk_exposure"),
                 F.when(peers > 0, F.col("_hs") / peers).otherwise(0.0).alias("high_risk_peer_ratio"),
                 F.when(peers > 0, F.col("_hs")).otherwise(0).cast("long").alias("num_risky_peers"))
    return _per_customer(vertices, s, {"peer_risk_exposure": 0.0, "high_risk_peer_ratio": 0.0,
                                       "num_risky_peers": 0})


def vertex_risk(vertices: DataFrame, merchant_risk_scores: DataFrame,
                customer_risk_scores: DataFrame) -> DataFrame:
    """Seed risk per vertex key ``(v, risk)``; null where unscored."""
    vk = vertex_keys(vertices)
    ms = merchant_risk_scores.select(mkey("merchant_id").alias("v"), "risk")
    cs = customer_risk_scores.select(ckey("customer_id").alias("v"), "risk")
    return vk.join(ms.unionByName(cs), "v", "left").select("v", "risk")


def neighbour_mean(a: DataFrame, values: DataFrame, value_col: str = "x") -> DataFrame:
    """``A(x)(v) = sum(w_uv x(u)) / W_v`` over v's edges; 0 when ``W_v`` is 0 or v has none."""
    j = a.join(values.select(F.col("v").alias("src"), F.col(value_col).alias("_x")), "src", "left")
    s = j.groupBy("dst").agg(F.sum(F.col("weight") * F.coalesce(F.col("_x"), F.lit(0.0))).alias("_num"),
                             F.sum("weight").alias("_den"))
    return s.select(F.col("dst").alias("v"),
                    F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).otherwise(0.0)
                    .alias(value_col))


def decayed_risk(vertices: DataFrame, edges: DataFrame, merchant_risk_scores: DataFrame,
                 customer_risk_scores: DataFrame, depth: int = 2, decay: float = 0.5) -> DataFrame:
    """``sum over h = 1..depth of decay^(h-1) * A^h(x0)``, per customer; unscored seeds are 0."""
    a = arcs(edges)
    x = vertex_risk(vertices, merchant_risk_scores, customer_risk_scores).select(
        "v", F.coalesce(F.col("risk"), F.lit(0.0)).alias("x"))
    total = None
    for h in range(1, depth + 1):
        x = neighbour_mean(a, x)
        term = x.select("v", (F.col("x") * F.lit(decay ** (h - 1))).alias(f"_t{h}"))
        total = term if total is None else total.join(term, "v", "full_outer")
    terms = [F.coalesce(F.col(f"_t{h}"), F.lit(0.0)) for h in range(1, depth + 1)]
    val = terms[0]
    for t in terms[1:]:
        val = val + t
    custs = vertex_keys(vertices).filter(F.col("node_type") == CUSTOMER)
    out = custs.join(total, "v", "left")
    return out.select(F.col("id").alias("customer_id"), val.alias("decayed_risk"))


# ------------------------------------------------------------------ ego network

def ego_network(edges: DataFrame, customer_id: str, depth: int = 2) -> DataFrame:
    """Kept edges among the vertices within ``depth`` hops of one customer.

    Frontier expansion by joins from a one-row seed table; visited vertices
    are removed with anti joins, and the final edges are those whose two ends
    were both reached (semi joins). An unknown customer gives no rows.
    """
    a = arcs(edges).select("src", "dst")
    spark = edges.sparkSession
    reached = spark.createDataFrame([(f"C:{customer_id}",)], "v string")
    reached = reached.join(a.select(F.col("src").alias("v")).distinct(), "v", "left_semi")
    frontier = reached
    for _ in range(depth):
        nxt = (frontier.join(a, frontier["v"] == a["src"]).select(F.col("dst").alias("v"))
               .distinct().join(reached, "v", "left_anti"))
        reached = reached.unionByName(nxt)
        frontier = nxt
    rc = reached.filter(F.col("v").startswith("C:")).select(F.expr("substring(v, 3)").alias("customer_id"))
    rm = reached.filter(F.col("v").startswith("M:")).select(F.expr("substring(v, 3)").alias("merchant_id"))
    return (edges.join(rc, "customer_id", "left_semi").join(rm, "merchant_id", "left_semi")
            .select("customer_id", "merchant_id", "weight"))


# ------------------------------------------------------------------ PageRank

def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, max_iter: int = 300,
             tol: float = 1e-6, rounds_per_check: int = 10) -> DataFrame:
    """Weighted PageRank of every vertex on the undirected graph, ``(v, pagerank_score)``.

    The unique ``r`` summing to 1 with
    ``r(v) = (1-d)/N + d (sum_u r(u) w_uv / W_u + D/N)``, ``D`` being the rank
    held by vertices whose weights sum to 0 (dangling vertices).

    The dangling and teleport terms are the same for every vertex, so ``r`` is
    proportional to the fixed point of ``x = 1/N + d M x``, ``M`` moving mass
    along the arcs of non-dangling vertices only. That iteration needs no
    global scalar per round, so rounds are chained in one plan (each a join of
    the ranks to the arcs and a grouped sum) and checkpointed every
    ``rounds_per_check`` rounds.

    On a bipartite graph the error has components that shrink only by a
    factor ``d`` per round and flip sign every round (eigenvalues ``+d`` and
    ``-d``). Both cancel exactly in ``(x_{k+2} - d^2 x_k) / (1 - d^2)``, so each
    block ends with that extrapolation, which roughly halves the rounds needed
    (Kamvar et al. 2003 accelerate PageRank the same way). The largest relative
    change of any vertex between blocks decides convergence; without it after
    ``max_iter`` rounds an error is raised. The result is normalised to sum 1.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    vk = vertex_keys(vertices).select("v")
    n = vk.count()
    if n == 0:
        return spark.createDataFrame([], "v string, pagerank_score double")
    a = arcs(edges)
    out_w = a.groupBy("src").agg(F.sum("weight").alias("W"))
    trans = (a.join(out_w, "src").filter(F.col("W") > 0)
             .select("src", "dst", (F.col("weight") / F.col("W")).alias("p")))
    # Dealt once by the column that every round joins on, so only the ranks are shuffled.
    trans = trans.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist(StorageLevel.MEMORY_AND_DISK)
    base = vk.persist(StorageLevel.MEMORY_AND_DISK)
    teleport = F.lit(1.0 / n)
    d2 = damping * damping

    def step(x: DataFrame) -> DataFrame:
        inflow = (trans.join(x.select(F.col("v").alias("src"), "x"), "src")
                  .groupBy("dst").agg(F.sum(F.col("x") * F.col("p")).alias("_in")))
        return (base.join(inflow.withColumnRenamed("dst", "v"), "v", "left")
                .select("v", (teleport + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)))
                        .alias("x")))

    x = base.withColumn("x", teleport).checkpoint()
    done = 0
    block = max(3, rounds_per_check)
    while done < max_iter:
        prev = x
        for _ in range(block - 2):
            x = step(x)
        xa = x.checkpoint()
        xb = step(step(xa)).checkpoint()
        done += block
        x = (xb.join(xa.select("v", F.col("x").alias("_a")), "v")
             .select("v", ((F.col("x") - F.lit(d2) * F.col("_a")) / F.lit(1.0 - d2)).alias("x"))
             .checkpoint())
        stats = (x.join(prev.select("v", F.col("x").alias("_old")), "v")
                 .agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x")).alias("change")).collect()[0])
        if stats["change"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {done} rounds")
    total = x.agg(F.sum("x")).collect()[0][0]
    trans.unpersist()
    base.unpersist()
    return x.select("v", (F.col("x") / F.lit(total)).alias("pagerank_score"))


def customer_pagerank(vertices: DataFrame, edges: DataFrame, **kw) -> DataFrame:
    pr = pagerank(vertices, edges, **kw)
    return (pr.filter(F.col("v").startswith("C:"))
            .select(F.expr("substring(v, 3)").alias("customer_id"), "pagerank_score"))


# ------------------------------------------------------------------ betweenness

def betweenness(vertices: DataFrame, edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Shortest-path betweenness on the unweighted graph, ``(v, betweenness_centrality)``.

    With ``sources`` None every vertex is a source (exact). Otherwise the sum
    over the given sources is scaled by ``N / k``. Normalised by
    ``2 / ((N-1)(N-2))`` per unordered pair; 0 when ``N < 3``.
    """
    vk = stored(vertex_keys(vertices).select("v"), "vertex_keys")
    src = vk if sources is None else stored(sources.select("v"), "search_sources")
    n, k = vk.count(), src.count()
    scale = 1.0 / ((n - 1) * (n - 2)) if n >= 3 else 0.0
    if sources is not None and k > 0:
        scale *= n / k
    return passing_paths(vk, arcs(edges).select("src", "dst"), src).select(
        "v", (F.col("total") * F.lit(scale)).alias("betweenness_centrality"))


def sample_sources(vertices: DataFrame, k: int = SAMPLED_BETWEENNESS_SOURCES, seed: int = 42
                   ) -> DataFrame:
    """``k`` source vertices in a seeded hash order (a deterministic sample)."""
    vk = vertex_keys(vertices).select("v")
    return vk.orderBy(F.xxhash64(F.col("v"), F.lit(seed)), "v").limit(k)


def customer_betweenness(vertices: DataFrame, edges: DataFrame, exact: bool = False,
                         k: int = SAMPLED_BETWEENNESS_SOURCES, seed: int = 42) -> DataFrame:
    """Customer betweenness from ``k`` sampled sources, or exact.

    The exact form searches from every vertex, so its work grows with the square
    of the graph: use it for small graphs only.
    """
    srcs = None if exact else sample_sources(vertices, k, seed)
    bc = betweenness(vertices, edges, srcs)
    return (bc.filter(F.col("v").startswith("C:"))
            .select(F.expr("substring(v, 3)").alias("customer_id"), "betweenness_centrality"))


# ------------------------------------------------------------------ communities

def strongest_merchant_membership(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Stand-in communities ``(v, community_id)``: each merchant seeds its own; a
    customer joins the merchant of its heaviest edge (ties: smallest merchant id);
    a customer without edges is alone under its own id."""
    best = (edges.groupBy("customer_id")
            .agg(F.min_by("merchant_id", F.struct((-F.col("weight")).alias("w"),
                                                  F.col("merchant_id").alias("m"))).alias("_m")))
    vk = vertex_keys(vertices)
    cust = (vk.filter(F.col("node_type") == CUSTOMER)
            .join(best.withColumnRenamed("customer_id", "id"), "id", "left")
            .select("v", F.coalesce(F.col("_m"), F.col("id")).alias("community_id")))
    merch = vk.filter(F.col("node_type") == MERCHANT).select("v", F.col("id").alias("community_id"))
    return cust.unionByName(merch)


def community_stats(vertices: DataFrame, edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Per customer: its community's size (all member vertices) and unweighted
    density ``2e / (n(n-1))``, ``e`` counting edges with both ends inside; 0 for n = 1."""
    size = membership.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    e = (edges.select(ckey("customer_id").alias("cv"), mkey("merchant_id").alias("mv"))
         .join(membership.select(F.col("v").alias("cv"), F.col("community_id").alias("_cc")), "cv")
         .join(membership.select(F.col("v").alias("mv"), F.col("community_id").alias("_mc")), "mv")
         .filter(F.col("_cc") == F.col("_mc"))
         .groupBy(F.col("_cc").alias("community_id")).agg(F.count(F.lit(1)).alias("_e")))
    stats = size.join(e, "community_id", "left").fillna({"_e": 0})
    n = F.col("community_size")
    stats = stats.withColumn("community_density",
                             F.when(n > 1, 2.0 * F.col("_e") / (n * (n - 1))).otherwise(0.0))
    cust = membership.filter(F.col("v").startswith("C:"))
    out = cust.join(stats, "community_id")
    return out.select(F.expr("substring(v, 3)").alias("customer_id"),
                      F.col("community_size").cast("long").alias("community_size"),
                      "community_id", "community_density")


def community_risk(membership: DataFrame, vertex_risks: DataFrame) -> DataFrame:
    """Mean risk of each community's scored members, per customer; null if none is scored."""
    r = membership.join(vertex_risks, "v", "left")
    per = r.groupBy("community_id").agg(F.avg("risk").alias("community_risk_score"))
    cust = membership.filter(F.col("v").startswith("C:"))
    return cust.join(per, "community_id").select(
        F.expr("substring(v, 3)").alias("customer_id"), "community_id", "community_risk_score")


# ------------------------------------------------------------------ Louvain

def _modularity_frame(arcs_df: DataFrame, membership: DataFrame, resolution: float,
                      total: float) -> DataFrame:
    """One-row frame with the modularity of ``membership`` as column ``q``."""
    m = membership.select(F.col("v").alias("src"), F.col("c").alias("_cs"))
    j = arcs_df.join(m, "src").join(membership.select(F.col("v").alias("dst"), F.col("c").alias("_cd")), "dst")
    per = j.groupBy("_cs").agg(
        F.sum(F.when(F.col("_cs") == F.col("_cd"), F.col("weight")).otherwise(0.0)).alias("_in"),
        F.sum("weight").alias("_tot"))
    return per.agg((F.coalesce(F.sum("_in"), F.lit(0.0)) / F.lit(total)
                    - F.lit(resolution) * F.coalesce(F.sum(F.col("_tot") * F.col("_tot")), F.lit(0.0))
                    / F.lit(total * total)).alias("q"))


def modularity(arcs_df: DataFrame, membership: DataFrame, resolution: float = 1.0,
               total: float | None = None) -> float:
    """Modularity of a partition ``(v, c)`` over arcs ``(src, dst, weight)`` (both directions).

    ``Q = sum_C [ w_in(C) / S - resolution * (tot(C) / S)^2 ]`` where ``S`` is
    the total arc weight (twice the edge weight), ``w_in`` the arc weight inside
    ``C`` and ``tot`` the summed degrees of its vertices.
    """
    s = total if total is not None else arcs_df.agg(F.sum("weight")).collect()[0][0] or 0.0
    if s == 0:
        return 0.0
    return float(_modularity_frame(arcs_df, membership, resolution, s).collect()[0]["q"])


def _best_moves(arcs_df: DataFrame, member: DataFrame, resolution: float, total: float,
                turn: Column) -> DataFrame:
    """One round of local moves over a membership ``(v, c, k)``, ``k`` being the degree.

    Each vertex in ``turn`` joins the neighbouring community that raises modularity
    most (ties: by hash), or stays. Returns the new membership and who ``moved``.
    """
    size = member.groupBy("c").agg(F.sum("k").alias("tot"))
    links = (arcs_df.filter(F.col("src") != F.col("dst")).filter(turn)
             .join(member.select(F.col("v").alias("dst"), F.col("c").alias("to")), "dst")
             .groupBy(F.col("src").alias("v"), "to").agg(F.sum("weight").alias("w")))
    share = F.lit(resolution / total)
    options = links.join(member, "v").join(size.withColumnRenamed("c", "to"), "to")
    others = F.col("tot") - F.when(F.col("to") == F.col("c"), F.col("k")).otherwise(0.0)
    options = options.select("v", "to", (F.col("to") == F.col("c")).alias("stays"),
                             (F.col("w") - share * F.col("k") * others).alias("gain"))
    best = options.groupBy("v").agg(
        F.max(F.struct("gain", F.xxhash64("to").alias("tie"), "to")).alias("best"),
        F.max(F.when(F.col("stays"), F.col("gain"))).alias("own"))
    alone = -share * F.col("k") * (F.col("tot") - F.col("k"))
    moved = F.coalesce(F.col("best.gain") > F.coalesce(F.col("own"), alone) + 1e-9, F.lit(False))
    return (member.join(size, "c").join(best, "v", "left")
            .select("v", F.when(moved, F.col("best.to")).otherwise(F.col("c")).alias("c"), "k",
                    moved.alias("moved")))


def _settle(arcs_df: DataFrame, nodes: DataFrame, resolution: float, total: float, bipartite: bool,
            min_gain: float) -> tuple[DataFrame, float, bool]:
    """Repeat local moves on one level until modularity no longer rises.

    Returns the membership ``(v, c)``, its modularity and whether any vertex moved.
    """
    degree = arcs_df.groupBy(F.col("src").alias("v")).agg(F.sum("weight").alias("k"))
    member = stored(nodes.join(degree, "v", "left")
                    .select("v", F.col("v").alias("c"), F.coalesce("k", F.lit(0.0)).alias("k")), "louvain")
    q = modularity(arcs_df, member, resolution, total)
    moved, idle, rnd = False, 0, 0
    while idle < 2:
        half = (F.col("src").startswith("CM"[rnd % 2] + ":") if bipartite
                else F.pmod(F.xxhash64("src", F.lit(rnd // 2)), F.lit(2)) == rnd % 2)
        new = stored(_best_moves(arcs_df, member, resolution, total, half), "louvain")
        q_new = modularity(arcs_df, new, resolution, total)
        if q_new > q + min_gain:
            member, q, moved, idle = new.drop("moved"), q_new, True, 0
        else:
            idle += 1
        rnd += 1
    return member.select("v", "c"), q, moved


def louvain(vertices: DataFrame, edges: DataFrame, resolution: float = 1.0,
            min_gain: float = 1e-7) -> tuple[DataFrame, float]:
    """Weighted Louvain communities (Blondel et al. 2008) of every vertex, ``(v, community_id)``.

    Each level repeats local moves: every vertex computes, by a join of the
    arcs to the current membership and a grouped sum, the modularity gain of
    joining each neighbouring community, and takes the best if it beats
    staying. Customers move in one round and merchants in the next, so that
    neighbours never move together. The communities are then contracted into
    vertices (arc weights summed by a ``groupBy``), and the same is done to that
    smaller graph, which is no longer bipartite: there, hashed halves take turns.

    A round counts only if it raises modularity by more than ``min_gain``; a
    level ends after both halves fail to, and the search when a level moves
    nothing. Modularity is at most 1, so this always ends. A community is named
    by its smallest member key. Returns the membership and its modularity.
    """
    arcs_df = stored(arcs(edges), "louvain")
    nodes = stored(vertex_keys(vertices).select("v"), "louvain")
    member = nodes.select("v", F.col("v").alias("c"))
    total = arcs_df.agg(F.sum("weight")).first()[0] or 0.0
    if total == 0:
        return member.withColumnRenamed("c", "community_id"), 0.0
    bipartite = True
    while True:
        merged, q, moved = _settle(arcs_df, nodes, resolution, total, bipartite, min_gain)
        if not moved:
            break
        member = stored(member.join(merged.select(F.col("v").alias("c"), F.col("c").alias("into")), "c")
                        .select("v", F.col("into").alias("c")), "louvain")
        arcs_df = stored(
            arcs_df.join(merged.select(F.col("v").alias("src"), F.col("c").alias("from")), "src")
            .join(merged.select(F.col("v").alias("dst"), F.col("c").alias("to")), "dst")
            .groupBy(F.col("from").alias("src"), F.col("to").alias("dst"))
            .agg(F.sum("weight").alias("weight")), "louvain")
        nodes = merged.select(F.col("c").alias("v")).distinct()
        bipartite = False
    names = member.groupBy("c").agg(F.min("v").alias("community_id"))
    return member.join(names, "c").select("v", "community_id"), q


def customer_communities(vertices: DataFrame, edges: DataFrame, **kw) -> DataFrame:
    """Louvain community of each customer with the community's size and the partition's modularity."""
    member, q = louvain(vertices, edges, **kw)
    size = member.groupBy("community_id").agg(F.count(F.lit(1)).cast("long").alias("community_size"))
    cust = member.filter(F.col("v").startswith("C:")).join(size, "community_id")
    return cust.select(F.expr("substring(v, 3)").alias("customer_id"), "community_id",
                       "community_size", F.lit(q).alias("modularity"))
