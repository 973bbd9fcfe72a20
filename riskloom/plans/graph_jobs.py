"""Jobs computing customer-merchant graph features from the card transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import graph as g
from riskloom.operators import meetings
from riskloom.plans.temporal_jobs import load_transactions
from riskloom.session import stored
from riskloom.sources.tables import MERCHANTS, SCORE_LOG, read_table
from riskloom.sources.transactions import CLEAN_TXNS_SQL

EGO_CUSTOMER = "C00000260017"
GRAPH_COLUMNS = ["customer_id", "merchant_id", "amount", "txn_time"]


class CustomerMerchantGraph:
    """Vertices and kept edges of one data folder, built once and stored."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.txns = load_transactions(spark, data_dir, GRAPH_COLUMNS)
        self.aggregates = g.edge_aggregates(self.txns)
        self.vertices = stored(g.graph_vertices(self.txns), "graph_vertices")
        self.edges = stored(g.weighted_edges(self.aggregates), "graph_edges")
        self._n: int | None = None

    @property
    def n(self) -> int:
        if self._n is None:
            self._n = g.vertex_count(self.vertices)
        return self._n

    def merchant_scores(self) -> DataFrame:
        return g.merchant_scores(read_table(self.spark, self.data_dir, MERCHANTS,
                                            ["merchant_id", "risk_score"]))

    def customer_scores(self) -> DataFrame:
        return g.customer_scores(read_table(
            self.spark, self.data_dir, SCORE_LOG,
            ["customer_id", "prediction_timestamp", "prediction_id", "risk_score"]))


def edge_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending totals per customer-merchant pair."""
    return g.edge_aggregates(load_transactions(spark, data_dir, GRAPH_COLUMNS))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and merchants of the graph with their type."""
    return g.graph_vertices(load_transactions(spark, data_dir, GRAPH_COLUMNS))


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, weighted customer-merchant edges."""
    return g.weighted_edges(g.edge_aggregates(load_transactions(spark, data_dir, GRAPH_COLUMNS)))


def ego_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges within two hops of customer C00000260017."""
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.ego_network(gr.edges, EGO_CUSTOMER, 2)


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.degree_centrality(gr.vertices, gr.edges, gr.n)


def weighted_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.weighted_degree(gr.vertices, gr.edges)


def num_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.num_merchants(gr.vertices, gr.edges)


def avg_neighbor_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.avg_neighbor_degree(gr.vertices, gr.edges)


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.clustering_coefficient(gr.vertices, gr.edges)


def merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.merchant_risk(gr.vertices, gr.edges, gr.merchant_scores())


def peer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.peer_risk(gr.vertices, gr.edges, gr.customer_scores())


def decayed_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.decayed_risk(gr.vertices, gr.edges, gr.merchant_scores(), gr.customer_scores())


def community_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and density of each customer's strongest-merchant community."""
    gr = CustomerMerchantGraph(spark, data_dir)
    mem = g.strongest_merchant_membership(gr.vertices, gr.edges)
    return g.community_stats(gr.vertices, gr.edges, mem)


def community_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk of the scored members of each customer's strongest-merchant community."""
    gr = CustomerMerchantGraph(spark, data_dir)
    mem = g.strongest_merchant_membership(gr.vertices, gr.edges)
    risks = g.vertex_risk(gr.vertices, gr.merchant_scores(), gr.customer_scores())
    return g.community_risk(mem, risks)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of each customer."""
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.customer_pagerank(gr.vertices, gr.edges)


def betweenness_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact betweenness of each customer, every vertex a source."""
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.customer_betweenness(gr.vertices, gr.edges, exact=True)


def betweenness_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betweenness of each customer estimated from 500 seeded-sample sources."""
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.customer_betweenness(gr.vertices, gr.edges, exact=False, k=500)


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All graph features per customer in one row."""
    gr = CustomerMerchantGraph(spark, data_dir)
    return graph_feature_table(gr)


def graph_feature_table(gr: CustomerMerchantGraph) -> DataFrame:
    """Every graph feature of each customer, with Louvain communities and sampled betweenness."""
    v, e = gr.vertices, gr.edges
    mem, _ = g.louvain(v, e)
    parts = [
        g.customer_pagerank(v, e),
        g.degree_centrality(v, e, gr.n),
        g.weighted_degree(v, e),
        g.customer_betweenness(v, e),
        g.community_stats(v, e, mem),
        g.clustering_coefficient(v, e),
        g.num_merchants(v, e),
        g.avg_neighbor_degree(v, e),
        g.merchant_risk(v, e, gr.merchant_scores()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "customer_id")
    return out


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customers who repeatedly paid within 30 minutes of one another at the same merchants."""
    txns = load_transactions(spark, data_dir, ["customer_id", "merchant_id", "txn_time", "is_online"])
    return meetings.linked_customers(txns.where(~F.col("is_online") & F.col("merchant_id").isNotNull()))


# ---------------------------------------------------------------- reference SQL

GRAPH_SQL = CLEAN_TXNS_SQL + """
, agg AS (SELECT customer_id, merchant_id, count(amount) AS c, coalesce(sum(amount), 0) AS s,
                 avg(amount) AS a, min(txn_time) AS f, max(txn_time) AS l
          FROM tx WHERE merchant_id IS NOT NULL GROUP BY customer_id, merchant_id),
e AS (SELECT customer_id, merchant_id, c AS txn_count, s AS total_amount, ln(1 + c) * ln(1 + s) AS weight
      FROM agg WHERE s > -1 AND ln(1 + c) * ln(1 + s) >= 0),
vt AS (SELECT DISTINCT 'customer' AS node_type, customer_id AS id FROM tx
       UNION SELECT DISTINCT 'merchant', merchant_id FROM tx WHERE merchant_id IS NOT NULL),
cu AS (SELECT DISTINCT customer_id FROM tx),
cr AS (SELECT customer_id, risk_score AS risk FROM score_log
       QUALIFY row_number() OVER (PARTITION BY customer_id
                                  ORDER BY prediction_timestamp DESC, prediction_id DESC) = 1),
mr AS (SELECT merchant_id, risk_score AS risk FROM merchants),
arcs AS (SELECT 'C:' || customer_id AS src, 'M:' || merchant_id AS dst, weight FROM e
         UNION ALL SELECT 'M:' || merchant_id, 'C:' || customer_id, weight FROM e)
"""

EDGE_AGGREGATES_SQL = GRAPH_SQL + """
SELECT customer_id, merchant_id, s AS total_amount, a AS avg_amount, c AS txn_count,
       f AS first_txn, l AS last_txn FROM agg
"""

GRAPH_VERTICES_SQL = GRAPH_SQL + "SELECT node_type, id FROM vt"

WEIGHTED_EDGES_SQL = GRAPH_SQL + "SELECT customer_id, merchant_id, txn_count, total_amount, weight FROM e"

EGO_NETWORK_SQL = GRAPH_SQL + f"""
, m1 AS (SELECT merchant_id FROM e WHERE customer_id = '{EGO_CUSTOMER}'),
c2 AS (SELECT DISTINCT customer_id FROM e WHERE merchant_id IN (SELECT merchant_id FROM m1)
       UNION SELECT customer_id FROM e WHERE customer_id = '{EGO_CUSTOMER}')
SELECT customer_id, merchant_id, weight FROM e
WHERE customer_id IN (SELECT customer_id FROM c2) AND merchant_id IN (SELECT merchant_id FROM m1)
"""

DEGREE_CENTRALITY_SQL = GRAPH_SQL + """
SELECT cu.customer_id,
  coalesce((SELECT count(*) FROM e WHERE e.customer_id = cu.customer_id), 0)
    / nullif((SELECT count(*) FROM vt) - 1, 0)::DOUBLE AS degree_centrality
FROM cu
"""

WEIGHTED_DEGREE_SQL = GRAPH_SQL + """
SELECT cu.customer_id, coalesce(sum(e.weight), 0.0) AS weighted_degree
FROM cu LEFT JOIN e USING (customer_id) GROUP BY cu.customer_id
"""

NUM_MERCHANTS_SQL = GRAPH_SQL + """
SELECT cu.customer_id, count(DISTINCT e.merchant_id) AS num_merchants
FROM cu LEFT JOIN e USING (customer_id) GROUP BY cu.customer_id
"""

AVG_NEIGHBOR_DEGREE_SQL = GRAPH_SQL + """
, md AS (SELECT merchant_id, count(*) AS d FROM e GROUP BY 1)
SELECT cu.customer_id,
  CASE WHEN coalesce(sum(e.weight), 0) > 0 THEN sum(e.weight * md.d) / sum(e.weight) ELSE 0.0 END
    AS avg_neighbor_degree
FROM cu LEFT JOIN e USING (customer_id) LEFT JOIN md USING (merchant_id) GROUP BY cu.customer_id
"""

CLUSTERING_COEFFICIENT_SQL = GRAPH_SQL + """
, nb AS (SELECT 'C:' || customer_id AS v, dst AS u FROM cu JOIN arcs ON arcs.src = 'C:' || customer_id),
tri AS (SELECT a.v, count(*) AS t FROM nb a JOIN nb b ON a.v = b.v AND a.u < b.u
        JOIN arcs x ON x.src = a.u AND x.dst = b.u GROUP BY a.v),
deg AS (SELECT v, count(*) AS d FROM nb GROUP BY v)
SELECT cu.customer_id,
  CASE WHEN coalesce(d, 0) < 2 THEN 0.0 ELSE 2.0 * coalesce(t, 0) / (d * (d - 1)) END AS clustering_coefficient
FROM cu LEFT JOIN deg ON deg.v = 'C:' || cu.customer_id LEFT JOIN tri ON tri.v = 'C:' || cu.customer_id
"""

MERCHANT_RISK_SQL = GRAPH_SQL + """
, er AS (SELECT e.customer_id, e.weight, coalesce(mr.risk, 0.0) AS risk FROM e LEFT JOIN mr USING (merchant_id))
SELECT cu.customer_id,
  coalesce(sum(risk), 0.0) AS merchant_risk_exposure,
  coalesce(avg(CASE WHEN risk > 0.5 THEN 1.0 ELSE 0.0 END), 0.0) AS high_risk_merchant_ratio,
  coalesce(max(risk), 0.0) AS max_merchant_risk,
  coalesce(CASE WHEN sum(weight) <> 0 THEN sum(weight * risk) / sum(weight) ELSE avg(risk) END, 0.0)
    AS weighted_avg_merchant_risk
FROM cu LEFT JOIN er USING (customer_id) GROUP BY cu.customer_id
"""

PEER_RISK_SQL = GRAPH_SQL + """
, er AS (SELECT e.customer_id, e.merchant_id, coalesce(cr.risk, 0.0) AS risk FROM e LEFT JOIN cr USING (customer_id)),
pp AS (SELECT a.customer_id, b.risk FROM er a JOIN er b
       ON a.merchant_id = b.merchant_id AND a.customer_id <> b.customer_id)
SELECT cu.customer_id,
  coalesce(avg(pp.risk), 0.0) AS peer_risk_exposure,
  coalesce(avg(CASE WHEN pp.risk > 0.5 THEN 1.0 ELSE 0.0 END), 0.0) AS high_risk_peer_ratio,
  count(*) FILTER (WHERE pp.risk > 0.5) AS num_risky_peers
FROM cu LEFT JOIN pp USING (customer_id) GROUP BY cu.customer_id
"""

DECAYED_RISK_SQL = GRAPH_SQL + """
, vk AS (SELECT CASE WHEN node_type = 'customer' THEN 'C:' ELSE 'M:' END || id AS v, node_type, id FROM vt),
x0 AS (SELECT vk.v, coalesce(r.risk, 0.0) AS x FROM vk LEFT JOIN
       (SELECT 'M:' || merchant_id AS v, risk FROM mr UNION ALL SELECT 'C:' || customer_id, risk FROM cr) r
       USING (v)),
x1 AS (SELECT a.dst AS v, CASE WHEN sum(a.weight) <> 0 THEN sum(a.weight * coalesce(x0.x, 0.0)) / sum(a.weight)
                              ELSE 0.0 END AS x
       FROM arcs a LEFT JOIN x0 ON x0.v = a.src GROUP BY a.dst),
x2 AS (SELECT a.dst AS v, CASE WHEN sum(a.weight) <> 0 THEN sum(a.weight * coalesce(x1.x, 0.0)) / sum(a.weight)
                              ELSE 0.0 END AS x
       FROM arcs a LEFT JOIN x1 ON x1.v = a.src GROUP BY a.dst)
SELECT vk.id AS customer_id, coalesce(x1.x, 0.0) + 0.5 * coalesce(x2.x, 0.0) AS decayed_risk
FROM vk LEFT JOIN x1 USING (v) LEFT JOIN x2 USING (v) WHERE vk.node_type = 'customer'
"""

_MEMBERSHIP_SQL = """
, best AS (SELECT customer_id, merchant_id FROM e
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY weight DESC, merchant_id) = 1),
mem AS (SELECT 'C:' || cu.customer_id AS v, coalesce(best.merchant_id, cu.customer_id) AS community_id
        FROM cu LEFT JOIN best USING (customer_id)
        UNION ALL SELECT 'M:' || id, id FROM vt WHERE node_type = 'merchant')
"""

COMMUNITY_STATS_SQL = GRAPH_SQL + _MEMBERSHIP_SQL + """
, sz AS (SELECT community_id, count(*) AS n FROM mem GROUP BY 1),
ein AS (SELECT a.community_id, count(*) AS k FROM e
        JOIN mem a ON a.v = 'C:' || e.customer_id JOIN mem b ON b.v = 'M:' || e.merchant_id
        WHERE a.community_id = b.community_id GROUP BY 1)
SELECT substr(m.v, 3) AS customer_id, sz.n AS community_size, m.community_id,
  CASE WHEN sz.n > 1 THEN 2.0 * coalesce(ein.k, 0) / (sz.n * (sz.n - 1)) ELSE 0.0 END AS community_density
FROM mem m JOIN sz USING (community_id) LEFT JOIN ein USING (community_id) WHERE m.v LIKE 'C:%'
"""

COMMUNITY_RISK_SQL = GRAPH_SQL + _MEMBERSHIP_SQL + """
, rk AS (SELECT 'M:' || merchant_id AS v, risk FROM mr UNION ALL SELECT 'C:' || customer_id, risk FROM cr),
cm AS (SELECT community_id, avg(rk.risk) AS r FROM mem LEFT JOIN rk USING (v) GROUP BY 1)
SELECT substr(m.v, 3) AS customer_id, m.community_id, cm.r AS community_risk_score
FROM mem m JOIN cm USING (community_id) WHERE m.v LIKE 'C:%'
"""


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted Louvain community of each customer at resolution 1."""
    gr = CustomerMerchantGraph(spark, data_dir)
    return g.customer_communities(gr.vertices, gr.edges, resolution=1.0)

LINKED_CUSTOMERS_SQL = CLEAN_TXNS_SQL + """
, t AS (
  SELECT *, txn_time::DATE AS day FROM tx WHERE NOT is_online AND merchant_id IS NOT NULL
), n AS (
  SELECT merchant_id, day, txn_time, customer_id, lag(customer_id) OVER w AS other,
         lag(txn_time) OVER w AS other_time
  FROM t WINDOW w AS (PARTITION BY merchant_id ORDER BY txn_time, transaction_id)
), m AS (
  SELECT DISTINCT least(customer_id, other) AS customer_a, greatest(customer_id, other) AS customer_b, merchant_id, day
  FROM n WHERE customer_id <> other AND other_time::DATE = day AND txn_time - other_time <= INTERVAL 30 MINUTE
), d AS (
  SELECT customer_id, count(DISTINCT (merchant_id, day)) AS days FROM t GROUP BY 1
)
SELECT customer_a, customer_b, count(*) AS n_meetings, count(DISTINCT merchant_id) AS n_merchants,
       min(day) AS first_met, max(day) AS last_met,
       count(*) / least(any_value(a.days), any_value(b.days)) AS overlap
FROM m JOIN d a ON a.customer_id = customer_a JOIN d b ON b.customer_id = customer_b
GROUP BY 1, 2 HAVING count(*) >= 2
"""
