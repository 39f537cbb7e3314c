"""Payment-graph analyses: related clients and hub accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import graph
from martflow.operators.ledger import known_accounts
from martflow.plans.bank import bank_tables
from martflow.sources import tables


def client_payment_components(spark: SparkSession, root: str) -> DataFrame:
    """Per client: the smallest ClientId of its connected component and the component size.

    Two clients are linked when a posting (any date) moves money between
    accounts they own.  Postings on unknown accounts or owners add no link.
    """
    t = bank_tables(spark, root)
    owners = known_accounts(t.accounts, t.clients).select("AccountId", "ClientId")
    payer = owners.select(F.col("AccountId").alias("AccountDB"), F.col("ClientId").alias("src"))
    payee = owners.select(F.col("AccountId").alias("AccountCR"), F.col("ClientId").alias("dst"))
    pairs = (
        t.operations.select("AccountDB", "AccountCR")
        .distinct()
        .join(payer, "AccountDB")
        .join(payee, "AccountCR")
        .select("src", "dst")
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    vertices = t.clients.select(F.col("ClientId").alias("id"))
    labels = graph.connected_components(vertices, pairs)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("ComponentSize"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("ClientId"), F.col("component").alias("ComponentId"), "ComponentSize"
    )


def account_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of accounts in the money-flow graph of all postings (weights = posting counts)."""
    ops = tables.read_table(spark, root, tables.OPERATION)
    edges = ops.select(F.col("AccountDB").alias("src"), F.col("AccountCR").alias("dst"), F.lit(1).cast("long").alias("w"))
    ranks = graph.flow_rank(edges)
    return ranks.select(F.col("id").alias("AccountId"), F.col("rank").alias("FlowRank"))


# Independent DuckDB statement of the components (reachability by a recursive
# query), over the source tables registered as views; used by the tests.
CLIENT_PAYMENT_COMPONENTS_DUCKDB = """
WITH RECURSIVE owner AS (
    SELECT a.AccountId, a.ClientId FROM bank_account a JOIN bank_client c ON a.ClientId = c.ClientId
), pairs AS (
    SELECT DISTINCT p.ClientId AS a, q.ClientId AS b
    FROM ledger_operation o
    JOIN owner p ON p.AccountId = o.AccountDB JOIN owner q ON q.AccountId = o.AccountCR
    WHERE p.ClientId <> q.ClientId
), links AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reach(id, comp) AS (
    SELECT ClientId, ClientId FROM bank_client
    UNION
    SELECT l.b, r.comp FROM reach r JOIN links l ON l.a = r.id
), labels AS (
    SELECT id, min(comp) AS comp FROM reach GROUP BY id
)
SELECT id, comp, count(*) OVER (PARTITION BY comp) FROM labels
"""
