"""Jobs over the two buyer-seller networks: all non-self payments, and the fraud edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import graph as G
from payscope.plans.context import companies, payments, write_job_table
from payscope.sources.tables import PAYMENTS, read_table, step_table


def transaction_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple undirected edges between buyers and sellers of cleaned payments."""
    return G.simple_edges(read_table(spark, data_dir, PAYMENTS))  # repeated rows give no further edge


def fraud_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fraud edge list (the ``fraud_transaction`` table); returns the stored rows."""
    edges = G.fraud_edges(payments(spark, data_dir), companies(spark, data_dir))
    return write_job_table(spark, data_dir, "fraud_transaction", edges)


def fraud_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple undirected edges of the fraud graph."""
    return G.simple_edges(G.fraud_edges(read_table(spark, data_dir, PAYMENTS), companies(spark, data_dir)))


def _components(edges: DataFrame) -> DataFrame:
    return G.connected_components(edges)


def transaction_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component label (smallest member id) of every transaction-graph vertex."""
    return _components(transaction_graph_edges(spark, data_dir))


def fraud_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component label (smallest member id) of every fraud-graph vertex."""
    return _components(fraud_graph_edges(spark, data_dir))


def transaction_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex count and size rank of every transaction-graph component."""
    return G.component_sizes(transaction_graph_components(spark, data_dir))


def fraud_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex count and size rank of every fraud-graph component."""
    return G.component_sizes(fraud_graph_components(spark, data_dir))


def fraud_outside_largest_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-graph vertices outside the largest component, with their component."""
    return G.select_component(fraud_graph_components(spark, data_dir), 1, complement=True)


def _largest_subgraph(edges: DataFrame) -> DataFrame:
    edges = step_table(edges)  # read for the components and again for their edges
    members = G.select_component(_components(edges), 1)
    return G.subgraph(edges, members)


def transaction_largest_component_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five degree centralities in the transaction graph's largest component."""
    return G.degree_centrality(_largest_subgraph(transaction_graph_edges(spark, data_dir)))


def fraud_largest_component_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five degree centralities in the fraud graph's largest component."""
    return G.degree_centrality(_largest_subgraph(fraud_graph_edges(spark, data_dir)))


def transaction_largest_component_eigenvector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five eigenvector centralities in the transaction graph's largest component."""
    scores = G.eigenvector_centrality(_largest_subgraph(transaction_graph_edges(spark, data_dir)))
    return G.top_scores(scores, "eigenvector_centrality")


def fraud_largest_component_eigenvector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five eigenvector centralities in the fraud graph's largest component."""
    scores = G.eigenvector_centrality(_largest_subgraph(fraud_graph_edges(spark, data_dir)))
    return G.top_scores(scores, "eigenvector_centrality")


def transaction_central_node_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows of the most connected vertex of the transaction graph's largest component."""
    return G.central_node_profile(_largest_subgraph(transaction_graph_edges(spark, data_dir)),
                                  companies(spark, data_dir))


def fraud_central_node_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows of the most connected vertex of the fraud graph's largest component."""
    return G.central_node_profile(_largest_subgraph(fraud_graph_edges(spark, data_dir)),
                                  companies(spark, data_dir))


def transaction_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and hub marker of every transaction-graph vertex."""
    return G.graph_node_table(transaction_graph_edges(spark, data_dir))


def fraud_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and hub marker of every fraud-graph vertex."""
    return G.graph_node_table(fraud_graph_edges(spark, data_dir))


def fraud_registration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered share of fraud-graph vertices, whole graph and outside the largest component."""
    return G.registration_coverage(fraud_graph_components(spark, data_dir), companies(spark, data_dir))


def transaction_second_component_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments inside the transaction graph's second-largest component."""
    tx = payments(spark, data_dir)
    members = G.select_component(_components(G.simple_edges(tx)), 2)
    return G.component_transactions(tx, members)


def transaction_second_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows of the transaction graph's second-largest component."""
    members = G.select_component(transaction_graph_components(spark, data_dir), 2)
    return G.component_members(companies(spark, data_dir), members)


def fraud_second_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows of the fraud graph's second-largest component."""
    members = G.select_component(fraud_graph_components(spark, data_dir), 2)
    return G.component_members(companies(spark, data_dir), members)
