"""Naive reference implementations for validating the corpus operators."""

import duckdb


def assert_matches_sql(actual_df, data_dir: str, query: str) -> None:
    """Assert that the DataFrame matches a DuckDB query, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        relation = connection.sql(query)
        columns = relation.columns
        expected = relation.fetchall()
    assert expected and sorted(actual_df.select(*columns).collect()) == sorted(expected)


def find_connected_components(edges) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
