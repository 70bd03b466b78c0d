"""Graph analysis of the station network: connected components, distances, reachability and centrality."""
