"""The provider graph and its algorithms, built on joins and aggregations. No step collects the graph on one node."""
