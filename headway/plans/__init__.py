"""Jobs: each reads the feed tables from a data folder, runs the operators and
writes the catalog tables that notebooks and dashboards query."""
