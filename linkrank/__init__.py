"""Link analysis on Spark DataFrames.

Load edge lists, clean and profile them, repair dead ends, and score every
vertex by a damped random walk (PageRank), for a fixed number of updates or
until the L1 change falls below a tolerance.  Every operator is a function
over DataFrames built from Spark's own joins, aggregates and expressions.
"""

from linkrank.plans.pagerank import PageRankResult, RankRun, pagerank, rank_together
from linkrank.plans.prepared import PreparedGraph, prepare_graph
from linkrank.sources.text_files import read_edges

__all__ = [
    "pagerank",
    "rank_together",
    "prepare_graph",
    "read_edges",
    "PageRankResult",
    "PreparedGraph",
    "RankRun",
]
