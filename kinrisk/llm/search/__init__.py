"""Exact BM25 search over a corpus for batches of queries."""

from kinrisk.llm.search.index import build_index
from kinrisk.llm.search.masks import Ranking
from kinrisk.llm.search.ranking import rank_documents

__all__ = ["Ranking", "build_index", "rank_documents"]
