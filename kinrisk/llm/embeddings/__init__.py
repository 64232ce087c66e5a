"""Near-duplicate vector detection by sorted-neighbourhood search on locality-sensitive hashes."""

from kinrisk.llm.embeddings.duplicates import find_similar_vectors
from kinrisk.llm.embeddings.passes import Search

__all__ = ["Search", "find_similar_vectors"]
