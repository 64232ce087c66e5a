"""Near-duplicate detection using an inverted index over MinHash signature coordinates."""

from kinrisk.llm.minhash.duplicates import drop_near_duplicates, find_near_duplicates
from kinrisk.llm.minhash.sketches import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "find_near_duplicates"]
