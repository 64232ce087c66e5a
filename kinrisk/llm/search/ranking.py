"""Ranking all indexed documents for every query, block of queries by block of documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log, pmod, row_number, xxhash64

from kinrisk.llm.common.batches import iter_groups
from kinrisk.llm.common.tables import materialize_lookup_table
from kinrisk.llm.search.index import (
    DOC_ENTRY_DTYPE,
    POSTING_DTYPE,
    DOC_LIST_TERM,
    build_index,
    unpack,
)
from kinrisk.llm.search.masks import BitmapBlock, TopKHits, Ranking

LengthNorm = Callable[[np.ndarray], np.ndarray]

_TILE_KEYS = ("item_block", "block")
_HITS_SCHEMA = "item_block long, item long, item_id long, doc_id long, score long"
# The leaders of a query's tasks are merged in so many heats first, and then in a final.
_HEATS = 256


def rank_documents(
    index: DataFrame,
    items: DataFrame,
    ranking: Ranking = Ranking(),
    block_items: int = 1024,
) -> DataFrame:
    """The best documents for each ``item_id`` and its ``text``: ``rank``, ``doc_id``, ``score``.

    With ``N`` indexed documents of ``L`` terms, a term in ``df`` documents weighs
    ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. Each of its occurrences in the query adds
    ``w * (10^9 tf div (1000 tf + k1 m))`` for a document that has it ``tf`` times among ``n``
    terms, where ``m = 100 - b + b n N div L``. The result is exact.

    The queries are indexed like the documents, and both indexes are joined on the term. Only
    postings that some query asks for are shuffled, and neither side passes through the driver.

    Documents that score 0 are not returned, so a null or empty query has no rows; nor has one
    without an id. Equal scores rank by ascending ``doc_id``. A repeated document takes several
    ranks, and a repeated query gets its rows again. Queries of any length count whole. Other
    columns are ignored. If either table is empty, so is the result.

    Args:
        index: The documents, from :func:`build_index`.
        items: The queries.
        ranking: The parameters of the score, and the number of documents for a query.
        block_items: How many queries share one reading of the postings.
    """
    is_roster = col("term") == DOC_LIST_TERM
    totals = (
        index.filter(is_roster).agg(F.sum("n_texts"), F.sum("n_occurrences")).first()
    )
    n_docs, n_terms = (total or 0 for total in totals)

    asked = build_index(items, "item_id", block_items).selectExpr(
        "term", "block AS item_block", "postings AS askers"
    )
    needed = index.join(
        materialize_lookup_table(asked.select("term").distinct()), "term"
    )
    weight = floor(1000 * log((2 * n_docs + 2) / (2 * F.sum("n_texts") + 1)))
    weights = needed.groupBy("term").agg(weight.alias("weight"))
    weighted = materialize_lookup_table(
        asked.join(weights.filter(is_roster | (col("weight") > 0)), "term")
    )

    tiles = index.join(weighted, "term").select(
        *_TILE_KEYS, "term", "weight", "askers", "postings"
    )
    ordered = (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "term")
        .drop("term")
    )
    damping = partial(ranking.damping, n_docs=n_docs, n_terms=n_terms)
    hits = ordered.mapInArrow(
        partial(_search_tiles, ranking.top, damping), _HITS_SCHEMA
    )

    def best(rows: DataFrame, *heat: Column) -> DataFrame:
        order = Window.partitionBy("item_block", "item", *heat).orderBy(
            desc("score"), "doc_id"
        )
        ranked = rows.withColumn("rank", row_number().over(order))
        return ranked.filter(col("rank") <= ranking.top)

    finalists = best(hits, pmod(xxhash64("doc_id"), _HEATS))
    return best(finalists).select("item_id", "rank", "doc_id", "score")


def _search_tiles(
    top: int, damping: LengthNorm, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A query's leaders last through all tiles of a task, so its floor rises from tile to tile."""
    tiles = iter_groups(batches, *_TILE_KEYS)
    for item_block, of_items in groupby(
        tiles, key=lambda tile: tile["item_block"][0].as_py()
    ):
        hits = [
            {
                "item_block": item_block,
                "item": item,
                "item_id": item_id,
                "doc_id": doc,
                "score": n,
            }
            for (item, item_id), leaders in _top_k_per_query(
                of_items, top, damping
            ).items()
            for doc, n in zip(
                leaders.doc_ids.tolist(), leaders.scores.tolist(), strict=True
            )
        ]
        if hits:
            yield pa.RecordBatch.from_pylist(hits)


def _top_k_per_query(
    tiles: Iterable[pa.Table], top: int, damping: LengthNorm
) -> dict[tuple, TopKHits]:
    """The leaders of each query of one block, under its place there and its id."""
    leaders = defaultdict(partial(TopKHits, top))
    for tile in tiles:
        rosters, rows = tile.slice(0, 1), tile.slice(1)
        if not len(rows):
            continue
        (docs, _), (items, _) = (
            unpack(rosters[side], DOC_ENTRY_DTYPE) for side in ("postings", "askers")
        )
        block = BitmapBlock(
            docs["id"],
            damping(docs["length"]),
            *unpack(rows["postings"], POSTING_DTYPE),
        )

        askers, terms = unpack(rows["askers"], POSTING_DTYPE)
        weights = rows["weight"].to_numpy()[terms] * askers["count"]
        by_item = np.argsort(askers["place"], kind="stable")
        asking, starts = np.unique(askers["place"][by_item], return_index=True)
        for item, own in zip(
            asking.tolist(), np.split(by_item, starts[1:]), strict=True
        ):
            block.search(
                terms[own], weights[own], leaders[item, int(items["id"][item])]
            )
    return leaders
