"""Incrementally loaded store of prescription claims for a list of drug codes."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from datetime import date
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from kinrisk.operators.codes import compute_code_digest, filter_by_codes, collect_codes
from kinrisk.operators.frames import compute_net_changes, union_by_name
from kinrisk.sources import files, ledger
from kinrisk.sources.delivery_table import DeliveryTable, partition_by_year
from kinrisk.sources.layouts import lookup_writer
from kinrisk.sources.ledger import Shard, in_shards
from kinrisk.sources.scratch import scratch_scope
from kinrisk.sources.sqlite_files import databases_by_shard, find_databases
from kinrisk.sources.sqlite_source import TABLE_PREFIXES, read_shards
from kinrisk.sources.tables import SCHEMAS, InputError, literal_table


class FillStore:
    """Fills partitioned by delivery year and optimized for lookup by person and by drug.

    Claims are ingested from yearly databases, Parquet files or both, and a shared ledger ensures
    that each is stored exactly once. A *shard*, the claims of one year and source, can later be
    corrected or withdrawn as a whole. Each delivery records the net count and date range of the
    fills added or removed, so downstream tables can detect stale data without scanning the fills.

    Args:
        spark: The Spark session used to read the store.
        folder: The root directory of the store.
        codes: The drug codes to keep. A store built with a different code list is rejected.
    """

    def __init__(self, spark: SparkSession, folder: str, codes: DataFrame) -> None:
        self._spark, self._codes = spark, codes
        self._table = DeliveryTable(
            spark,
            folder,
            SCHEMAS["rx_claims"],
            partition_by_year("year"),
            settings={"codes": compute_code_digest(codes)},
            writer=lookup_writer,
        )

    def add_databases(self, database_dir: str) -> None:
        """Ingest new fills from a directory of databases, pushing down the drug code filter."""
        code_filter = col("ndcnum").isin(collect_codes(self._codes))
        with scratch_scope():
            pending = ledger.pending_databases(
                self._spark, self._table, database_dir, where=code_filter
            )
            for delivery, new_fills in pending:
                self._add(delivery, new_fills)

    def add_files(self, claims: DataFrame) -> None:
        """Ingest new fills from a scan of Parquet files."""
        fills = filter_by_codes(claims, "ndcnum", self._codes).select(
            *self._table.columns
        )
        with scratch_scope():
            for delivery, new_fills in ledger.pending_deliveries(
                self._table, fills, save=True
            ):
                self._add(delivery, new_fills)

    def correct_from_files(self, claims: DataFrame) -> None:
        """Overwrite the shards found in a scan of Parquet files with the fills from that scan.

        The files must contain complete shards. The same files correct a shard only once, so a rerun
        is idempotent and preserves fills that were added after the correction.
        """
        if not (pending := self._uncorrected(ledger.files_by_shard(claims))):
            return
        fills = filter_by_codes(
            claims.filter(in_shards(pending)), "ndcnum", self._codes
        )
        with scratch_scope():
            delivery, staged = ledger.build_full_delivery(
                fills.select(*self._table.columns)
            )
            self._replace(
                pending, staged, delivery | {"corrections": list(pending.values())}
            )

    def correct_from_databases(self, database_dir: str) -> None:
        """Like :meth:`correct_from_files`, for a directory of databases. A table may be empty."""
        databases = find_databases(database_dir)
        shard_files = databases_by_shard(databases, TABLE_PREFIXES["rx_claims"])
        if not (pending := self._uncorrected(shard_files)):
            return
        to_read = {
            record: databases[record]
            for shard in pending
            for record in shard_files[shard]
        }
        predicate = in_shards(pending) & col("ndcnum").isin(collect_codes(self._codes))
        fills = read_shards(
            self._spark, list(to_read.values()), where=predicate, with_file=True
        )
        with scratch_scope():
            delivery, staged = ledger.build_full_delivery(fills)
            self._replace(
                pending, staged, delivery | {"corrections": list(pending.values())}
            )

    def withdraw(self, shards: Collection[Shard]) -> None:
        """Delete all fills in ``shards``. Only a correction can restore the same fills."""
        self._replace(shards, self._table.read(parts=()), {})

    def read(self, filled_between: tuple[date, date] | None = None) -> DataFrame:
        """Read all fills, or those in a date range, pruning partitions that do not overlap it."""
        if filled_between is None:
            return self._table.read()
        start, end = filled_between
        years = {
            year
            for year, first, last in self._periods()
            if first <= end and last >= start
        }
        return self._table.read(years).filter(col("svcdate").between(start, end))

    def n_deliveries(self) -> int:
        """Return the number of committed deliveries."""
        return len(self._table.deliveries())

    def n_fills(self) -> int:
        """Return the number of stored fills."""
        return sum(
            shard.n_rows
            for shard in ledger.get_shard_states(self._table.deliveries()).values()
        )

    def audit(self, expected_shards: Iterable[Shard]) -> DataFrame:
        """Report each shard's status and whether its stored fills match the delivered ones."""
        return ledger.reconcile(self._table, expected_shards)

    def periods_filled(self, since_delivery: int = 0) -> set[tuple[date, date]]:
        """Return per-year date ranges of the fills added or removed after ``since_delivery``."""
        return {(first, last) for _, first, last in self._periods(since_delivery)}

    def _periods(self, since_delivery: int = 0) -> Iterator[tuple[int, date, date]]:
        for summary in self._contents(since_delivery):
            if summary["first"]:
                yield summary["year"], *map(
                    date.fromisoformat, (summary["first"], summary["last"])
                )

    def _contents(self, since_delivery: int = 0) -> list[dict[str, Any]]:
        entries = self._table.deliveries()[since_delivery:]
        return [summary for entry in entries for summary in entry.get("contents", ())]

    def _add(self, delivery: dict[str, Any], staged: DataFrame) -> None:
        self._refuse_reissues(delivery, staged)
        entry = delivery | {
            "contents": _summarize_changes(staged.withColumn("change", lit(1)))
        }
        self._table.commit([entry], staged, rebalance=False)

    def _uncorrected(self, shard_files: Mapping[Shard, list[str]]) -> dict[Shard, str]:
        """Map each shard that these files have not yet corrected to an idempotency key."""
        applied = {
            key
            for entry in self._table.deliveries()
            for key in entry.get("corrections", ())
        }
        keys = {
            shard: files.digest([shard, records])
            for shard, records in shard_files.items()
        }
        return {shard: key for shard, key in keys.items() if key not in applied}

    def _replace(
        self, shards: Collection[Shard], staged: DataFrame, delivery: dict[str, Any]
    ) -> None:
        """Replace ``shards``, recording only net changes and rewriting only the affected years."""
        stored = self._table.read({year for year, _ in shards})
        summaries = _summarize_changes(
            compute_net_changes(stored.filter(in_shards(shards)), staged)
        )
        entry = delivery | {"replaces": sorted(shards), "contents": summaries}
        if years := sorted({summary["year"] for summary in summaries}):
            fills = union_by_name([stored.filter(~in_shards(shards)), staged]).filter(
                col("year").isin(years)
            )
            self._table.commit([entry], fills, replaces=years, rebalance=False)
        else:
            self._table.record([entry])

    def _refuse_reissues(self, delivery: dict[str, Any], staged: DataFrame) -> None:
        """Raise if a delivery is a strict superset of a shard's fills, as in an extended copy.

        Only shards that would more than double are compared, which bounds the read by the size of
        the delivery. Shards with one distinct claim are skipped, since a claim can validly repeat.
        """
        stored_states = ledger.get_shard_states(self._table.deliveries())
        candidates = {
            shard
            for shard, incoming_state in ledger.get_shard_states([delivery]).items()
            if incoming_state.n_rows > stored_states[shard].n_rows
            if len(
                {row for part in stored_states[shard].parts for row in part.witnesses}
            )
            > 1
        }
        if not candidates:
            return
        stored = self._table.read({year for year, _ in candidates})
        missing = compute_net_changes(stored, staged).filter(
            in_shards(candidates) & (col("change") < 0)
        )
        if reissued := candidates - set(
            missing.select("year", "source").distinct().collect()
        ):
            names = ", ".join(f"{source} {year}" for year, source in sorted(reissued))
            raise InputError(
                f"all fills of {names} came again with others: send a correction"
            )


def summarize_shards(
    fills: DataFrame, years: range, sources: Collection[str]
) -> DataFrame:
    """Compute the fill count, distinct person and drug counts, and date range per year and source.

    The result has a row for every expected shard and for any other shard that contains fills.
    """
    shards = literal_table(
        fills.sparkSession, product(years, sources), "year int, source string"
    )
    return (
        union_by_name([fills.withColumn("is_fill", lit(True)), shards])
        .groupBy("year", "source")
        .agg(
            count("is_fill").alias("n_fills"),
            count_distinct("enrolid").alias("n_people"),
            count_distinct("ndcnum").alias("n_codes"),
            F.min("svcdate").alias("first_svcdate"),
            F.max("svcdate").alias("last_svcdate"),
        )
    )


def _summarize_changes(changes: DataFrame) -> list[dict[str, Any]]:
    """Return the net change in fill count and the date range per delivery year and fill year."""
    # Treat dates outside Python's supported range as null; they fall outside every study period.
    fill_date = when(
        F.year("svcdate").between(date.min.year, date.max.year), col("svcdate")
    )
    summaries = changes.groupBy("year", F.year(fill_date).alias("filled_in")).agg(
        F.sum("change").alias("n_fills"),
        F.min(fill_date).cast("string").alias("first"),
        F.max(fill_date).cast("string").alias("last"),
    )
    return [row.asDict() for row in summaries.collect()]
