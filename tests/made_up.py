"""Small input tables for tests. All people, claims, diagnoses and deaths are synthetic."""

from __future__ import annotations

import random
import sqlite3
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import closing
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinrisk.conditions import INDICATIONS, RISK_FACTOR_WEIGHTS
from kinrisk.sources.tables import SCHEMAS

Record = dict[str, Any]
Tables = dict[str, list[Record]]

OPIOID = "00000000001"
OVERDOSE_CODES = (
    "9650",
    "96500",
    "96501",
    "E8500",
    "E8501",
    "T401X1A",
    "T402X1A",
    "T402X5A",
)
CLAIM_COLUMNS = "enrolid ndcnum svcdate month daysupp qty metqty refill pddate".split()

day = date.fromisoformat


def write_records(path: Path, table: str, records: Sequence[Record]) -> None:
    """Write one Parquet file with the schema of an input table. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all input tables to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_records(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_database(
    path: Path, tables: dict[str, Sequence], columns: Sequence[str] = CLAIM_COLUMNS
) -> None:
    """Create and populate tables in a SQLite database."""
    placeholders = ", ".join("?" * len(columns))
    with closing(sqlite3.connect(path)) as conn, conn:
        for table, rows in tables.items():
            conn.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
            conn.executemany(f"INSERT INTO {table} VALUES ({placeholders})", rows)


def write_claim_databases(
    data_dir: Path, claims: Sequence[Record], suffix: str = ".db"
) -> None:
    """Write claims in the raw delivery layout: one database per year, one table per source."""
    shards = defaultdict(list)
    for claim in claims:
        date_columns = [name for name in ("svcdate", "pddate") if claim.get(name)]
        epoch_days = {
            name: (claim[name] - day("1970-01-01")).days for name in date_columns
        }
        table = f"rx_core_{claim['source']}_{claim['year'] % 100:02}"
        shards[table].append(
            [(claim | epoch_days).get(column) for column in CLAIM_COLUMNS]
        )
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in shards.items():
        write_database(data_dir / f"{table[-2:]}{suffix}", {table: rows})


def make_fill(enrolid: int | None, svcdate: str, **overrides: Any) -> Record:
    """Build a prescription claim for ``OPIOID`` with default values and optional overrides."""
    fill_date = day(svcdate)
    defaults = {
        "ndcnum": OPIOID,
        "daysupp": 10,
        "metqty": 20.0,
        "source": "ccae",
        "year": fill_date.year,
    }
    return {
        "enrolid": enrolid,
        "svcdate": fill_date,
        "month": fill_date.month,
        **defaults,
        **overrides,
    }


def make_edge_case_tables(seed: int = 1, n_households: int = 60) -> Tables:
    """Generate tables with many boundary dates, ties, conflicts, nulls, duplicates and bad codes."""
    return _TableGenerator(seed).tables(n_households)


class _TableGenerator:
    # Day offsets at, just below and just above the window lengths used by the jobs.
    STEPS = (
        0,
        0,
        1,
        1,
        2,
        7,
        8,
        29,
        30,
        31,
        32,
        59,
        60,
        61,
        90,
        91,
        120,
        121,
        364,
        365,
        366,
        367,
    )

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.groups = list(
            dict.fromkeys([*RISK_FACTOR_WEIGHTS, *INDICATIONS, "dependence"])
        )
        self.drugs = [f"{i:011}" for i in range(1, 25)]

    def pick(self, *options: Any) -> Any:
        return self.random.choice(options)

    def after(self, start: date) -> date:
        return start + timedelta(self.pick(*self.STEPS))

    def edge(self, year: int) -> date:
        """Return a random date at or near the start of a month in ``year`` to ``year + 2``."""
        month_start = date(year + self.pick(0, 1, 2), self.random.randint(1, 12), 1)
        return month_start + timedelta(self.pick(0, 0, 0, -1, -1, 1, -30, -31, 14))

    def spoil(self, records: list[Record], *nullable: str) -> list[Record]:
        """Set a few values to null in place and return the records with a few duplicates added."""
        for record in records:
            record.update(
                {name: None for name in nullable if self.random.random() < 0.04}
            )
        return records + self.random.sample(records, len(records) // 10)

    def tables(self, n_households: int) -> Tables:
        tables: Tables = {name: [] for name in SCHEMAS}
        for new_enrolid, (enrolid, year) in enumerate(self.people(n_households)):
            if self.random.random() < 0.95:
                in_cohort = self.random.random() < 0.6
                id_mapping = {
                    "new_enrolid": new_enrolid,
                    "enrolid": enrolid,
                    "in_cohort": in_cohort,
                }
                tables["crosswalk"].append(id_mapping)
            tables["spells"] += self.spells(enrolid, year)
            tables["enrollment_detail"] += self.enrollment_detail(new_enrolid, year)
            tables["enrollees"] += self.enrollees(new_enrolid)
            tables["rx_claims"] += self.claims(enrolid, year)
            for table, record in self.care(new_enrolid, enrolid, year):
                tables[table].append(record)
        nullable = {
            "rx_claims": "enrolid ndcnum svcdate month daysupp qty metqty refill pddate",
            "spells": "dtstart dtend dobyr sex emprel rx msa",
            "enrollment_detail": "dtstart dtend egeoloc msa",
            "enrollees": "sex dobyr",
            "inpatient_visits": "dx admdate disdate",
            "outpatient_visits": "dx svcdate emergency",
            "deaths": "death_date underlying contributing",
        }
        corrupted = {
            name: self.spoil(tables[name], *cols.split())
            for name, cols in nullable.items()
        }
        return {**tables, **corrupted, **self.drug_tables(), **self.other_code_tables()}

    def people(self, n_households: int) -> Iterator[tuple[int, int]]:
        for household in range(n_households):
            efamid = household + self.pick(1, 5_000_000_000)
            year = self.pick(2000, 2009, 2009, 2016, 2019)
            for member in self.random.sample(
                [0, 1, 2, 3, 50, 99], self.random.randint(1, 5)
            ):
                yield efamid * 100 + member, year

    def spells(self, enrolid: int, year: int) -> Iterator[Record]:
        dobyr = self.pick(None, 1940, 1965, 1966, 1984, 1992, 1998, 2011)
        sex = self.pick(1, 2)
        for _ in range(self.pick(0, 1, 2, 3, 3, 4)):
            yield {
                "enrolid": enrolid,
                "dtstart": self.edge(year - 1),
                "dtend": self.edge(year + 1),
                "dobyr": self.pick(dobyr, dobyr, dobyr, dobyr, 1970),
                "sex": self.pick(sex, sex, sex, 2),
                "emprel": self.pick(1, 2, 3, 4),
                "rx": self.pick(0, 1, 1),
                "msa": self.random.randint(1, 9),
            }

    def enrollment_detail(self, new_enrolid: int, year: int) -> Iterator[Record]:
        msa = self.pick(None, 1, 2)
        for month in range(year * 12, year * 12 + self.pick(0, 14, 36, 36, 36)):
            start = date(month // 12, month % 12 + 1, 1)
            end = (start + timedelta(31)).replace(day=1) - timedelta(1)
            if self.random.random() < 0.15:
                start = start + timedelta(self.pick(0, 0, 1, 14, 40))
                end = end + timedelta(self.pick(-1, -2, 0, 14, 70))
                msa = self.pick(msa, msa, 3)
            delivery_year = min(
                max(start.year + self.pick(0, 0, 0, 0, 1, 12), 2001), 2020
            )
            location = {"egeoloc": 101, "msa": msa}
            yield {
                "new_enrolid": new_enrolid,
                "dtstart": start,
                "dtend": end,
                **location,
                "year": delivery_year,
            }

    def enrollees(self, new_enrolid: int) -> Iterator[Record]:
        # The malformed values are intentional.
        for _ in range(self.pick(0, 1, 1, 1, 2, 2, 3)):
            yield {
                "new_enrolid": new_enrolid,
                "year": 2010,
                "source": self.pick("ccae", "mdcr"),
                "sex": self.pick(
                    "1", "1", "2", "2", " 2 ", "9", "U", "", "２", "1\n", "+1"
                ),
                "dobyr": self.pick(
                    "1970", "1970", "1985 ", "0042", "2011", "19?4", "1968.0", " "
                ),
            }

    def claims(self, enrolid: int, year: int) -> Iterator[Record]:
        fill_date = self.edge(year)
        for _ in range(self.pick(0, 2, 8, 20)):
            fill_date = self.pick(
                self.edge(year), self.after(fill_date), fill_date + timedelta(5)
            )
            yield {
                "enrolid": enrolid,
                "ndcnum": self.pick(
                    *self.drugs, *self.drugs[:12], "1", OPIOID + " ", OPIOID + "\n"
                ),
                "svcdate": fill_date,
                "month": fill_date.month,
                "daysupp": self.pick(-30, 0, 1, 5, 12, 13, 30, 30, 31, 60, 999),
                "qty": 1.0,
                "metqty": self.pick(
                    -30.0, 0.0, 0.1, 10.0, 12.0, 22.5, 30.0, 60.0, 90.0, 2.0e6
                ),
                "refill": self.pick(0, 1),
                "pddate": self.after(fill_date) - timedelta(self.pick(0, 0, 3)),
                "source": self.pick("ccae", "ccae", "mdcr"),
                "year": min(
                    max(fill_date.year + self.pick(0, 0, 0, 0, 1, 10), 2001), 2020
                ),
            }

    def care(
        self, new_enrolid: int, enrolid: int, year: int
    ) -> Iterator[tuple[str, Record]]:
        discharge_date = self.edge(year - 1)
        other_codes = (
            "t402x1a",
            "965.00",
            "E85009",
            "T409",
            "LOOP1",
            "BOTH",
            *self.groups,
        )
        for _ in range(self.pick(0, 3, 8, 14)):
            admit_date = self.pick(
                self.after(discharge_date), discharge_date, self.edge(year)
            )
            for _ in range(self.pick(1, 1, 2, 3)):
                visit = {
                    "new_enrolid": new_enrolid,
                    "dx": self.pick(*OVERDOSE_CODES, *other_codes),
                }
                if self.random.random() < 0.4:
                    discharge_date = admit_date + timedelta(
                        self.pick(0, 0, 1, 3, 45, -40, -400)
                    )
                    yield "inpatient_visits", {
                        **visit,
                        "admdate": admit_date,
                        "disdate": discharge_date,
                    }
                else:
                    discharge_date, visit["emergency"] = admit_date, self.pick(
                        True, False
                    )
                    yield "outpatient_visits", {**visit, "svcdate": admit_date}
            if self.random.random() < 0.15:
                yield "deaths", self.death(enrolid, admit_date)

    def death(self, enrolid: int, admit_date: date) -> Record:
        return {
            "enrolid": enrolid,
            "death_date": admit_date + timedelta(self.pick(-1, 0, 0, 30, 31)),
            "underlying": self.pick("X42", "X85", "Y149", "X64", "X45", "x42"),
            "contributing": self.pick(["T402"], [None, "T4031"], ["T401"], [None], []),
        }

    def drug_tables(self) -> Tables:
        classes = ("benzodiazepine", "stimulant", "antidepressant", "cough")
        drug_records = [
            {
                "ndcnum": code,
                "generid": self.pick(None, 1, 2, 3),
                "gennme": self.pick("Morphine", " MORPHINE ", "Codéine", " ", None),
                "prodnme": self.pick(
                    'Plain, "coated"', "two\nlines", "back\\slash ", None
                ),
                "thercls": "opioid" if i < 14 else classes[i % 4],
                "dea_class": self.pick(None, 0, 2, 2, 3, 5, 9),
                "strength": self.pick(
                    None, Decimal(0), *map(Decimal, ["5", "7.5", "10", "20"] * 2)
                ),
                "mme_factor": self.pick(None, *map(Decimal, ["0.15", "1", "1.5"] * 3)),
                "dose_unit": self.pick("pill", "pill", "patch", "ml", None),
            }
            for i, code in enumerate(self.drugs)
            if i != 5
        ]
        lists = {
            "A": [*self.drugs[:8], OPIOID, None],
            "B": [*self.drugs[4:12], "77", None],
        }
        entries = [
            {"ndcnum": code, "list_name": name}
            for name in lists
            for code in lists[name]
        ]
        return {"drug_dictionary": drug_records, "opioid_code_lists": entries}

    def other_code_tables(self) -> Tables:
        nodes = [
            *((code, 9, "9650", None) for code in ("96500", "96501")),
            *(
                (code, 10, "T40", None)
                for code in ("T401X1A", "T402X1A", "T402X5A", "T409")
            ),
            *(
                (group, 10, parent, group)
                for parent, group in zip([None, *self.groups], self.groups)
            ),
            ("9650", 9, "ABSENT", None),
            ("E8500", 9, None, None),
            ("E85009", 9, "E8500", None),
            ("T40", 10, None, None),
            ("T402X1A", 9, None, None),
            ("SELF", 9, "SELF", None),
            ("LOOP1", 9, "LOOP2", None),
            ("LOOP2", 9, "LOOP3", None),
            ("LOOP3", 9, "LOOP1", None),
            ("BOTH", 9, "LOOP1", "cancer"),
            ("BOTH", 10, "T40", "surgery"),
        ]
        columns = ("code", "icd_version", "parent_code", "condition_group")
        areas = [
            {
                "msa": msa,
                "egeoloc": 101,
                "region_name": f"Region {msa % 4}",
                "urban": msa % 3 > 0,
                "median_income": None if msa == 4 else 30_000 + 7_000 * msa,
            }
            for msa in range(1, 9)
        ]
        return {
            "dx_vocabulary": [dict(zip(columns, node)) for node in nodes],
            "areas": areas,
        }
