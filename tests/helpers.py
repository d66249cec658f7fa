"""Test helpers: building tiny clinical tables by hand and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from carequal.sources.schemas import SCHEMAS, TABLE_NAMES
from carequal.sources.tables import ClinicalTables

D = dt.date


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def as_bag(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def duck_views(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    got, want = as_bag(df.collect()), as_bag(rel.fetchall())
    assert got == want, f"only in Spark: {list((got - want).items())[:5]}; only in SQL: {list((want - got).items())[:5]}"


class Clinic:
    """A tiny clinic built row by row, for hand-made cases.

    Every name, id and score below is made up for the tests.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.rows: dict[str, list[tuple]] = {t: [] for t in TABLE_NAMES}
        self._ids = iter(range(1000, 10**6))
        self._items: dict[tuple[str, int], int] = {}

    def next_id(self) -> int:
        return next(self._ids)

    def item(self, code: str, prop: int = 13) -> int:
        key = (code, prop)
        if key not in self._items:
            self._items[key] = self.next_id()
            self.rows["itemdetail"].append((self._items[key], prop, code))
        return self._items[key]

    def facility(self, fid: int, name: str | None) -> int:
        self.rows["edi_facilities"].append((fid, name))
        return fid

    def provider(self, uid: int, last: str | None, first: str | None, location: int | None) -> int:
        self.rows["users"].append((uid, last, first, location, 0, 1, 0, None))
        return uid

    def patient(self, pid: int, control: str | None = "", doctor: int | None = 900, deceased: int | None = 0,
                deceased_date: str | None = "", dob: dt.date | None = D(2004, 6, 1), delflag: int | None = 0,
                user_type: int = 3, status: int | None = 0, home: int | None = None, user_row: bool = True) -> int:
        control = f"A{pid}" if control == "" else control
        self.rows["patients"].append((pid, control, doctor, deceased, deceased_date))
        if user_row:
            self.rows["users"].append((pid, f"Last{pid}", f"First{pid}", home, delflag, user_type, status, dob))
        return pid

    def visit(self, pid: int | None, date: dt.date | None, scores=(), codes=(), prop: int = 13) -> int:
        eid = self.next_id()
        self.rows["enc"].append((eid, pid, date))
        for s in scores:
            self.rows["structhpi"].append((eid, 257803, 12325, 15, s))
        for c in codes:
            self.rows["diagnosis"].append((eid, self.item(c, prop)))
        return eid

    def problem(self, pid: int, code: str, added: str | None, encounter: int = 0,
                logdate: dt.date = D(2018, 1, 1), deleted: int | None = 0) -> None:
        self.rows["problemlist"].append((pid, self.item(code), encounter, added, logdate, deleted))

    def directive(self, pid: int, code: str, date: dt.date | None, deleted: int = 0) -> None:
        self.rows["pt_adv_directives"].append((pid, code, deleted, date))

    def claim(self, pid: int | None, date: dt.date | None, codes=()) -> None:
        iid = self.next_id()
        self.rows["edi_invoice"].append((iid, pid, date))
        for c in codes:
            self.rows["edi_inv_diagnosis"].append((iid, self.item(c)))

    def tables(self) -> ClinicalTables:
        frames = {t: self.spark.createDataFrame(self.rows[t], SCHEMAS[t]) for t in TABLE_NAMES}
        return ClinicalTables(**frames)


def base_clinic(spark: SparkSession) -> Clinic:
    """Provider 900 at NORTHFIELD FAMILY MEDICINE (facility 1), plus the other named facilities."""
    c = Clinic(spark)
    c.facility(1, "NORTHFIELD FAMILY MEDICINE")
    c.facility(2, "RIVERBEND CLINIC")
    c.facility(3, "Urgent Care")
    c.facility(4, "urgent care")
    c.facility(5, "Echo Lake")
    c.facility(11, "LAKESHORE CLINIC")
    c.provider(900, "Smith", "Ann", 1)
    c.provider(901, "Jones", "Bo", 2)
    c.provider(902, "Urgent", "Doc", 4)
    c.provider(903, "Lake", "Doc", 5)
    c.provider(904, "Shore", "Doc", 11)
    return c
