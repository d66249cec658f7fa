"""Declared schemas of the eleven source tables, and their keys."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "structhpi": _schema(
        ("encounterId", LongType), ("catId", IntegerType), ("itemId", IntegerType),
        ("detailId", IntegerType), ("value", StringType),
    ),
    "enc": _schema(("encounterID", LongType), ("patientID", LongType), ("date", DateType)),
    "patients": _schema(
        ("pid", LongType), ("ControlNo", StringType), ("doctorId", LongType),
        ("deceased", IntegerType), ("deceasedDate", StringType),
    ),
    "users": _schema(
        ("uid", LongType), ("ulname", StringType), ("ufname", StringType),
        ("primaryservicelocation", LongType), ("delFlag", IntegerType), ("UserType", IntegerType),
        ("status", IntegerType), ("ptDob", DateType),
    ),
    "diagnosis": _schema(("EncounterId", LongType), ("ItemId", LongType)),
    "itemdetail": _schema(("itemID", LongType), ("propID", IntegerType), ("value", StringType)),
    "edi_facilities": _schema(("Id", LongType), ("Name", StringType)),
    "problemlist": _schema(
        ("patientId", LongType), ("asmtId", LongType), ("encounterId", LongType),
        ("AddedDate", StringType), ("logdate", DateType), ("deleteFlag", IntegerType),
    ),
    "pt_adv_directives": _schema(
        ("ptid", LongType), ("CODE", StringType), ("delflag", IntegerType), ("MDate", DateType),
    ),
    "edi_invoice": _schema(("Id", LongType), ("PatientId", LongType), ("ServiceDt", DateType)),
    "edi_inv_diagnosis": _schema(("InvoiceId", LongType), ("itemID", LongType)),
}

# Columns that identify a row of a keyed table; other tables are bags of rows.
KEYS: dict[str, tuple[str, ...]] = {
    "enc": ("encounterID",),
    "patients": ("pid",),
    "users": ("uid",),
    "edi_facilities": ("Id",),
    "edi_invoice": ("Id",),
    "itemdetail": ("itemID", "propID"),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
