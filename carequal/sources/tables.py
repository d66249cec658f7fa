"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carequal.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def check_schema(name: str, df: DataFrame, declared: StructType | None = None) -> DataFrame:
    """Select the declared columns of ``df`` in order, failing on a missing column or wrong type."""
    declared = declared or SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


# Formats whose files carry column names, so a declared schema is matched by name.
SELF_DESCRIBING = ("parquet", "orc")

# Stored tables whose columns were checked, by application and path.
_checked: set[tuple[str, str]] = set()


def checked_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table after checking the columns and types of every one of its files.

    A file that lacks a column would otherwise give NULLs without a word.
    """
    table = spark.read.format(fmt).load(path)
    if fmt in SELF_DESCRIBING:
        files = table.inputFiles()

        def check(file: str) -> None:
            one = spark.read.option("basePath", path).format(fmt).load(unquote(file))
            check_schema(f"{name} ({file})", one, SCHEMAS[name])

        if len(files) > 1:
            with ThreadPoolExecutor(16) as several:
                list(several.map(check, files))
    return check_schema(name, table)


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               verify: bool = False) -> DataFrame:
    """Read ``{location}/{name}.{fmt}`` with its declared schema.

    A missing column or a different type in any file raises ``SchemaMismatch``.  The
    files of a Parquet or ORC table are looked at once per application, or each
    time with ``verify=True``; after that the declared schema is handed to the
    reader, so later reads spend no job on it.
    """
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    seen = (spark.sparkContext.applicationId, path)
    if fmt in SELF_DESCRIBING and not verify and seen in _checked:
        return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)
    table = checked_table(spark, path, name, fmt)
    _checked.add(seen)
    return table


@dataclass(frozen=True)
class ClinicalTables:
    """The eleven source tables the measures read."""

    structhpi: DataFrame
    enc: DataFrame
    patients: DataFrame
    users: DataFrame
    diagnosis: DataFrame
    itemdetail: DataFrame
    edi_facilities: DataFrame
    problemlist: DataFrame
    pt_adv_directives: DataFrame
    edi_invoice: DataFrame
    edi_inv_diagnosis: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.enc.sparkSession

    def replace(self, **frames: DataFrame) -> "ClinicalTables":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(frames)
        return ClinicalTables(**current)


def clinical_tables(spark: SparkSession, location: str, fmt: str = "parquet",
                    verify: bool = False) -> ClinicalTables:
    """Lazily read all eleven source tables from ``location`` (one file or folder per table).

    Nothing is scanned here; each query prunes columns and pushes its filters
    into these scans.  ``verify=True`` checks every stored schema first.
    """
    return ClinicalTables(**{f.name: read_table(spark, location, f.name, fmt, verify)
                             for f in fields(ClinicalTables)})
