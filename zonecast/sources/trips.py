"""Readers for the raw trip files, the zone lookup and the study register.

Trip files of different periods differ: a zone id is an int in one month and a bigint in the
next, a column is spelled another way, a new fee appears. Files are therefore grouped by the
schema in their footers; each group is one scan, whose columns are brought to common names and
types, and the scans are united. Nothing is cast to a narrower type, so values stay as they are.

Only footers are read up front; the data scans stay lazy, so Catalyst still prunes columns and
pushes filters into every scan. A used column that is missing or of a wrong kind raises before
any job writes output.
"""

from __future__ import annotations

import urllib.parse
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.schemas import (
    TRIP_SCHEMA,
    USED_TRIP_COLUMNS,
    ZONE_LOOKUP_SCHEMA,
    ZONE_STUDY_SCHEMA,
)

_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATS = (T.FloatType, T.DoubleType)
_TIMES = (T.DateType, T.TimestampType, T.TimestampNTZType)
FOOTER_READERS = 16


class SchemaMismatch(ValueError):
    """A used column is missing from the input or cannot be cast."""


def common_type(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The narrowest type that holds the values of both, or None if only text would."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    for kinds in (_INTEGERS, _FLOATS, _TIMES):
        if isinstance(a, kinds) and isinstance(b, kinds):
            return max(a, b, key=lambda t: kinds.index(type(t)))
    if isinstance(a, (*_INTEGERS, *_FLOATS, T.DecimalType)) and isinstance(b, (*_INTEGERS, *_FLOATS, T.DecimalType)):
        return T.DoubleType()
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        element = common_type(a.elementType, b.elementType)
        return T.ArrayType(element) if element else None
    return None


def common_schema(schemas: Sequence[T.StructType], names: Iterable[str] = ()) -> T.StructType:
    """One field for each column of any schema; names that differ in case are one column.

    ``names`` give the spelling and come first; the other columns follow as they are met, spelled
    as in the first schema that has them. Types that have nothing in common become text.
    """
    spelled = {name.lower(): name for name in names}
    found: dict[str, T.DataType] = {}
    for schema in schemas:
        for field in schema.fields:
            key = field.name.lower()
            spelled.setdefault(key, field.name)
            found[key] = (common_type(found[key], field.dataType) or T.StringType()) if key in found else field.dataType
    return T.StructType([T.StructField(name, found[key]) for key, name in spelled.items() if key in found])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the names, types and order of ``schema``; columns that it lacks are null."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        own = stored.get(field.name.lower())
        if own is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif own.dataType == field.dataType:
            columns.append(F.col(f"`{own.name}`").alias(field.name))
        else:
            columns.append(F.col(f"`{own.name}`").cast(field.dataType).alias(field.name))
    return df.select(*columns)


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _scans(spark: SparkSession, paths: list[str], glob: str | None = None) -> list[DataFrame]:
    """One scan for each schema among the Parquet files of ``paths``."""
    options = {"pathGlobFilter": glob} if glob else {}
    reader = spark.read.options(**options)
    try:
        return [reader.option("mergeSchema", "true").parquet(*paths)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
    files = [urllib.parse.unquote(f) for f in reader.schema("any int").parquet(*paths).inputFiles()]
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        schemas = list(pool.map(lambda file: spark.read.parquet(file).schema, files))
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for file, schema in sorted(zip(files, schemas), key=lambda each: each[0]):
        groups.setdefault(schema.json(), (schema, []))[1].append(file)
    base = {"basePath": paths[0]} if len(paths) == 1 else {}
    return [spark.read.options(**base).parquet(*files) for _, files in groups.values()]


def trip_file_schemas(spark: SparkSession, folder: str, glob: str | None = None) -> list[T.StructType]:
    """The different schemas of the Parquet files in ``folder``."""
    return [scan.schema for scan in _scans(spark, [folder], glob)]


def combined_trips(spark: SparkSession, paths: str | Iterable[str],
                   names: Iterable[str] = TRIP_SCHEMA.fieldNames()) -> DataFrame:
    """All rows of trip files of any period, with every column that one of them has.

    ``paths`` may be files or folders. A column takes the widest of its types and is null in the
    rows of files that lack it; columns named in ``names`` are spelled as there.
    """
    scans = [scan for path in _paths(paths) for scan in _scans(spark, [path])]
    schema = common_schema([scan.schema for scan in scans], names)
    return reduce(DataFrame.union, [conform(scan, schema) for scan in scans])


def declared(stored: T.StructType, schema: T.StructType, required: Iterable[str] = ()) -> T.StructType:
    """``schema`` as far as the stored types allow it, then the further stored columns.

    A declared column is never narrower than stored. An optional column of another kind keeps
    its stored type; a required one that is missing or of another kind raises SchemaMismatch.
    """
    kinds = {f.name.lower(): f.dataType for f in stored.fields}
    needed, problems, fields = set(required), [], []
    for field in schema.fields:
        own = kinds.get(field.name.lower(), field.dataType)
        joint = common_type(field.dataType, own)
        if field.name in needed and field.name.lower() not in kinds:
            problems.append(f"{field.name}: missing")
        elif field.name in needed and joint is None:
            problems.append(f"{field.name}: {own.simpleString()} cannot be cast to {field.dataType.simpleString()}")
        fields.append(T.StructField(field.name, joint or own))
    if problems:
        raise SchemaMismatch("; ".join(problems))
    known = {name.lower() for name in schema.fieldNames()}
    return T.StructType(fields + [f for f in stored.fields if f.name.lower() not in known])


def apply_schema(raw: DataFrame, schema: T.StructType, required: Iterable[str] = ()) -> DataFrame:
    """``raw`` with the columns of ``schema`` first, as ``declared``, and its further columns."""
    return conform(raw, declared(raw.schema, schema, required))


def wide(schema: T.StructType) -> T.StructType:
    """``schema`` with 64-bit numbers, which reads files of any width."""
    return T.StructType([T.StructField(f.name, T.LongType() if isinstance(f.dataType, _INTEGERS) else f.dataType)
                         for f in schema.fields])


def read_trips(spark: SparkSession, paths: str | Iterable[str], schema: T.StructType = TRIP_SCHEMA,
               required: Iterable[str] = USED_TRIP_COLUMNS) -> DataFrame:
    """Raw trip records of any periods, with the declared columns first and all others kept."""
    return apply_schema(combined_trips(spark, paths, schema.fieldNames()), schema, required)


def _read_small(spark: SparkSession, paths: str | Iterable[str], schema: T.StructType,
                required: Iterable[str]) -> DataFrame:
    """A table whose jobs rely on exactly the declared types."""
    raw = spark.read.parquet(*_paths(paths))
    found = declared(raw.schema, schema, required)
    return conform(raw, T.StructType(schema.fields + found.fields[len(schema.fields):]))


def read_zone_lookup(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    return _read_small(spark, paths, ZONE_LOOKUP_SCHEMA, ("LocationID",))


def read_zone_studies(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    return _read_small(spark, paths, ZONE_STUDY_SCHEMA,
                       ("study_id", "treated_zones", "control_zones", "intervention_start"))
