"""The trip file stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonecast.schemas import TRIP_SCHEMA, USED_TRIP_COLUMNS
from zonecast.sources.trips import SchemaMismatch, apply_schema, common_schema, trip_file_schemas

_READ_AS = {T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.DoubleType),
            T.ShortType: (T.IntegerType, T.LongType, T.DoubleType),
            T.IntegerType: (T.LongType, T.DoubleType), T.FloatType: (T.DoubleType,),
            T.TimestampType: (T.TimestampNTZType,)}


def stream_schema(spark: SparkSession, folder: str, glob: str | None = None) -> T.StructType:
    """A schema that the Parquet reader can apply to every trip file now in ``folder``.

    Integer and float columns take their widest type. Columns that some files store as whole
    and others as fractional numbers of 64 bits cannot be read as one stream.
    """
    try:
        schemas = trip_file_schemas(spark, folder, glob)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return TRIP_SCHEMA
    found = common_schema(schemas, TRIP_SCHEMA.fieldNames())
    for schema in schemas:
        for field in schema.fields:
            wanted = next(f.dataType for f in found.fields if f.name.lower() == field.name.lower())
            if wanted != field.dataType and type(wanted) not in _READ_AS.get(type(field.dataType), ()):
                raise SchemaMismatch(f"{field.name}: {field.dataType.simpleString()} in some files cannot be "
                                     f"streamed as {wanted.simpleString()}; combine these files first")
    return found


def trip_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Trip records of a Parquet file or folder as a stream, with all columns that the files have.

    ``glob`` limits a folder to the files whose names match. Without ``max_files_per_trigger``
    all files there are form one batch.
    """
    stored = stream_schema(spark, folder, glob)
    reader = spark.readStream.schema(stored)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # Spark takes a plain path for a folder; a pattern that only this path matches may be a file
    folder = folder.rstrip("/")
    stream = reader.parquet(f"{folder[:-1]}[{folder[-1]}]")
    return apply_schema(stream, TRIP_SCHEMA, USED_TRIP_COLUMNS)
