"""Readers for a raw zone with schema drift between independently written files.

Writers that infer types store integers as doubles when a value is missing, and all-null columns as integers.
Spark cannot read such files together or with a common schema, so files are grouped by schema, read with their
own types and then cast.
"""

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from jobweave.sources.filesystem import Folder
from jobweave.sources.schemas import TEXT, create_empty_df, require_columns, schema

PLATFORM_COLUMN = "source_platform"
ORIGIN_SCHEMA = schema(folder=TEXT, file=TEXT)

_MAX_CONCURRENT_FOOTER_READS = 16


def list_zone_files(spark: SparkSession, zone_path: str) -> list[str]:
    """List a zone's files as `<directory>/<name>`, where the directory is `<platform>` or `<key>=<platform>`."""
    subdirs = Folder(spark, zone_path).names()
    return [
        f"{subdir}/{name}"
        for subdir in subdirs
        for name in Folder(spark, f"{zone_path}/{subdir}").names()
    ]


def read_platform_folders(
    spark: SparkSession, zone_path: str, target_schema: StructType
) -> DataFrame:
    """Read all of a zone's files into one DataFrame with `target_schema`, treating every column as optional."""
    return read_zone_files(
        spark,
        zone_path,
        list_zone_files(spark, zone_path),
        target_schema,
        target_schema.names,
    ).drop(*ORIGIN_SCHEMA.names)


def read_zone_files(
    spark: SparkSession,
    zone_path: str,
    files: Sequence[str],
    target_schema: StructType,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read `files` from `list_zone_files`, cast them to `target_schema` and add the source `folder` and `file`.

    A file may omit `source_platform`, which defaults to its directory's platform, and the `optional` columns.
    Of those, `fetched_at` defaults to the file's modification time and the rest default to null.
    """
    file = F.url_decode(
        F.replace(
            F.substring_index("_metadata.file_path", "/", -2), F.lit("+"), F.lit("%2B")
        )
    )
    platform = F.substring_index(F.substring_index(file, "/", 1), "=", -1)
    defaults = {
        PLATFORM_COLUMN: platform,
        "fetched_at": F.col("_metadata.file_modification_time"),
    }
    required_schema = StructType(
        [
            field
            for field in target_schema
            if field.name not in (PLATFORM_COLUMN, *optional)
        ]
    )
    dfs = [create_empty_df(spark, StructType([*target_schema, *ORIGIN_SCHEMA]))]
    for paths in _group_by_schema(spark, [f"{zone_path}/{name}" for name in files]):
        df = spark.read.option("recursiveFileLookup", True).parquet(*paths)
        require_columns(paths[0], df.schema, required_schema)
        df = df.withColumns(
            {
                column: value
                for column, value in defaults.items()
                if column not in df.columns
            }
        )
        source_types = {field.name: field.dataType for field in df.schema}
        dfs.append(
            df.select(
                *(
                    _cast_losslessly(field, source_types.get(field.name))
                    for field in target_schema
                ),
                platform,
                file,
            )
        )
    return reduce(DataFrame.union, dfs)


def _group_by_schema(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Group Parquet files by the schema in their footers."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def read_footer_schema(path: str) -> str:
        return (
            reader.readFooter(hadoop_conf, path_cls(path))
            .getFileMetaData()
            .getSchema()
            .toString()
        )

    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        for path, file_schema in zip(paths, pool.map(read_footer_schema, paths)):
            paths_by_schema[file_schema].append(path)
    return list(paths_by_schema.values())


def _cast_losslessly(field: StructField, source_type: DataType | None) -> Column:
    """Cast a source column to its declared type, failing the job if the cast is lossy."""
    if source_type is None:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = F.col(field.name)
    if source_type == field.dataType:
        return value
    if isinstance(source_type, FractionalType):
        value = F.when(~F.isnan(value), value)
    cast_value = value.try_cast(field.dataType)
    is_lossy = value.isNotNull() & cast_value.isNull()
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    ):
        is_lossy |= cast_value != value
    error_message = F.concat(
        F.lit(f"{field.name} does not fit {field.dataType.simpleString()}: "),
        value.cast("string"),
    )
    return (
        F.when(is_lossy, F.raise_error(error_message))
        .otherwise(cast_value)
        .alias(field.name)
    )
