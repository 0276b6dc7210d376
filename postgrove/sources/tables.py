"""Batch and streaming access to Parquet tables, and Spark's built-in stop word lists."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from postgrove import defaults
from postgrove.functions import vectors

_FEATURE_TABLE = f"row_id bigint, user_id bigint, tokens array<string>, features {vectors.VECTOR_TYPE}"

SCHEMAS = {
    "posts": "post_id bigint, user_id bigint, text string",
    "dump_records": "record_id bigint, dump_name string, csv_record string",
    "stream_messages": "message_id bigint, received_at timestamp, payload string",
    "captured_posts": (
        "post_id bigint, created_at timestamp, lang string, text string,"
        " author struct<id:bigint,name:string,screen_name:string>"
    ),
    "post_features": _FEATURE_TABLE,
    "clustered_posts": f"{_FEATURE_TABLE}, prediction int",
    "stop_words": "word string, lang string",
    "lemma_lexicon": "form string, lemma string",
    "track_keywords": "keyword string",
}

# Maps language codes to the names of MLlib's stop word lists.
BUILTIN_STOP_LISTS = {
    "da": "danish",
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fi": "finnish",
    "fr": "french",
    "hu": "hungarian",
    "it": "italian",
    "nl": "dutch",
    "no": "norwegian",
    "pt": "portuguese",
    "ru": "russian",
    "sv": "swedish",
    "tr": "turkish",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, either a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from a Parquet file, or from a directory as new files arrive."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", defaults.STREAM_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only if its path is a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


@dataclass(frozen=True)
class ColumnNames:
    """Mapping from canonical column names to those of an external feature or predictions table."""

    user_id: str = "user_id"
    tokens: str = "tokens"
    features: str = "features"
    prediction: str = "prediction"

    def adopt(self, df: DataFrame) -> DataFrame:
        """Rename source columns to their canonical names, dropping columns that would collide."""
        renames = {
            source: target
            for target, source in asdict(self).items()
            if source in df.columns
        }
        return _rename_columns(df.drop(*set(renames.values()) - set(renames)), renames)

    def restore(self, df: DataFrame) -> DataFrame:
        """Rename canonical columns back to the source table's names."""
        return _rename_columns(df, asdict(self))


def _rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    return df.toDF(*(renames.get(name, name) for name in df.columns))


def read_features(
    spark: SparkSession, path: str, names: ColumnNames = ColumnNames()
) -> DataFrame:
    """Read a feature or predictions table with canonical column names, converting MLlib vectors."""
    raw_df = spark.read.parquet(path)
    if names.features not in raw_df.columns:
        raise ValueError(
            f"{path} is no feature table: it has no column named {names.features}"
        )
    df = names.adopt(raw_df)
    if isinstance(df.schema["features"].dataType, VectorUDT):
        return df.withColumn("features", vectors.from_ml(col("features")))
    return df


def with_author(posts_df: DataFrame) -> DataFrame:
    """Extract ``user_id`` and ``user_name`` from the ``author`` struct of captured posts."""
    return posts_df.withColumns(
        {"user_id": col("author.id"), "user_name": col("author.name")}
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that Spark can read without starting Python workers."""
    names = StructType.fromDDL(schema).names
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def load_builtin_stop_words(spark: SparkSession, languages: Sequence[str]) -> DataFrame:
    """Load MLlib's stop words for the given languages, for callers without custom lists."""
    if unsupported := sorted(set(languages) - set(BUILTIN_STOP_LISTS)):
        raise ValueError(f"no built-in stop list for {', '.join(unsupported)}")
    words = [
        (word, lang)
        for lang in languages
        for word in StopWordsRemover.loadDefaultStopWords(BUILTIN_STOP_LISTS[lang])
    ]
    return create_local_table(spark, words, SCHEMAS["stop_words"])
