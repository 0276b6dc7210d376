"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs``. ``sf_dir`` is the
directory containing the benchmark and the labelled documents used to train the models.
All stages but the last are filters that preserve the input schema.
Empty input produces empty output; see the individual operators for other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from postgrove.llm import mixing, queries
from postgrove.llm.decontamination import flag_leaks
from postgrove.llm.language import identify_language
from postgrove.llm.near_duplicates import drop_near_duplicates
from postgrove.llm.toxicity import score_toxicity
from postgrove.runtime import new_scratch_path, ensure_parallelism
from postgrove.sources.folders import scratch_folder
from postgrove.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored like any other."""
    scored = score_toxicity(
        _pack_rows(docs), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored.where(~col("is_toxic")).select("row.*")


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language match."""
    identified = identify_language(
        _pack_rows(docs), queries.train_language_model(spark, sf_dir)
    )
    return identified.where("lang_accepted").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged = flag_leaks(
        _pack_rows(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return flagged.where(~col("contaminated")).select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain and source weights.

    Each output row is one ``copy`` of a document, with the document's ``n_tokens`` and ``rate``.
    """
    mixture = mixing.fit_mixture(docs, queries.train_domain_model(spark, sf_dir))
    return mixing.resample(mixing.with_sampling_rates(docs, mixture)).drop(
        "domains", "copies"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared storage."""
    docs = ensure_parallelism(queries.read_table(spark, sf_dir, "documents"))
    with scratch_folder(spark, "corpus-stages") as scratch_dir:
        paths = [f"{scratch_dir}/{name}" for name, _ in STAGES[:-1]] + [
            new_scratch_path(spark, "corpus")
        ]
        for (_, stage), path in zip(STAGES, paths):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all columns, so operators can't overwrite them."""
    return docs.select("text", struct("*").alias("row"))
