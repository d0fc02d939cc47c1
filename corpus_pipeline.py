"""From raw documents to training tokens: five stages, each on what the last one kept.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run``
writes every stage's result to the shared folder and reads it back for the
next, so a lost executor never costs more than the stage at hand. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.bpe import encode_decode
from switchyard.llm.decontaminate import remove_passages
from switchyard.llm.ngram_join import without_near_duplicates
from switchyard.llm.personal_data import personal_data
from switchyard.llm.quality_classifier import fit, quality
from switchyard.llm.queries import LEAST_QUALITY, vocabulary
from switchyard.llm.tables import read, send_fewer_rows, written


def _like_documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` brought in line with the text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects; empty ones go too."""
    send_fewer_rows(spark)
    model = fit(docs, read(spark, sf_dir, "labels"))
    return docs.where(F.length("text") > 0).where(quality(F.col("text"), model) >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest
    doc_id, and one of repeated rows. Documents without an id are judged too."""
    send_fewer_rows(spark)
    return without_near_duplicates(docs).select(*docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    send_fewer_rows(spark)
    return _like_documents(remove_passages(docs, read(spark, sf_dir, "benchmark")), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put its kind in the place of each piece of personal data."""
    send_fewer_rows(spark)
    return _like_documents(personal_data(docs, mask=True), docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; each row has doc_id, ids and the decoded text."""
    send_fewer_rows(spark)
    return encode_decode(docs, vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmarks),
    ("personal data", mask_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
