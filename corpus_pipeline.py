"""From raw documents to a training mix: drop toxic documents, near copies and benchmark leaks, mask
personal data, and mix the sources to their target weights.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm import decontamination, mixing, near_duplicates, pii, toxicity
from claimsight.llm.jobs import SOURCE_WEIGHTS
from claimsight.llm.texts import read
from claimsight.session import new_workdir


def _unused(docs: DataFrame, name: str) -> str:
    """The name, lengthened until the documents have no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from all labels, is below one half. NULL and empty texts stay."""
    found = _unused(docs, "toxicity")
    index = toxicity.learn(docs, read(spark, tables_dir, "labels"))
    return toxicity.score(docs, index, output=found).where(F.col(found)["score"] < 0.5).drop(found)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id. Texts without words stay."""
    found = _unused(docs, "copies")
    return near_duplicates.group(docs, output=found).where(F.col(found)["kept"]).drop(found)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    leaks = _unused(docs, "leaks")
    found = decontamination.find(docs, read(spark, tables_dir, "benchmark"), output=leaks)
    return found.where(F.size(F.col(leaks)["ranges"]) == 0).drop(leaks)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars, if there is one, brought up to date."""
    found = _unused(docs, "pii")
    masked = pii.find(docs, output=found).withColumn("text", pii.mask(F.col("text"), F.col(found))).drop(found)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents taken into the mix, with how many of their words it takes, repeats counted.

    The columns that this adds (size, source_size, target, taken) replace any of the same names.
    """
    found = _unused(docs, "mix")
    mixed = mixing.mix(docs, SOURCE_WEIGHTS, output=found)
    added = mixed.schema[found].dataType.names
    return mixed.select(*[c for c in docs.columns if c.lower() not in added], f"{found}.*").where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again by the next."""
    docs, folder = read(spark, tables_dir, "documents"), new_workdir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
