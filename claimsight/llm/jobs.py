"""The corpus operators applied to whole tables of a folder, each reduced to its summary columns."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm import (decontamination, embeddings, language_model, languages, licenses, manifest, mixing,
                            near_duplicates, pages, pii, tokens, toxicity, whitening)
from claimsight.llm.texts import fold, read

SOURCE_WEIGHTS = [3, 1, 2]
TOKEN_LIMIT = 512
BASE_KINDS = ["email", "ip", "card", "phone"]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts of the four common kinds and all spans as text."""
    docs = pii.find(read(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("pii")
    of = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return docs.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
                       F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, SOURCE_WEIGHTS).select("doc_id", "mix.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents against benchmark items: words that repeat passages of items, and which items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = F.col("leaks")
    hit = F.aggregate(leaks["ranges"], F.lit(0), lambda n, r: n + r["end"] - r["start"]).cast("long")
    return (decontamination.find(docs, read(spark, tables_dir, "benchmark"))
            .select("doc_id", leaks["n_words"].alias("n_words"), hit.alias("n_hit"),
                    F.size(leaks["items"]).cast("long").alias("n_items"),
                    F.sha2(F.array_join(leaks["items"], ","), 256).alias("items_sha256"),
                    (hit > 0).alias("contaminated")))


def text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles, and the document kept of each."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.summary(docs, shingle=2)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    index = toxicity.learn(docs, read(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0))
    score = F.col("toxicity")["score"]
    return toxicity.score(docs, index).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                                              score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those whose language is known."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = languages.identify(docs.drop("lang"), languages.learn(docs.where(fold("doc_id", 5) != 0)))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                        F.col("language")["language"].alias("lang_pred"), F.col("language")["score"].alias("score"))


def token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the context limit.

    ``tokenizers`` is the folder of vocabulary files, by default the one named by TOKENIZER_DIR.
    """
    vocabulary = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    docs = tokens.count(read(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, and the vector kept of each."""
    rows = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return embeddings.group(rows).select("vec_id", "copies.*")


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document, from a language model of six sevenths of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    model = language_model.learn(docs.where(~held_out))
    f = F.col("fluency")
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), f["n_tokens"].alias("n_tokens"), f["n_known"].alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), f["base_score"].alias("base_score"), f["score"].alias("score"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: how many, which licences, and where."""
    found = F.col("licenses")
    return (licenses.find(read(spark, tables_dir, "documents").select("doc_id", "text"))
            .select("doc_id", F.size(found).cast("long").alias("n_notices"),
                    F.array_sort(F.array_distinct(found["license"])).alias("license_ids"), "licenses"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and the like."""
    rows = pages.extract(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return rows.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's hash with its proof, and whether a copy with some lengths changed still fits.

    The copy's n_chars is one too large where the key's CRC-32 is divisible by 7, so the proofs of
    exactly these documents must fail (NULLs stay, and with them their hashes).
    """
    docs = read(spark, tables_dir, "documents")
    hashed = lambda n_chars: manifest.leaf("doc_id", "source", "lang", n_chars, "text")
    copy = F.when(fold("doc_id", 7) == 0, hashed(F.col("n_chars") + 1))
    proven = manifest.prove(docs.select("doc_id", "lang", hashed("n_chars").alias("leaf"), copy.alias("copy")), "doc_id", "lang")
    m = F.col("manifest")
    rows = proven.withColumn("folded_root", manifest.root_of(F.coalesce("copy", "leaf"), m["proof"]))
    return rows.select("doc_id", "leaf", m["subroot"].alias("subroot"), m["root"].alias("root"),
                       F.sha2(manifest.siblings(m["proof"]), 256).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == m["root"]).alias("verified"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the sixteen principal components, scaled to equal variances."""
    rows = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(rows)
    n, shares, error = (model.n, model.shares.tolist(), model.error) if model else (0, [], 0.0)
    w = F.col("whitened")
    return (whitening.whiten(rows, model).select("vec_id", w["deviation"].alias("deviation"), F.posexplode(w["values"]).alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.lit(shares).cast("array<double>"), "i").alias("explained"), F.lit(error).alias("identity_error")))
