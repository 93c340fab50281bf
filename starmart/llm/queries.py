"""Ready-made jobs over a folder of Parquet tables, each taking (spark, folder)."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe
from starmart.llm.chats import maximal_conversations
from starmart.llm.leaks import find_leaks
from starmart.llm.lineruns import remove_repeated_lines
from starmart.llm.nearcopies import near_copies
from starmart.llm.nearest import nearest_vectors
from starmart.llm.ngrams import score_texts
from starmart.llm.pagetext import fit_labeller, main_text
from starmart.llm.phrases import collocations, phrase_counts
from starmart.llm.repeats import remove_repeats
from starmart.llm.tokenfiles import read_ids, write_ids
from starmart.llm.toxicity import fit_grader, grade_texts
from starmart.llm.whitening import fit_whitening, moments, usable_vectors, whiten
from starmart.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its words in 20-word passages that occur earlier, as counts and
    a digest of what is kept."""
    kept = remove_repeats(table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text decoded from them, as digests."""
    model = tokenizer_file("byte_bpe_50k.json")
    return bpe.encode(table(spark, folder, "documents"), model, decoded_col="decoded").select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to range-coded token files, read them back and report where
    each document starts, its length and a checksum of its ids."""
    path = f"{new_work_dir(spark, 'token_files')}/ids"
    write_ids(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other embeddings, by integer inner product, of every fiftieth id."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one repeats, rendered as training text."""
    return maximal_conversations(table(spark, folder, "conversations"))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity grade of every document, and whether it counts as toxic."""
    docs = table(spark, folder, "documents")
    graded = grade_texts(docs.select("doc_id", "text"), fit_grader(docs, table(spark, folder, "labels")))
    return graded.select("doc_id", "severity", "toxic")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item of which it holds an exact or edited copy."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(docs, table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_copies(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text(pages, fit_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every usable embedding's whitened components, one row each, with the vector's exact squared
    deviation from the mean and how far the components are from being uncorrelated with unit variance.

    Entries are first turned into the integers floor(64 * x) + 1,000,000. A deviation beyond 64 bits is null.
    """
    usable = usable_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    rows = usable.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000).alias("x"))
    fitted = fit_whitening(rows, "x", components)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    n, sums = fitted.moments.count, F.array(*(F.lit(s) for s in fitted.moments.sums))
    far = F.zip_with("x", sums, lambda x, s: (n * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(far, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    whitened = whiten(rows.withColumn("deviation", deviation.try_cast("long")), fitted, "x")
    error = np.abs(moments(whitened, "whitened").covariance - np.eye(len(fitted.variances))).max(initial=0)
    explained = F.array(*(F.lit(float(e)) for e in fitted.explained))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations(phrase_counts(table(spark, folder, "documents"), least=30), top=2000)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of the six in seven documents whose id's
    checksum, modulo 7, isn't 2."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored, corpus = score_texts(table(spark, folder, "documents"), train=~held_out)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")
