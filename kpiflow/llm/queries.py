"""Ready-made jobs over a folder of tables: ``documents``, ``benchmark``, ``embeddings`` and ``labels``.

Each takes a session and the folder, applies one operator to the whole table and returns one
row per document, piece or vector with the figures that let results be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm import storage
from kpiflow.llm.decontaminate import decontaminate
from kpiflow.llm.embedding_links import link_embeddings
from kpiflow.llm.jaccard_join import join_similar
from kpiflow.llm.language_id import learn_languages, name_language
from kpiflow.llm.language_model import score_texts
from kpiflow.llm.packing import pack
from kpiflow.llm.periodic_runs import mark_runs
from kpiflow.llm.secrets import scan_versions
from kpiflow.llm.sharding import shard_by_bytes
from kpiflow.llm.token_counts import context_totals, length_histogram
from kpiflow.llm.token_files import read_token_files, write_token_files
from kpiflow.llm.toxicity import learn_toxicity, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark items, the items met, and the verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate(docs, _table(spark, folder, "benchmark")).select("doc_id", "contamination.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated", "longest")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written to seekable files, and each document's place and checksum read from them."""
    docs = _table(spark, folder, "documents")
    files = write_token_files(docs, storage.new_folder(spark, "tokens"))
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its training sequence."""
    return pack(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger; ``spans`` lists kind:start:end."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = scan_versions(docs, storage.new_folder(spark, "ledger")).select("doc_id", "secrets")

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shard_by_bytes(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def fold(folds: int = 5) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of fold 0."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, _table(spark, folder, "labels").filter(fold() != 0))
    score = F.col("toxicity.score")
    return score_toxicity(docs, model).select("doc_id", (fold() == 0).alias("held_out"), score.alias("score"),
                                              (score >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of at least 85 % shared four-word shingles."""
    return join_similar(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its near duplicates counted, its group, and whether it stands for the group."""
    return link_embeddings(_table(spark, folder, "embeddings")).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every text under a bigram model learned from all documents outside fold 1."""
    docs = _table(spark, folder, "documents").withColumn("train", fold() != 1)
    return score_texts(docs, "train").select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of the whole corpus for every context limit."""
    return context_totals(storage.stored(length_histogram(_table(spark, folder, "documents")), "lengths"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Of each document the number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    found = mark_runs(docs.select("doc_id", "text")).select("doc_id", "repetition.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    rows = found.withColumn("best", longest)
    length, period = F.col("best.length"), -F.col("best.col3")
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"], F.lit("\n"))), "")
    return rows.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.col2")).alias("start"), length.alias("length"),
                       period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                       F.sha2(F.replace(listed, F.lit(",\n"), F.lit("\n")), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by context trees that never saw the documents of fold 0."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    trees = learn_languages(docs.filter(fold() != 0))
    return name_language(docs.select("doc_id", "text"), trees).select(
        "doc_id", (fold() == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
