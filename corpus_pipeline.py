"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its predecessor kept and the
folder of tables, and returns the documents it keeps; the last returns packed sequences. ``run`` stores
every step's result on shared storage and continues from there, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm import storage
from kpiflow.llm.decontaminate import decontaminate
from kpiflow.llm.jaccard_join import join_similar
from kpiflow.llm.packing import pack
from kpiflow.llm.queries import fold
from kpiflow.llm.secrets import redacted, scan_versions
from kpiflow.llm.toxicity import learn_toxicity, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; those without text stay.

    The labels of fold 0 stay unseen, so that they can tell how well the filter works.
    """
    into = _unused(docs, "toxicity")
    model = learn_toxicity(docs, _table(spark, sf_dir, "labels").filter(fold() != 0))
    return score_toxicity(docs, model, into=into).filter(F.col(f"{into}.score") < 0.5).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of similar ones.

    Similar are documents that share at least 80 % of their distinct five-word shingles. Rows of one id
    stay or go together; rows without an id or without words stay.
    """
    groups = join_similar(docs, length=5, per_cent=80)
    dropped = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; contaminated ones lose the passages that benchmark items share."""
    into = _unused(docs, "contamination")
    found = decontaminate(docs, _table(spark, sf_dir, "benchmark"), into=into)
    text = F.when(F.col(f"{into}.contaminated"), F.col(f"{into}.clean_text")).otherwise(F.col("text"))
    return _with_text(found, docs, text)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by a mark."""
    into = _unused(docs, "secrets")
    found = scan_versions(docs, storage.new_folder(spark, "ledger"), into=into)
    return _with_text(found, docs, redacted("text", into))


def _with_text(found: DataFrame, docs: DataFrame, text: F.Column) -> DataFrame:
    """The columns of ``docs`` with a new text, and its length where the table keeps one."""
    changed = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))
    return changed.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids with their places in training sequences."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
