"""Secret scans with an incremental ledger of blobs.

Every version of a document is addressed by the SHA-256 of its content. The ledger, a Parquet
folder, holds the findings for each pair of content and rule version. A scan reads only content
whose pair is missing, adds its findings to the ledger, and joins the findings back to all
versions that have the content. A new rule version scans everything anew; copies are scanned once.

A null text is empty. Spans count code points and exclude their end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm import words

_HEX = np.zeros(256, bool)
_HEX[[*b"0123456789abcdef"]] = True

#: Kind, pattern, and the shortest value (the last group, or the whole match) that counts.
RULES: tuple[tuple[str, str, int], ...] = (
    ("assign", r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"AKIA[A-Z0-9]+", 18),
    ("hex", r"[0-9a-f]+", 16),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----)?", 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", 1),
    ("service_key", r"\b(?:gh[pousr]_|github_pat_|xox[abprs]-|sk_live_|sk-)[A-Za-z0-9_-]{20,}", 1),
)
#: A literal without which a rule cannot match.
_NEEDED = {"access": (b"AKIA",), "private_key": (b"-----BEGIN",), "web_token": (b"eyJ",), "assign": (b"=", b":"),
           "service_key": (b"gh", b"github_pat_", b"xox", b"sk")}


def rule_version(rules: tuple[tuple[str, str, int], ...] = RULES) -> str:
    """Changes with any change of the rules or of the literals they need."""
    return hashlib.sha256(repr((rules, _NEEDED)).encode()).hexdigest()[:16]


def find_secrets(data: np.ndarray, offsets: np.ndarray, rules=RULES) -> list[list[dict[str, object]]]:
    """Spans of each text, ordered by start and then by rule; matches of one rule do not overlap."""
    patterns = [(kind, re.compile(p.encode()), least) for kind, p, least in rules]
    order = {kind: i for i, (kind, _, _) in enumerate(rules)}
    found: list[list[tuple[int, str, int]]] = [[] for _ in offsets[1:]]
    plain_hex = [least for kind, p, least in rules if p == r"[0-9a-f]+"]
    for least in plain_hex:  # runs of one set of bytes need no pattern search
        starts, ends, _ = words.find_words(data, offsets, _HEX)
        long = np.flatnonzero(ends - starts >= least)
        for doc, a, b in zip((np.searchsorted(offsets, starts[long], "right") - 1).tolist(), starts[long].tolist(), ends[long].tolist()):
            found[doc].append((a - int(offsets[doc]), "hex", b - int(offsets[doc])))
    for doc, spans in enumerate(found):
        text = data[offsets[doc]:offsets[doc + 1]].tobytes()
        for kind, pattern, least in patterns:
            if (kind == "hex" and plain_hex) or not any(x in text for x in _NEEDED.get(kind, (b"",))):
                continue
            for match in pattern.finditer(text):
                if len(match[match.lastindex or 0]) >= least:
                    spans.append((match.start(), kind, match.end()))
        spans.sort(key=lambda s: (s[0], order[s[1]]))
        if spans and not text.isascii():
            marks = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
            spans[:] = [(int(marks[a]), kind, int(marks[b])) for a, kind, b in spans]
    return [[{"kind": kind, "start": a, "end": b} for a, kind, b in spans] for spans in found]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_LEDGER = "blob string, rules string, spans array<struct<kind:string,start:bigint,end:bigint>>"


def _scanned(blobs: DataFrame, rules) -> DataFrame:
    version = rule_version(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in words.steps(batch.column(1)):
                spans = find_secrets(*words.text_buffer(batch.column(1).slice(low, high - low)), rules)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array([version] * (high - low)), pa.array(spans, _SPANS)],
                    names=["blob", "rules", "spans"])

    return blobs.select("blob", "text").mapInArrow(run, _LEDGER)


def _ledger(docs: DataFrame, folder: str) -> DataFrame:
    """The ledger as stored; an absent folder is an empty one."""
    spark = docs.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(_LEDGER).parquet(folder)
    return spark.createDataFrame([], _LEDGER)


def scan_versions(docs: DataFrame, ledger: str, *, text: str = "text", rules=RULES, into: str = "secrets") -> DataFrame:
    """``docs`` with the column ``into``: the list of secrets (kind, start, end) of each row's text.

    ``ledger`` is a folder on shared storage; it is created on the first scan and grows with new
    content only. A run that fails before its findings are stored leaves the ledger as it was.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    contents = docs.select(F.sha2(body, 256).alias("blob"), body.alias("text")).dropDuplicates(["blob"])
    known = _ledger(docs, ledger).filter(F.col("rules") == rule_version(rules)).select("blob")
    _scanned(contents.join(known, "blob", "left_anti"), rules).write.mode("append").parquet(ledger)

    address = "_blob_" + into
    found = (_ledger(docs, ledger).filter((F.col("rules") == rule_version(rules)) & (F.size("spans") > 0))
             .dropDuplicates(["blob"]).select(F.col("blob").alias(address), F.col("spans").alias(into)))
    return (docs.drop(into).withColumn(address, F.sha2(body, 256)).join(found, address, "left").drop(address)
            .withColumn(into, F.coalesce(into, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>"))))


def redacted(text: str, spans: str, mark: str = "[secret]") -> F.Column:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def step(state, span):
        fresh = span["start"] >= state["at"]
        between = F.substring(F.col(text), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.when(fresh, F.concat(state["done"], between, F.lit(mark))).otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    def finish(state):
        return F.concat(state["done"], F.substring(F.col(text), (state["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(F.col(text))
