"""Toxicity scores by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reporting verb or other. Five small
transducers each follow one aspect of a clause; their composition is one machine whose final
state says what the clause does: whether it insults or threatens, aims at someone, denies the
insult, or reports what another said. A document's score adds its clauses by kind.

The insults are learned from labelled documents, as whole words or word beginnings; so are the
weights of the kinds. Learning uses a sample of at most about ``SAMPLE`` labelled rows; scoring
covers every text in full. A null or empty text has no clauses and gets the base rate's score.
Labels that are null are left out; of repeated labels of a document the highest counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from kpiflow.llm import storage, words

#: Labelled documents that learning expects at most, drawn by a hash of their id.
SAMPLE = 20_000
#: Lengths in bytes of the word beginnings tried as insults; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6)
#: A term must occur in this many toxic documents, and this share of its documents must be toxic.
LEAST_TOXIC, LEAST_SHARE = 4, 0.85

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words of the closed classes, in the four languages of the corpus.
SYMBOLS = {
    THREAT: "kill hurt destroy murder stab shoot töten umbringen verletzen tuer frapper blesser matar golpear herir",
    TARGET: "you your he she they him her them these those du dich ihr sie er tu toi vous il elle ils usted ustedes ellos ella",
    NEGATION: "not no never nobody isn aren without nicht kein keine nie pas jamais aucun non nunca jamás ningún",
    REPORT: "said says say told wrote writes called quoted claimed sagte schrieb nannte dit disait écrit appelé dijo escribió llamó",
}


def _hit(symbol: int) -> dict:
    return {"states": 2, "step": lambda s, x: 1 if x == symbol else s}


def _before_hit(symbol: int) -> dict:
    """State 1 after the symbol, state 2 once an insult or threat follows it."""
    return {"states": 3, "step": lambda s, x: 1 if s == 0 and x == symbol else 2 if s == 1 and x in (INSULT, THREAT) else s}


TRANSDUCERS = {"insult": _hit(INSULT), "threat": _hit(THREAT), "target": _hit(TARGET),
               "negated": _before_hit(NEGATION), "reported": _before_hit(REPORT)}


def compose(transducers: dict[str, dict]) -> tuple[np.ndarray, np.ndarray]:
    """The machine that runs all transducers at once: its transitions, and each state's component states."""
    states = list(product(*(range(t["states"]) for t in transducers.values())))
    number = {s: i for i, s in enumerate(states)}
    steps = [t["step"] for t in transducers.values()]
    table = [[number[tuple(f(s, x) for f, s in zip(steps, state))] for x in range(6)] for state in states]
    return np.array(table), np.array(states)


TRANSITIONS, STATES = compose(TRANSDUCERS)
#: Kinds of clauses whose strengths a document adds up, and their weights before any learning.
KINDS = ("insult", "threat", "aimed", "negated", "reported")
PRIOR = np.array([-3.0, 5.0, 4.0, 0.5, -1.0, -1.0])
#: Learned weights stay between these: denying or reporting an insult always lowers a score.
LEAST = np.array([-np.inf, 0, 0, 0, -np.inf, -np.inf])
MOST = np.array([np.inf, np.inf, np.inf, np.inf, -0.5, -0.5])


@dataclass
class ToxicityModel:
    """Hashes of insulting terms in ascending order, their weights, and the weights of the clause kinds."""

    terms: np.ndarray
    weights: np.ndarray
    kinds: np.ndarray


def _symbol_table() -> tuple[np.ndarray, np.ndarray]:
    hashes, symbols = [], []
    for symbol, listed in SYMBOLS.items():
        data, offsets = words.text_buffer(pa.array([listed]))
        starts, ends, _ = words.find_words(data, offsets, words.ALPHANUMERIC)
        hashes.append(words.span_hashes(data, starts, ends))
        symbols.append(np.full(len(starts), symbol))
    hashes, symbols = np.concatenate(hashes), np.concatenate(symbols)
    order = np.argsort(hashes)
    return hashes[order], symbols[order]


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of term: the words that have one, and its hash."""
    for length in BEGINNINGS:
        at = np.flatnonzero(ends - starts >= length)
        stop = np.minimum(ends[at], starts[at] + length) if length else ends[at]
        yield at, words.span_hashes(data, starts[at], stop) ^ np.uint64(length)


def clause_strengths(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the summed strengths of its matched clauses by kind, and their number."""
    starts, ends, firsts = words.find_words(data, offsets, words.ALPHANUMERIC)
    strength = np.zeros(len(starts))
    for at, hashes in _terms(data, starts, ends):
        strength[at] = np.maximum(strength[at], _lookup(model.terms, model.weights, hashes, 0.0))
    whole = words.span_hashes(data, starts, ends)
    symbols = _lookup(*_symbol_table(), whole, OTHER).astype(np.int64)
    strength[symbols == THREAT] = 1.0
    symbols[(strength > 0) & (symbols != THREAT)] = INSULT

    stop = np.zeros(256, bool)
    stop[[*b".!?;:\n"]] = True
    breaks = np.cumsum(stop[data], dtype=np.int64)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    clause = (breaks[starts] if len(starts) else np.zeros(0, np.int64)) + document
    totals, counts = np.zeros((len(offsets) - 1, len(KINDS))), np.zeros(len(offsets) - 1, np.int64)
    matched = np.unique(clause[strength > 0])
    lows, highs = np.searchsorted(clause, matched), np.searchsorted(clause, matched, "right")
    table = TRANSITIONS.tolist()
    for low, high in zip(lows.tolist(), highs.tolist()):
        state = 0
        for symbol in symbols[low:high].tolist():
            if symbol:
                state = table[state][symbol]
        insult, threat, target, negated, reported = STATES[state]
        force = strength[low:high].max()
        # a threat needs somebody to aim at; the word alone is ordinary speech
        totals[document[low]] += force * np.array([insult, threat and target, target and insult, negated == 2, reported == 2])
        counts[document[low]] += 1
    return np.log1p(totals), counts


def _features(strengths: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(strengths)), strengths])


def _probability(features: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ kinds, -30, 30)))


def _count_terms(rows: DataFrame) -> DataFrame:
    """Toxic and other documents of each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in words.steps(batch.column(0)):
                data, offsets = words.text_buffer(batch.column(0).slice(low, high - low))
                toxic = batch.column(1).slice(low, high - low).to_numpy(zero_copy_only=False)
                starts, ends, firsts = words.find_words(data, offsets, words.ALPHANUMERIC)
                document = np.repeat(np.arange(high - low), np.diff(firsts))
                for at, hashes in _terms(data, starts, ends):
                    distinct, back = np.unique(hashes, return_inverse=True)
                    pairs = np.unique(back * (high - low) + document[at])
                    term, label = pairs // (high - low), toxic[pairs % (high - low)] == 1
                    yield pa.RecordBatch.from_pydict({
                        "term": distinct.view(np.int64), "toxic": np.bincount(term[label], minlength=len(distinct)),
                        "other": np.bincount(term[~label], minlength=len(distinct))})

    return (rows.select("text", "toxic").mapInArrow(run, "term bigint, toxic bigint, other bigint")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _cover(documents: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    """The terms that explain the toxic documents: each choice counts less where others already do."""
    at = np.concatenate([np.searchsorted(terms, d) for d in documents] or [np.zeros(0, np.int64)])
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    bounds = np.searchsorted(at, np.arange(len(terms) + 1))
    need, chosen = np.ones(len(documents)), []
    least = max(1.5, 0.004 * len(documents))
    while len(at):
        gain = np.bincount(at, need[owner], len(terms))
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen.append(best)
        need[owner[bounds[best]:bounds[best + 1]]] *= 0.6
        need_of = np.ones(len(at), bool)
        need_of[bounds[best]:bounds[best + 1]] = False
        at, owner = at[need_of], owner[need_of]
        bounds = np.searchsorted(at, np.arange(len(terms) + 1))
    return np.array(sorted(chosen), np.int64)


def _learn_terms(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the insulting terms in labelled documents, ascending, and their weights."""
    counted = (_count_terms(rows).filter((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("other"))))
               .toPandas().sort_values("term"))
    hashes = counted["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, toxic, other = hashes[order], counted["toxic"].to_numpy()[order], counted["other"].to_numpy()[order]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, offsets = words.text_buffer(batch.column(0).slice(i, 1))
                starts, ends, _ = words.find_words(data, offsets, words.ALPHANUMERIC)
                met = np.unique(np.concatenate([np.intersect1d(h, hashes) for _, h in _terms(data, starts, ends)]))
                yield pa.RecordBatch.from_pydict({"terms": [met.tobytes()]})

    met = rows.filter("toxic = 1").select("text").mapInArrow(candidates, "terms binary").collect()  # part of the sample
    chosen = _cover([np.frombuffer(r[0], np.uint64) for r in met], hashes)
    return hashes[chosen], toxic[chosen] / (toxic[chosen] + other[chosen] + 6.0)


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the documents that ``labels`` names (columns ``doc_id`` and ``label``, 0 or 1)."""
    marked = labels.filter(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.max(label).cast("int").alias("toxic"))
    share = sample / max(marked.count(), 1)
    if share < 1:
        marked = marked.filter(F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) < int(share * (1 << 30)))
    # about ``sample`` rows of two numbers at most
    rows = storage.stored(docs.select(doc_id, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(marked), doc_id), "labelled")

    # the weights of the kinds come from documents that did not choose the terms, as those flatter them
    strengths, toxic = [np.zeros((0, len(KINDS)))], [np.zeros(0)]
    for half in (0, 1):
        own = F.pmod(F.xxhash64(F.lit("half"), doc_id), F.lit(2)) == half
        seen = score_toxicity(rows.filter(own), ToxicityModel(*_learn_terms(rows.filter(~own)), PRIOR)).select(
            "toxic", "toxicity.strengths").toPandas()  # the sample, six numbers a row
        strengths += [np.stack(seen["strengths"].to_numpy())] if len(seen) else []
        toxic.append(seen["toxic"].to_numpy(float))
    features, toxic = _features(np.concatenate(strengths)), np.concatenate(toxic)
    return ToxicityModel(*_learn_terms(rows), _fit(features, toxic) if len(toxic) else PRIOR)


def _fit(features: np.ndarray, toxic: np.ndarray, pull: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the weights set beforehand and kept within their bounds."""
    kinds = PRIOR.copy()
    for _ in range(30):
        p = _probability(features, kinds)
        slope = features.T @ (p - toxic) + pull * (kinds - PRIOR)
        curve = (features * (p * (1 - p))[:, None]).T @ features + pull * np.eye(len(kinds))
        free = ~((kinds <= LEAST) & (slope > 0) | (kinds >= MOST) & (slope < 0))
        step = np.zeros(len(kinds))
        step[free] = np.linalg.solve(curve[np.ix_(free, free)], slope[free])
        kinds = np.clip(kinds - np.clip(step, -2, 2), LEAST, MOST)
    return kinds


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``into``: ``score`` (0 to 1), matched ``clauses`` and ``strengths`` by kind."""
    from pyspark.sql.types import ArrayType
    schema = StructType([StructField("score", DoubleType()), StructField("clauses", LongType()),
                         StructField("strengths", ArrayType(DoubleType()))])

    def work(data: np.ndarray, offsets: np.ndarray) -> dict[str, object]:
        strengths, clauses = clause_strengths(model, data, offsets)
        return {"score": _probability(_features(strengths), model.kinds), "clauses": clauses, "strengths": list(strengths)}

    return words.annotate(docs, text, into, schema, work)
