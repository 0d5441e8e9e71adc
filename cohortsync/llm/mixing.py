"""Mixing a corpus to target domain weights by soft membership.

A classifier trained on labelled documents gives every document its chance of belonging to each
domain. Projected-gradient least squares then finds a rate per document, how often to repeat it,
such that the expected tokens per domain meet the targets. Everything runs as DataFrame
expressions and aggregations; only sums per domain reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 13
#: Labelled documents that the classifier is trained on, shared evenly by the domains and taken
#: by a hash of their id; with many domains, each still gives LEAST_ROWS if it has them.
TRAINING_ROWS = 5000
LEAST_ROWS = 50
HASHES = 1 << 53
BLANKS = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class DomainClassifier:
    """Domains in the order of their chances, and the fitted stages (none without labels)."""

    domains: list[str]
    stages: PipelineModel | None


def with_words(docs: DataFrame, text_col: str) -> DataFrame:
    """(row, words): the whole row packed away, so that no added column can clash with its own."""
    words = F.filter(F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), BLANKS), lambda w: w != "")
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), words.alias("words"))


def fit_domains(labelled: DataFrame, domain_col: str, id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS) -> DomainClassifier:
    """Train on about ``max_rows`` of the rows that have a text and a domain, some of every domain.

    Without such rows there is no domain; with one domain every document belongs to it.
    """
    known = labelled.where(F.col(domain_col).isNotNull() & F.col(text_col).isNotNull())
    domain = F.col(f"`{domain_col}`").cast("string")
    sizes = {r["domain"]: r["n"] for r in known.groupBy(domain.alias("domain")).agg(F.count("*").alias("n")).collect()}
    domains = sorted(sizes)
    if len(domains) < 2:
        return DomainClassifier(domains, None)
    wanted = max(LEAST_ROWS, max_rows / len(domains))
    limits = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, int(min(1.0, wanted / n) * HASHES))))
    sample = with_words(known.where(F.pmod(F.xxhash64(id_col), F.lit(HASHES)) < limits[domain]), text_col)
    sample = sample.select("words", F.col(f"row.`{domain_col}`").cast("string").alias("domain"))
    index = StringIndexerModel.from_labels(domains, inputCol="domain", outputCol="label")
    features = PipelineModel([HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="counts"), Normalizer(inputCol="counts", outputCol="features")])
    ready = features.transform(index.transform(sample)).select("features", "label").persist()
    model = LogisticRegression(maxIter=30, regParam=1e-3, aggregationDepth=2).fit(ready)
    ready.unpersist()
    return DomainClassifier(domains, PipelineModel([*features.stages, model]))


def domain_chances(docs: DataFrame, classifier: DomainClassifier, text_col: str = "text") -> DataFrame:
    """(row, n_tokens, chances): each document with its words and its chance per domain."""
    rows = with_words(docs, text_col)
    if classifier.stages is None:
        chances = F.array(*(F.lit(1.0) for _ in classifier.domains)).cast("array<double>")
        return rows.select("row", F.size("words").alias("n_tokens"), chances.alias("chances"))
    found = classifier.stages.transform(rows)
    return found.select("row", F.size("words").alias("n_tokens"), vector_to_array("probability").alias("chances"))


@dataclass
class Rates:
    """Document rates as the steps that led to them, and what they achieve."""

    least: float
    steps: list[list[float]] = field(default_factory=list)
    achieved: list[float] = field(default_factory=list)

    def of(self, chances: Column) -> Column:
        """The rate of a document with these chances."""
        rate: Column = F.lit(1.0)
        for step in self.steps:
            moved = sum((F.coalesce(chances[k], F.lit(0.0)) * F.lit(y) for k, y in enumerate(step)), rate)
            rate = F.greatest(F.lit(self.least), moved)
        return rate


def domain_tokens(members: DataFrame, size: int) -> list[float]:
    """Expected tokens per domain; none without domains."""
    if not size:
        return []
    sums = members.agg(*(F.sum(F.col("n_tokens") * F.col("chances")[k]) for k in range(size))).first()
    return [float(x or 0) for x in sums]


def fit_rates(members: DataFrame, targets: list[float], least: float = 0.0, most_steps: int = 25, tolerance: float = 1e-3) -> Rates:
    """Rates of at least ``least`` whose expected domain tokens come closest to ``targets``.

    ``members`` has ``n_tokens`` and ``chances``. Starting from 1, each step moves all rates
    along the gradient of the squared error, scaled by the domains' overlap, and projects them
    back to the allowed range. Targets that cannot be met are approached as far as possible.
    """
    rates = Rates(least)
    size = len(targets)
    if not size:
        return rates
    chances, tokens = F.col("chances"), F.col("n_tokens")
    pairs = [(i, k) for i in range(size) for k in range(i, size)]
    overlap = members.agg(*(F.sum(tokens * chances[i] * chances[k]) for i, k in pairs)).first()
    gram = np.zeros((size, size))
    for (i, k), value in zip(pairs, overlap, strict=True):
        gram[i, k] = gram[k, i] = value or 0
    inverse = np.linalg.pinv(gram, rcond=1e-9)
    wanted = np.array(targets, float)
    for _ in range(most_steps + 1):
        rate = rates.of(chances)
        reached = members.select(tokens, chances, rate.alias("rate")).agg(*(F.sum(tokens * chances[k] * F.col("rate")) for k in range(size))).first()
        rates.achieved = [float(x or 0) for x in reached]
        error = wanted - rates.achieved
        if np.abs(error).max() <= tolerance * max(wanted.sum(), 1) or len(rates.steps) == most_steps:
            break
        rates.steps.append((inverse @ error).tolist())
    return rates


def tempered_targets(tokens: list[float], power: float) -> list[float]:
    """Targets proportional to the domains' tokens to ``power``, none below what is there."""
    wanted = np.array([x**power if x > 0 else 0 for x in tokens])
    scale = max((x / w for x, w in zip(tokens, wanted, strict=True) if w), default=0)
    return (wanted * scale).tolist()


def repeat_documents(members: DataFrame, rates: Rates, id_col: str = "doc_id") -> DataFrame:
    """The documents' own columns, each row as often as its rate says.

    The fraction of a rate is settled by a hash of the id, so reruns agree.
    """
    chance = F.pmod(F.xxhash64(F.col(f"row.{id_col}"), F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(rates.of(F.col("chances")) + chance).cast("int")
    return members.select("row", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).select("row.*")
