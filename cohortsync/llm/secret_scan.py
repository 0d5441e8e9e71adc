"""Finding leaked secrets: candidate strings, judged by a random forest.

Candidates are long runs of key-like characters that hold a digit. The forest learns from
labelled findings which of them are false positives, from their length and characters, how well
their letter pairs and pieces fit the corpus' own words, and what stands before them. All work
is DataFrame expressions, joins and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
CANDIDATE = r"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}"
#: Neighbouring words are told apart by this many hash buckets.
BUCKETS = 24
FEATURES = ["size", "digits", "capitals", "hexadecimal", "transitions", "coverage", "path", *(f"before{k}" for k in range(BUCKETS))]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, place, secret, key, path): one row per candidate in the whole texts.

    A word without blanks, such as minified JSON, can hold many. ``place`` is the number of the
    word that holds it, ``key`` the nearest word before it and after any other candidate of the
    same word, and ``path`` whether it stands in a path or address.
    """
    words = F.split(F.col(text_col).cast("string"), BLANKS)
    rows = docs.where(F.length(text_col) >= 12).select(F.col(id_col).alias("id"), words.alias("words"))
    fits = lambda i: (F.length(F.get("words", i)) >= 12) & F.get("words", i).rlike(CANDIDATE)
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), fits)
    found = rows.select("id", "words", F.explode(places).alias("place")).select(
        "id", "place", F.get("words", F.col("place")).alias("word"),
        F.concat_ws(" ", F.get("words", F.col("place") - 2), F.get("words", F.col("place") - 1)).alias("before"),
    )
    secrets = F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)).alias("secret")
    lead = lambda piece, k: F.concat_ws(" ", F.when(k == 0, F.col("before")), piece)
    keys = F.transform(F.split("word", CANDIDATE), lambda piece, k: F.lower(F.regexp_extract(lead(piece, k), r"(\p{L}+)\P{L}*$", 1))).alias("key")
    path = F.col("word").rlike(r"[/\\.]").cast("double").alias("path")
    # The text after the last candidate has no secret.
    return found.select("id", "place", path, F.inline(F.arrays_zip(secrets, keys))).where("secret is not null").select("id", "place", "secret", "key", "path")


def common_words(docs: DataFrame, text_col: str = "text", least: int = 20) -> DataFrame:
    """(word, n): the corpus' words of three letters or more that occur ``least`` times."""
    words = F.explode(F.split(F.lower(F.col(text_col).cast("string")), r"[^\p{L}]+")).alias("word")
    return docs.select(words).where(F.length("word") >= 3).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def fit_to_words(secrets: DataFrame, words: DataFrame) -> DataFrame:
    """(secret, transitions, coverage) of distinct secrets.

    ``transitions`` is the mean log frequency of their letter pairs in common words, and
    ``coverage`` the share of their characters in pieces that are common words.
    """
    pairs = lambda column: F.transform(F.sequence(F.lit(1), F.length(column) - 1), lambda i: F.substr(F.lower(column), i, F.lit(2)))
    known = words.select(F.explode(pairs(F.col("word"))).alias("pair"), "n").groupBy("pair").agg(F.log(F.sum("n")).alias("weight"))
    moves = secrets.select("secret", F.explode(pairs(F.col("secret"))).alias("pair")).join(known, "pair", "left")
    moves = moves.groupBy("secret").agg(F.avg(F.coalesce("weight", F.lit(0.0))).alias("transitions"))
    pieces = secrets.select("secret", F.explode(F.regexp_extract_all(F.lower("secret"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    pieces = pieces.join(words, "word").groupBy("secret").agg(F.sum(F.length("word")).alias("known"))
    return moves.join(pieces, "secret", "left").select("secret", "transitions", (F.coalesce("known", F.lit(0)) / F.length("secret")).alias("coverage"))


def describe(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """The candidates with the columns that the forest looks at."""
    size = F.length("secret").cast("double")
    share = lambda kind: F.length(F.regexp_replace("secret", f"[^{kind}]", "")) / size
    bucket = F.pmod(F.xxhash64("key"), F.lit(BUCKETS))
    fitted = candidates.join(fit_to_words(candidates.select("secret").distinct(), words), "secret", "left")
    return fitted.select(
        "id", "place", "secret", "key", "path", size.alias("size"), share("0-9").alias("digits"), share("A-Z").alias("capitals"),
        F.col("secret").rlike("^[0-9a-f]+$").cast("double").alias("hexadecimal"), "transitions", "coverage",
        *(((bucket == k) & (F.col("key") != "")).cast("double").alias(f"before{k}") for k in range(BUCKETS)),
    )


def fit_forest(described: DataFrame, findings: DataFrame, trees: int = 40, depth: int = 8, seed: int = 11) -> RandomForestClassificationModel | None:
    """Train on labelled findings (id, secret, is_secret); None when there are none."""
    labels = findings.where(F.col("is_secret").isNotNull()).groupBy("id", "secret").agg(F.max(F.col("is_secret").cast("double")).alias("label"))
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described.join(labels, ["id", "secret"])).select("features", "label")
    if ready.isEmpty():
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, maxBins=32).fit(ready)


def judge(described: DataFrame, forest: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """One row per candidate: where it is, the chance that it is a secret, and the verdict.

    Without a forest nothing is known to be a false positive, and every candidate is reported.
    """
    columns = ["id", "place", "secret", "key"]
    if forest is None:
        return described.select(*columns, F.lit(1.0).alias("score"), F.lit(True).alias("is_secret"))
    scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(*columns, score.alias("score"), (score >= least).alias("is_secret"))
