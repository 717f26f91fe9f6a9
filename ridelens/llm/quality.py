"""Document quality by a sparse ensemble of rules over text statistics.

Small trees are grown on labelled documents, every path from a root becomes a rule
(a conjunction of thresholds), a lasso logistic regression keeps few of them with
weights, and the weighted rules are compiled into one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log
from operator import and_, eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Labelled documents that a model is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
#: Documents that score at least this much are kept.
THRESHOLD = 0.7

STATISTICS = (
    "words", "word_length", "longest_word", "distinct_words", "repeated_next", "single_letters", "lines", "distinct_lines",
    "upper", "digits", "sentence_marks", "exclamations", "bars", "symbols", "non_ascii", "white_space",
)
_ASCII = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "sentence_marks": b".,;:?", "exclamations": b"!",
    "bars": b"|", "symbols": b"#$%&*+/<=>@\\^_`{}~", "non_ascii": bytes(range(128, 256)), "white_space": b" \t\r\n",
}


def statistics(text: str | None) -> list[float]:
    """The statistics of one text in the order of ``STATISTICS``; all zero for a null or empty text.

    Counts of words and lines are logarithms; all but the word lengths are shares otherwise.
    """
    raw = (text or "").encode("utf-8", "replace")
    if not raw:
        return [0.0] * len(STATISTICS)
    words, lines = raw.split(), raw.split(b"\n")
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = [float(counts[list(chars)].sum()) / len(raw) for chars in _ASCII.values()]
    lengths = list(map(len, words))
    return [
        log(1 + len(words)), sum(lengths) / n, float(max(lengths, default=0)), len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n, lengths.count(1) / n, log(1 + len(lines)), len(set(lines)) / len(lines), *shares,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return texts.map(statistics, na_action=None)


Rule = tuple[tuple[int, bool, float], ...]


def _paths(node, path: Rule = ()) -> list[Rule]:
    """Every path from the root of a fitted tree, as (statistic, at most, threshold) conditions."""
    found = [tuple(sorted(path))] if path else []
    if node.subtreeDepth():
        split = node.split()
        at, threshold = split.featureIndex(), split.threshold()
        found += _paths(node.leftChild(), (*path, (at, True, threshold)))
        found += _paths(node.rightChild(), (*path, (at, False, threshold)))
    return found


def _holds(rule: Rule, values: Column) -> Column:
    return reduce(and_, [values[at] <= limit if low else values[at] > limit for at, low, limit in rule])


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, doc_id: str = "doc_id", text: str = "text",
    label: str = "quality", training_rows: int = TRAINING_ROWS,
) -> Callable[[Column], Column]:
    """A function from a column of ``text_statistics`` to the chance that a document has label 1.

    ``usable`` is a condition on the id that a label needs to be learned from. At
    most ``training_rows`` labels are used. Null labels and ids, and labels of
    unknown documents, are left out; with no label left the score is 0.5, with
    labels of one kind it is that kind's, and where no statistic tells the kinds apart it
    is the share of label 1.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")).where("doc_id is not null and label in (0, 1)")
    chosen = (known if usable is None else known.where(usable)).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("label", text_statistics("text").alias("values"))
    rows = rows.select("label", "values", array_to_vector("values").alias("features")).persist()
    try:
        kinds = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(kinds) < 2:
            only = next(iter(kinds), 0.5)
            return lambda values: F.lit(float(only))
        trees = RandomForestClassifier(labelCol="label", numTrees=12, maxDepth=3, featureSubsetStrategy="onethird", seed=7).fit(rows).trees
        rules = sorted({rule for tree in trees for rule in _paths(tree._java_obj.rootNode())})
        if not rules:
            share = kinds.get(1.0, 0) / sum(kinds.values())
            return lambda values: F.lit(share)
        names = [f"rule{k}" for k in range(len(rules))]
        held = rows.select("label", *[_holds(rule, F.col("values")).cast("double").alias(name) for name, rule in zip(names, rules)])
        held = VectorAssembler(inputCols=names, outputCol="rules").transform(held).select("label", "rules")
        lasso = LogisticRegression(featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=0.0005, maxIter=60).fit(held)
    finally:
        rows.unpersist()
    weighted = [(float(w), rule) for w, rule in zip(lasso.coefficients.toArray(), rules) if w]
    start = float(lasso.intercept)

    def score(values: Column) -> Column:
        total = reduce(lambda x, y: x + y, [F.when(_holds(rule, values), w).otherwise(0.0) for w, rule in weighted], F.lit(start))
        return 1 / (1 + F.exp(-total))

    return score


def score_quality(docs: DataFrame, score: Callable[[Column], Column], text: str = "text", name: str = "score") -> DataFrame:
    """The rows of ``docs`` with the score of their whole text added as column ``name``, in one pass without a shuffle."""
    return docs.withColumn("_values", text_statistics(F.col(text))).withColumn(name, score(F.col("_values"))).drop("_values")
