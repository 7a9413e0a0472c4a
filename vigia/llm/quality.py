"""Quality of documents by hierarchical empirical Bayes.

A classifier judges each text by its words.  How good a site is, and each part
of it, is learned from the judgements of all its documents; a part with few
documents is drawn towards its site, and a site towards the whole corpus.  How
strongly is read off the corpus too: the less sites differ beyond chance, the
harder they are drawn together.  A document's final probability joins its own
evidence with what is known of the place it comes from.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.evidence import learn, sampled, together
from vigia.llm.frames import stored, stored_in_batches

# Bounds of the pseudo-documents that stand for a group's parent.
WEAKEST, STRONGEST = 2.0, 10_000.0
_EDGE = 1e-6


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - _EDGE)), F.lit(_EDGE))
    return F.log(p / (1 - p))


def _chance(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _strength(groups: DataFrame, overall: float) -> float:
    """Pseudo-documents that fit how much the shares of groups (``n``, ``good``) really differ."""
    spread = overall * (1 - overall)
    away = F.col("good") / F.col("n") - overall
    row = groups.where("n > 1").agg(F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * away * away).alias("found")).first()
    if not row["n"] or spread <= 0:
        return STRONGEST
    between = (row["found"] - row["groups"] * spread) / row["n"]
    return min(max(spread / between - 1, WEAKEST), STRONGEST) if between > 0 else STRONGEST


def with_place(judged: DataFrame, odds: str, base: float) -> DataFrame:
    """Turn the column ``odds`` (log-odds of the text alone) into a probability that counts the place too.

    ``site`` and ``part`` say where a row comes from; nulls are a place of
    their own.  ``base`` is the log-odds of any document.
    """
    parts = stored(judged.groupBy("site", "part").agg(F.count("*").alias("n"), F.sum(_chance(F.col(odds) + base)).alias("good")), "parts")
    sites = parts.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = sites.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if overall is None else overall
    by_site, by_part = _strength(sites, overall), _strength(parts, overall)
    of_site = sites.select(F.col("site").alias("of"), ((F.col("good") + by_site * overall) / (F.col("n") + by_site)).alias("of_site"))
    places = stored(
        parts.join(of_site, F.col("site").eqNullSafe(F.col("of")))
        .select("of", F.col("part").alias("of_part"), ((F.col("good") + by_part * F.col("of_site")) / (F.col("n") + by_part)).alias("share")),
        "places")
    same = F.col("site").eqNullSafe(F.col("of")) & F.col("part").eqNullSafe(F.col("of_part"))
    return judged.join(places, same).withColumn(odds, _chance(F.col(odds) + _logit(F.col("share")))).select(*judged.columns)


def judge(docs: DataFrame, labels: DataFrame, judgements: Sequence[str], site: str = "source", part: str = "lang") -> DataFrame:
    """For each document its ``doc_id`` and, per label column named, the probability that it is 1.

    The classifier learns from a bounded sample of the labelled documents.  A
    null text gives no evidence, so its place decides; where nothing is
    labelled, every document is as likely as not.  Repeated rows agree.
    """
    learned, bases = [], []
    for label in judgements:
        known = sampled(labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")), "doc_id")
        share = known.agg(F.avg("label")).first()[0]
        share = 0.5 if share is None else min(max(share, 0.001), 0.999)
        bases.append(math.log(share / (1 - share)))
        # The sample has a fixed size, so it may travel to every task.
        taught = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id")
        learned.append(learn(taught.select("text", "label"), [0, 1]))
    scored = together(*learned).score(docs.select("doc_id", F.col(site).alias("site"), F.col(part).alias("part"), "text"), "text")
    judged = stored_in_batches(scored.select("doc_id", "site", "part", *[(F.col("evidence")[2 * i + 1] - F.col("evidence")[2 * i]).alias(label)
                                                              for i, label in enumerate(judgements)]), "judged")
    for label, base in zip(judgements, bases):
        judged = with_place(judged, label, base)
    return judged.select("doc_id", *judgements)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality and toxicity of all documents, and whether to keep them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return judge(docs, labels, ["quality", "toxic"]).withColumn("keep", F.expr("quality >= 0.5 and toxic < 0.5"))
