"""Language of documents and web pages by fusing evidence.

The text's own words give a log-likelihood per language.  To it come, each as a
probability learned from the corpus by grouped aggregation:

* the language the page declares in its markup, which authors often copy or forget;
* the last part of its address;
* the languages of its site, smoothed towards those of its domain, and these
  towards those of the whole corpus, so that small sites claim little.

Long texts speak for themselves; short ones lean on where they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.evidence import SAMPLE_TEXTS, WordEvidence, learn
from vigia.llm.frames import stored, stored_in_batches

# Texts of at least this certainty teach what declarations, addresses and sites are worth.
CERTAIN = 0.95
# Pseudo-texts that pull a site towards its domain, and a domain towards the corpus.
SMOOTHING = 20.0
ACCEPTED = 0.6
# A language needs so many labelled texts to be learned, and gives so many at least if it has them.
LEAST_TEXTS = 10
LEAST_SAMPLE = 100


def _softmax(scores: Column) -> Column:
    powers = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _plus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _texts_per_language(counts: list[int]) -> float:
    """How many texts each language gives, about ``SAMPLE_TEXTS`` in all; smaller ones give all they have."""
    left, share = SAMPLE_TEXTS, float("inf")
    for i, n in enumerate(sorted(counts)):
        share = left / (len(counts) - i)
        if n > share:
            break
        left -= n
    return max(share, LEAST_SAMPLE)


def learn_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> WordEvidence:
    """Word evidence for every language that labels ``LEAST_TEXTS`` texts, from a bounded sample of each."""
    known = docs.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    counts = dict(sorted(map(tuple, known.groupBy(label_column).agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS).collect())))
    labels = list(counts)
    if not labels:
        return learn(known.select(F.col(text_column).alias("text"), F.lit(-1).alias("label")).limit(0), labels)
    share = _texts_per_language(list(counts.values()))
    # Chosen by a hash of the id, so that reruns agree.
    limits = F.array(*[F.lit(int(min(1.0, share / n) * (1 << 40))).cast("long") for n in counts.values()])
    at = (F.array_position(F.array(*map(F.lit, labels)), F.col(label_column)) - 1).cast("int")
    taken = known.withColumn(label_column, at).where(F.col(label_column) >= 0).where(
        F.pmod(F.xxhash64(F.lit(5), id_column), F.lit(1 << 40)) < F.get(limits, F.col(label_column)))
    return learn(taken.select(F.col(text_column).alias("text"), F.col(label_column).alias("label")), labels)


def identify_languages(texts: DataFrame, words: WordEvidence) -> DataFrame:
    """Language of each row of ``text``, ``declared``, ``suffix``, ``site`` and ``domain``.

    Other columns stay, the five are replaced by ``language``, ``probability``
    and ``accepted``.  A null in any of them is no evidence.  A text without
    letters is not accepted, nor one whose most probable language stays below
    ``ACCEPTED``.  Rows are judged one by one, so repeated rows agree.
    """
    kinds = range(len(words.labels))
    if not words.labels:
        return texts.select(*[c for c in texts.columns if c not in ("text", "declared", "suffix", "site", "domain")],
                            F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    scored = stored_in_batches(words.score(texts.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))), "text"), "evidence")
    sure = (scored.withColumn("chances", _softmax(F.col("evidence"))).where(F.array_max("chances") >= CERTAIN)
            .withColumn("is", F.array_position("chances", F.array_max("chances")) - 1))
    by_kind = F.array(*[F.sum((F.col("is") == i).cast("double")) for i in kinds])
    total = [float(x) for x in sure.agg(by_kind.alias("n")).first()["n"] or [0.0] * len(kinds)]
    total = [x or 0.0 for x in total]
    overall = F.array(*[F.lit((x + 1) / (sum(total) + len(total))) for x in total])

    def told_by(column: str) -> DataFrame:
        """Log-probability of each value under each language."""
        counts = sure.where(F.col(column).isNotNull()).groupBy(column).agg(by_kind.alias("n"))
        given = F.zip_with("n", F.array(*[F.lit(x) for x in total]), lambda n, of: F.log((n + 0.5) / (of + 1.0)))
        return stored(counts.select(F.col(column).alias(f"{column}_is"), given.alias(f"by_{column}")), column)

    sites = stored(sure.where("site is not null").groupBy("site", "domain").agg(by_kind.alias("n")), "sites")
    domains = sites.groupBy("domain").agg(F.array(*[F.sum(F.col("n")[i]) for i in kinds]).alias("in_domain"))

    def smoothed(counts: str, towards: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, towards, lambda n, p: (n + SMOOTHING * p) / (size + SMOOTHING))

    places = stored(
        sites.join(domains.withColumnRenamed("domain", "of"), F.col("domain").eqNullSafe(F.col("of")))
        .withColumn("prior", smoothed("in_domain", overall))
        .select(F.col("site").alias("site_is"), F.col("domain").alias("domain_is"),
                F.transform(smoothed("n", F.col("prior")), lambda p: F.ln(p)).alias("by_site")), "places")

    nothing = F.array(*[F.lit(0.0) for _ in kinds])
    fused = F.col("evidence")
    rows = scored
    for column in ("declared", "suffix"):
        rows = rows.join(told_by(column), F.col(column) == F.col(f"{column}_is"), "left")
        fused = _plus(fused, F.coalesce(f"by_{column}", nothing))
    rows = rows.join(places, (F.col("site") == F.col("site_is")) & F.col("domain").eqNullSafe(F.col("domain_is")), "left")
    fused = _plus(fused, F.coalesce("by_site", F.transform(overall, lambda p: F.ln(p))))
    kept = [c for c in texts.columns if c not in ("text", "declared", "suffix", "site", "domain")]
    labels = F.array(*map(F.lit, words.labels))
    return (rows.withColumn("chances", _softmax(fused)).withColumn("probability", F.array_max("chances"))
            .select(*kept, F.element_at(labels, F.array_position("chances", F.col("probability")).cast("int")).alias("language"),
                    "probability", (F.col("lettered") & (F.col("probability") >= ACCEPTED)).alias("accepted")))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents as `identify_languages` reads them: the source stands for the site."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
                       F.col("source").alias("site"), F.lit(None).cast("string").alias("domain"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as `identify_languages` reads them: visible text, markup language, and parts of the host."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    parts = F.split("site", r"\.")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return (pages.withColumn("site", F.when(host != "", host))
            .select("page_id", text.alias("text"), F.when(declared != "", declared).alias("declared"),
                    F.element_at(parts, -1).alias("suffix"), "site", F.array_join(F.slice(F.reverse(parts), 1, 2), ".").alias("domain")))


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents and pages; the labels of the documents teach the words."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pages = spark.read.parquet(f"{root}/pages.parquet")
    rows = document_evidence(docs).unionByName(page_evidence(pages), allowMissingColumns=True)
    return identify_languages(rows, learn_languages(docs)).select("doc_id", "page_id", "language", "probability", "accepted")
