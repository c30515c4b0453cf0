"""URL filter: rules on host and path, and a classifier for the urls that no rule decides.

The classifier is a logistic regression on hashed character n-grams of host and path.  It
learns from a small table of labelled urls.  Where there is none, ``graded_urls`` makes one
from the pages themselves: a url is to be blocked if its page's text is of poor quality.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.llm.quality import OrdinalModel, grade_documents, label_grades, train_quality
from payframe.session import Scratch
from payframe.sources.tables import table_path

#: (verdict, host and start of path); the longest rule that fits decides.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Most labelled urls that the classifier learns from.
TRAINING_URLS = 5000
#: Parts of a page that are not its text, then any other tag.
_HIDDEN, _TAG = r"(?is)<!--.*?-->|<(script|style|nav|header|footer)\b.*?</\1>", r"(?s)<[^>]*>"


def url_host(url: Column) -> Column:
    """Host after the first '://', with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path behind the host, up to a query or fragment; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of rule and verdict that decides ``host`` and ``path``; null if none fits."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        inside = F.concat(F.lit("."), "host").endswith("." + host) & F.col("path").startswith(slash + path)
        fits.append(F.when(inside, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def graded_urls(pages: DataFrame, model: OrdinalModel, most: int = TRAINING_URLS) -> DataFrame:
    """Labelled urls (``url``, ``verdict``) of up to ``most`` rows of ``pages`` (``url``, ``html``), by their text's grade."""
    chosen = pages.select("url").where("url is not null").distinct().orderBy(F.xxhash64("url")).limit(most)
    text = F.regexp_replace(F.regexp_replace("html", _HIDDEN, " "), _TAG, " ")
    texts = pages.join(F.broadcast(chosen), "url").select(F.lit(0).cast("bigint").alias("doc_id"), "url", text.alias("text"))
    graded = grade_documents(texts, model, carry=["url"])
    return graded.select("url", F.when(F.col("kept"), "allow").otherwise("block").alias("verdict"))


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES
) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``): page_id, host, path, rule, verdict, p_block.

    ``labelled`` (``url``, ``verdict``) is what the classifier learns from, up to
    ``TRAINING_URLS`` distinct ones chosen by a hash.  If these know one verdict only, it holds
    for all; with no label at all every url is allowed.  A null or malformed url has an empty host and path and is judged like any other.  Rows may
    repeat; other columns are not read.
    """

    def parts(urls: DataFrame, *kept: str) -> DataFrame:
        split = urls.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        return split.withColumn("text", F.concat(F.lit("^"), "host", "path", F.lit("$")))

    judged = parts(pages, "page_id").withColumn("fit", deciding_rule(rules))
    known = parts(labelled, "verdict").select("text", "verdict")
    sample = (
        known.where("verdict is not null")
        .distinct()
        .orderBy(F.xxhash64("text"), "verdict")
        .limit(TRAINING_URLS)
        .withColumn("label", (F.col("verdict") == "block").cast("double"))
    )
    sample = Scratch(pages.sparkSession, "url-filter").save(sample)
    low, high = sample.agg(F.min("label"), F.max("label")).first()
    if low == high:
        judged = judged.withColumn("p_block", F.lit(low or 0.0))
    else:
        steps = [
            RegexTokenizer(inputCol="text", outputCol="letters", pattern=r"(?s).", gaps=False),
            NGram(n=4, inputCol="letters", outputCol="grams"),
            HashingTF(numFeatures=1 << 14, binary=True, inputCol="grams", outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=20),
        ]
        model = Pipeline(stages=steps).fit(sample)
        judged = model.transform(judged)
        judged = judged.withColumn("p_block", vector_to_array("probability")[1])
    own = F.when(F.col("p_block") >= 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", own).alias("verdict"), "p_block"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the urls of all pages; what no rule decides is learned from pages graded like documents."""
    pages, docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("pages", "documents", "labels"))
    return judge_urls(pages, graded_urls(pages, train_quality(docs, label_grades(labels))))
