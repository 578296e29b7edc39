"""URL filtering: host and path rules first, boosted trees on the form of the URL for the rest."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sampling import smallest_by_hash
from tessera.session import read_table

#: Everything after the first ``://``: the host, then the path.
LOCATION = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        at_host = (F.col("host") == self.host) | F.endswith("host", F.lit(f".{self.host}"))
        return at_host & F.startswith("path", F.lit(self.path))


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
FEATURES = ("length", "depth", "digit_ratio", "entropy", "n_parameters", "host_parts", "suffix_share", "suffix_length")


def _count(text: Column, chars: str) -> Column:
    """How many of the ASCII characters in the class ``chars`` the text has."""
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, f"[{chars}]", ""))


def _entropy(text: Column) -> Column:
    """Bits of information in a character of ``text``."""
    size = F.char_length(text)
    share = lambda c: (size - F.char_length(F.replace(text, c, F.lit("")))) / size
    bits = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c != "", -share(c) * F.log2(share(c))).otherwise(0.0))
    return F.when(size > 0, F.aggregate(bits, F.lit(0.0), lambda a, x: a + x)).otherwise(0.0)


def located(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``url`` with ``host`` and ``path``; both empty for NULL and without ``://``."""
    host = F.translate(F.regexp_extract("url", LOCATION, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.select(
        "page_id", "url",
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract("url", LOCATION, 2), F.lit("")).alias("path"),
    )


def with_rule(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest rule that fits and its verdict, or NULL."""
    none = F.lit(None).cast("struct<size:int,rule:string,ruled:string>")
    fitting = [F.when(r.fits(), F.struct(
        F.lit(len(r.name)).alias("size"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("ruled")
    )) for r in rules]
    return rows.withColumn("best", F.greatest(none, none, *fitting)).select("*", "best.rule", "best.ruled").drop("best")


def with_features(rows: DataFrame, suffixes: int = 1000) -> DataFrame:
    """Add the lexical features.

    One of them is the share of all URLs that have the same last host part. It is 0 for parts other
    than the ``suffixes`` most frequent, so that the shares are a small table that every task can hold.
    """
    url = F.coalesce("url", F.lit(""))
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -1))
    total = rows.count()
    shares = rows.groupBy("suffix").agg((F.count("*") / F.lit(max(total, 1))).alias("suffix_share"))
    shares = shares.orderBy(F.col("suffix_share").desc(), "suffix").limit(suffixes)
    return rows.join(F.broadcast(shares), "suffix", "left").select(
        *rows.columns,
        F.char_length(url).cast("double").alias("length"),
        _count(F.col("path"), "/").cast("double").alias("depth"),
        (_count(url, "0-9") / F.greatest(F.char_length(url), F.lit(1))).alias("digit_ratio"),
        _entropy(url).alias("entropy"),
        _count(url, "?&=").cast("double").alias("n_parameters"),
        F.size(F.split("host", "[.]")).cast("double").alias("host_parts"),
        F.coalesce("suffix_share", F.lit(0.0)).alias("suffix_share"),
        F.char_length("suffix").cast("double").alias("suffix_length"),
    )


def judged(pages: DataFrame, rules: Sequence[Rule] = RULES, most_labelled: int = 20000) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    URLs that a rule decides are the labelled ones: trees learn from ``most_labelled`` of them
    at most, chosen by hash of their id, and judge those that no rule fits. If the labelled
    URLs have one verdict only, the others get the same; without any they are allowed. Repeated
    rows are judged each by itself.
    """
    rows = with_features(with_rule(located(pages), rules))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    blocked = (F.col("ruled") == "block").cast("double").alias("label")
    labelled = smallest_by_hash(rows.where("ruled is not null"), "page_id", most_labelled)
    labelled = labelled.select("features", blocked).persist()
    classes = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(classes) == 2:
        model = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(labelled)
        rows = model.transform(rows)
        guess = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    else:
        guess = F.lit("block" if classes == [1.0] else "allow")
    labelled.unpersist()
    return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to keep or block each page, by its URL alone."""
    return judged(read_table(spark, base, "pages").select("page_id", "url"))
