"""Allowing or blocking web addresses, by rules and by a classifier for the rest.

Rules name a host and the beginning of a path. Addresses without a rule are
judged by logistic regression on hashed character 3-grams of host and path,
trained on a small table of labelled addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, beginning of the path, verdict); a rule holds for subdomains too, and the longest decides.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Words in addresses that a corpus should do without, and in ordinary ones.
BLOCKED_WORDS = """
casino poker roulette jackpot slots betting bets bookmaker lottery adult porn xxx cams escorts hookup pills viagra meds
pharmacy-discount replica spam linkfarm seo-links ads adserver tracker clickbait popup prizes winner giveaway payday-loans
""".split()
ALLOWED_WORDS = """
blog news library museum school university garden recipes history science weather travel music books forum docs manual
theatre hospital parliament council archive letters handbook encyclopedia wiki magazine review sports cinema farming nature
""".split()
#: Every word stands in each of these, so that the classifier learns words and not their surroundings.
ADDRESS_FORMS = (
    "{word}.example.com/en/{n}", "www.{word}-online.example.org/page/{n}", "my{word}.example.com/de/{n}.html", "top-{word}.example.org/",
    "www.example.com/{word}/{n}",
)
#: Probability of a blocked kind from which on the classifier blocks. It is high because half of the
#: labelled addresses are to be blocked, but few of those on the web.
BLOCK_FROM = 0.9


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    if not rules:
        return F.lit(None).cast("struct<rule: string, verdict: string>")
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    rule = lambda h, p, verdict: F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))
    first, *others = ordered
    return reduce(lambda when, r: when.when(fits(*r[:2]), rule(*r)), others, F.when(fits(*first[:2]), rule(*first)))


def train_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit on a small table of ``address`` (host and path) and ``label`` (1 to block)."""
    stages = [
        RegexTokenizer(inputCol="address", outputCol="characters", pattern="(?s).", gaps=False),
        NGram(n=3, inputCol="characters", outputCol="ngrams"),
        HashingTF(numFeatures=1 << 14, binary=True, inputCol="ngrams", outputCol="features"),
        LogisticRegression(regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(labelled)


def example_addresses(spark: SparkSession) -> DataFrame:
    """A small labelled table: every blocked and allowed word in every form of address."""
    labelled = [(w, 1.0) for w in BLOCKED_WORDS] + [(w, 0.0) for w in ALLOWED_WORDS]
    rows = [(form.format(word=w, n=i), label) for i, (w, label) in enumerate(labelled) for form in ADDRESS_FORMS]
    return spark.createDataFrame(rows, "address string, label double")


def judge_urls(pages: DataFrame, classifier: PipelineModel, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for the ``url`` of every row.

    ``score`` is the classifier's probability that the address is to be
    blocked; it decides only where ``rule`` is null. A url that is null or has
    no ``://`` has an empty host and path, and is allowed. Repeated rows stay, and
    an empty table gives an empty one.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = classifier.transform(parts.withColumn("address", F.concat("host", "path")))
    fitting = _longest_rule(F.col("host"), F.col("path"), rules)
    score = F.when(F.col("address") == "", 0.0).otherwise(vector_to_array("probability")[1])
    learned = F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow")
    judged = scored.select("page_id", "host", "path", fitting.alias("fitting"), score.alias("score"))
    return judged.select(
        "page_id", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", learned).alias("verdict"), "score"
    )
