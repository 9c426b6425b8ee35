"""Blocking and allowing urls by rules and, where none applies, by a learned judgement.

Rules name a host and the start of a path; the longest that fits decides.  Other urls go to a logistic
regression over hashed character n-grams of host and path, so it knows words inside made-up
host names.  Everything runs as Spark expressions and Spark's own learner.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.storage import reloaded
from tillflow.session import read_table

#: (host and start of path, verdict)
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

GRAMS = (4, 5, 6)
CELLS = 1 << 16
#: Chance of being unwanted from which a url is blocked.
BLOCK_FROM = 0.6

#: Names for the labelled urls; each stands in a few hosts and paths.
BLOCKED_NAMES = [
    "casino", "poker", "slots", "jackpot", "free-bets", "betting", "pills", "viagra", "pharmacy-deal", "spam", "adult", "porn", "xxx",
    "sex-chat", "escort", "ads", "ad-track", "tracker", "clickbait", "popunder", "malware", "phishing", "keygen", "cracked", "warez",
    "torrent", "payday-loan", "quick-cash", "replica-watch", "link-farm", "get-rich", "win-prize",
]
ALLOWED_NAMES = [
    "news", "weather", "university", "library", "museum", "science", "school", "recipes", "garden", "travel", "history", "music",
    "sports", "health", "city-hall", "research", "docs", "wiki", "forum", "books", "photos", "bakery", "theatre", "physics",
    "railway", "mountain", "journal", "hospital", "software", "kitchen", "chess", "language", "station", "nation", "fashion", "northern",
    "theory", "earth", "method", "heritage", "together", "brother", "thinking", "motion", "education", "orchestra", "fishing", "running",
    "another-day", "leather", "anthem", "horizon", "winter", "bicycle", "painting", "furniture", "astronomy", "gardening", "parliament", "airport",
]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small made-up table of (url, blocked) under example domains, to start without one's own labels."""
    rows = []
    for blocked, names in ((1.0, BLOCKED_NAMES), (0.0, ALLOWED_NAMES)):
        for i, name in enumerate(names):
            top = ("com", "org", "net")[i % 3]
            rows += [(f"https://www.{name}.example.{top}/en/{37 * i % 911}", blocked), (f"http://{name}-{'abcdefgh'[i % 8]}.example.{top}/", blocked),
                     (f"https://m.my{name}.example.{top}/{('de', 'fr', 'es')[i % 3]}/{i}.html", blocked)]
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z folded; else empty."""
    host = F.regexp_extract(_rest(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule whose host is ``host`` or a domain above it and whose path starts ``path``; null without one."""
    chosen = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def _grams(host: str, path: str) -> Column:
    """Character n-grams of host and path, marked by where they stand."""
    parts = []
    for mark, column in (("h", f"concat('^', {host}, '$')"), ("p", path)):
        column = f"regexp_replace({column}, '[0-9]+', '0')"  # page numbers tell nothing
        for n in GRAMS:
            parts.append(F.expr(
                f"transform(if(length({column}) >= {n}, sequence(1, length({column}) - {n - 1}), array()), i -> concat('{mark}', substring({column}, i, {n})))"))
    return F.array_distinct(F.concat(*parts))


def _features(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_host", url_host(F.col("url"))).withColumn("_path", url_path(F.col("url"))).withColumn("_grams", _grams("_host", "_path"))


def fit_urls(labelled: DataFrame) -> PipelineModel:
    """Learn from (url, blocked), blocked being 1.0 or 0.0; nulls are left out."""
    terms = HashingTF(inputCol="_grams", outputCol="_terms", numFeatures=CELLS, binary=True)
    judge = LogisticRegression(featuresCol="_terms", labelCol="blocked", predictionCol="_blocked", rawPredictionCol="_raw",
                               probabilityCol="_probability", regParam=0.02, maxIter=60, threshold=BLOCK_FROM)
    return reloaded(Pipeline(stages=[terms, judge]).fit(_features(labelled.where("url is not null and blocked is not null"))))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict for every row; a null or malformed url has empty parts and the model's verdict."""
    verdicts = F.create_map(*(F.lit(x) for r in rules for x in r)) if rules else F.create_map(F.lit(""), F.lit(""))
    judged = model.transform(_features(pages.select("page_id", "url")))
    rule = rule_for(F.col("_host"), F.col("_path"), rules)
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return judged.select("page_id", F.col("_host").alias("host"), F.col("_path").alias("path"), rule.alias("rule"), learned.alias("learned")).select(
        "page_id", "host", "path", "rule", F.coalesce(F.try_element_at(verdicts, F.col("rule")), "learned").alias("verdict"))


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Which pages to crawl and which to block."""
    return judge_urls(read_table(spark, tables_dir, "pages"), fit_urls(labelled_urls(spark)))
