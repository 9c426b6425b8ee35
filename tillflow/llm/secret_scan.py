"""Secrets left in texts, told from harmless strings that look like them.

A wide pattern finds strings that could be keys or tokens.  A random forest, trained from labelled findings,
then removes the false ones by their length, how the kinds of characters alternate, how much
of them dictionary words cover, the path they stand in and the words before them.  All of it runs as
Spark expressions and Spark's own learner.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.storage import reloaded
from tillflow.session import read_table

MASK = "[secret]"
SURE = 0.5

#: Long runs with a digit or an upper-case letter inside, and up to three words before them.
CANDIDATE = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9]|[A-Z0-9+/_\-]*+[a-z+/_\-]++[A-Z])[A-Za-z0-9+/_\-]{16,}+={0,2}"
#: A match starts at a word or where the last one ended, and takes along the candidates that only marks part from its first one.
FINDING = rf"(?:(?<!\S)|\G)(?:\S++\s++){{0,3}}?\S*?{CANDIDATE}(?:[^\s\p{{L}}\p{{N}}+/_\-]*+{CANDIDATE})*+"
FIRST = rf"(?s)\A(.*?){CANDIDATE}"
#: Characters before a later candidate of a match that count as its words, so long lists don't repeat long texts.
NEAR = 200

#: Words that people join into names, paths and placeholders.
DICTIONARY = [
    "about", "access", "account", "action", "admin", "after", "android", "array", "article", "asset", "author", "backup", "before", "branch",
    "build", "button", "cache", "change", "class", "client", "cloud", "code", "color", "commit", "config", "connect", "content", "control",
    "count", "create", "data", "date", "default", "delete", "design", "device", "display", "document", "download", "email", "error", "event",
    "example", "export", "factory", "feature", "field", "file", "final", "first", "format", "function", "global", "group", "handler", "header",
    "history", "home", "http", "image", "import", "index", "info", "input", "item", "layout", "library", "list", "local", "login", "main",
    "manager", "media", "message", "method", "model", "module", "name", "network", "node", "number", "object", "option", "order", "output",
    "package", "page", "param", "photo", "place", "player", "print", "process", "product", "profile", "project", "query", "reader", "release",
    "report", "request", "response", "result", "sample", "script", "search", "section", "server", "service", "session", "source", "start",
    "state", "static", "status", "string", "style", "system", "table", "test", "text", "thread", "time", "title", "update", "upload", "user",
    "value", "version", "video", "view", "window", "worker", "write", "your",
]
TELLING = r"secret|token|passw|api.?key|auth|credential|private|bearer|access.?key"
HARMLESS = r"commit|sha\d|checksum|digest|uuid|guid|build|revision|etag|md5|hash|version|example|dummy|image|photo|file|order|card|iban"
TEST_PATH = r"test|example|sample|mock|fixture|docs?/|\.lock|changelog"
FEATURES = ["size", "digits", "upper", "marks", "switches", "variety", "hexadecimal", "known_words", "test_path", "telling", "harmless"]

#: Labelled findings made at a time, half of them secrets.
EXAMPLES = 4000


def _features(found: DataFrame) -> DataFrame:
    """Add the forest's features to (path, words, candidate)."""
    size = "length(candidate)"
    kinds = r"regexp_replace(regexp_replace(regexp_replace(regexp_replace(candidate, '[a-z]+', 'a'), '[A-Z]+', 'A'), '[0-9]+', '0'), '[^a-zA-Z0-9]+', '-')"
    return found.selectExpr(
        "*", f"cast({size} as double) as size",
        f"regexp_count(candidate, '[0-9]') / {size} as digits", f"regexp_count(candidate, '[A-Z]') / {size} as upper",
        f"regexp_count(candidate, '[^A-Za-z0-9]') / {size} as marks", f"(length({kinds}) - 1) / {size} as switches",
        f"size(array_distinct(split(candidate, ''))) / {size} as variety",
        "cast(candidate rlike '^[0-9a-f]+$' or candidate rlike '^[0-9A-F]+$' as double) as hexadecimal",
        f"1 - length(regexp_replace(lower(candidate), '{'|'.join(DICTIONARY)}', '')) / {size} as known_words",
        f"cast(coalesce(lower(path) rlike r'{TEST_PATH}', false) as double) as test_path",
        f"cast(lower(words) rlike r'{TELLING}' as double) as telling", f"cast(lower(words) rlike r'{HARMLESS}' as double) as harmless",
    )


def labelled_findings(spark: SparkSession, n: int = EXAMPLES) -> DataFrame:
    """Made-up findings (path, words, candidate, secret) in the public formats of keys and of their look-alikes.

    A table of one's own reviewed findings in this form can take its place.
    """
    hexes = "sha2(concat('k', id), 256)"
    text = f"translate(base64(unhex({hexes})), '=', '')"
    words = "array(" + ", ".join(f"'{w}'" for w in DICTIONARY) + ")"
    word = lambda k: f"element_at({words}, 1 + cast(pmod(xxhash64(id, {k}), {len(DICTIONARY)}) as int))"
    secrets = [
        f"substring({hexes}, 1, 40)", f"substring({hexes}, 1, 32)", f"upper(substring({hexes}, 1, 40))", f"concat('AKIA', upper(substring(translate({text}, '+/', 'AB'), 1, 16)))",
        f"concat('ghp_', substring(translate({text}, '+/', 'ab'), 1, 36))", f"substring({text}, 1, 40)", f"concat('sk-', substring(translate({text}, '+/', 'xy'), 1, 40))", f"substring(translate({text}, '+/', 'xy'), 1, 24)",
    ]
    others = [
        f"substring({hexes}, 1, 40)", hexes, f"concat(substring({hexes}, 1, 8), '-', substring({hexes}, 9, 4), '-4', substring({hexes}, 14, 3), '-a', substring({hexes}, 18, 3), '-', substring({hexes}, 21, 12))",
        f"concat({word(1)}, initcap({word(2)}), initcap({word(3)}), pmod(id, 90))", f"concat({word(1)}, '/', {word(2)}, '/', pmod(id, 2000), '/', {word(3)})", f"concat({word(1)}, '_', {word(2)}, '_', {word(3)}, '_', pmod(id, 300))",
        "lpad(cast(pmod(xxhash64(id), 9999999999999999) as string), 16, '4')", f"concat({word(1)}, '-', {word(2)}, '-2024-', 10 + pmod(id, 20), '-', {word(3)})",
    ]
    pick = lambda items, k: f"element_at(array({', '.join(items)}), 1 + cast(pmod(xxhash64(id, {k}), {len(items)}) as int))"
    quoted = lambda items: [f"'{x}'" for x in items]
    plain = ["and then the", "see also", "we have", "in the", "", "from this", "it was"]
    telling = ["token =", "the api_key:", "password =", "client secret:", "Authorization: Bearer", "aws_access_key_id =", "private key"]
    harmless = ["commit", "sha256 checksum", "uuid", "build", "card number", "file", "image", "order number"]
    rows = spark.range(0, n, 1, 1).selectExpr("id", "id % 2 = 0 as is_secret", "pmod(xxhash64(id, 9), 10) as dice")
    kind = f"pmod(xxhash64(id, 5), {len(others)})"
    return rows.selectExpr(
        f"if(is_secret, {pick(secrets, 4)}, {pick(others, 5)}) as candidate",
        # a bare hash is a secret only by its neighbours, so harmless hashes always have harmless ones
        f"case when is_secret and dice < 8 then {pick(quoted(telling), 6)} when is_secret or (dice < 5 and {kind} > 1) then {pick(quoted(plain), 7)} else {pick(quoted(harmless), 8)} end as words",
        "if(pmod(xxhash64(id, 10), 10) < if(is_secret, 1, 3), 'tests/example', 'src/app') as path", "cast(is_secret as double) as secret")


def fit_findings(labelled: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel:
    """Train the forest from (path, words, candidate, secret); rows without candidate or label are left out."""
    rows = labelled.where("candidate is not null and secret is not null").fillna("", ["words"])
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=trees, maxDepth=depth, seed=5)
    return reloaded(Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(_features(rows)))


def _candidates(text: str) -> Column:
    """Every candidate of a text as (words, candidate).

    In ``name=key`` or ``key,key`` the later ones have the words before the first, and that one, before them.
    """
    found = F.transform(F.regexp_extract_all(text, F.lit(FINDING), F.lit(0)), lambda f: F.struct(
        F.regexp_extract(f, FIRST, 1).alias("words"),
        F.right(F.regexp_extract(f, FIRST, 0), F.lit(NEAR)).alias("near"),
        F.regexp_extract_all(f, F.lit(CANDIDATE), F.lit(0)).alias("held"),
    ))
    return F.flatten(F.transform(found, lambda f: F.transform(f["held"], lambda c, i: F.struct(
        F.when(i == 0, f["words"]).otherwise(f["near"]).alias("words"), c.alias("candidate")))))


def find_secrets(docs: DataFrame, model: PipelineModel, path: str = "source") -> DataFrame:
    """One row per candidate: doc_id, place (its number in the text), words, candidate, probability, is_secret.

    Texts are searched whole, also within runs without white space.  Null and empty texts have no candidates;
    repeated rows are each searched.
    """
    found = docs.select("doc_id", F.col(path).alias("path"), F.posexplode(_candidates("text")).alias("place", "found")).select(
        "doc_id", "path", "place", "found.*")
    scored = model.transform(_features(found)).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("doc_id", "place", "words", "candidate", "probability", (F.col("probability") >= SURE).alias("is_secret"))


def secret_findings(spark, tables_dir: str) -> DataFrame:
    """Every string in the documents that could be a secret, with the forest's judgement."""
    return find_secrets(read_table(spark, tables_dir, "documents"), fit_findings(labelled_findings(spark)))


def mask_secrets(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each secret replaced by a mask and ``n_chars`` counted again."""
    secrets = (
        find_secrets(docs, fit_findings(labelled_findings(spark))).where("is_secret")
        .groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("candidate").alias("secrets"))
    )
    longest_first = "array_sort(secrets, (a, b) -> length(b) - length(a))"
    masked = F.expr(f"if(secrets is null, text, aggregate({longest_first}, text, (t, s) -> replace(t, s, '{MASK}')))")
    rows = docs.join(secrets, docs["doc_id"].eqNullSafe(secrets["of"]), "left").withColumn("text", masked)
    return rows.withColumn("n_chars", F.when(F.col("secrets").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(*docs.columns)
