"""Credentials left in documents: candidates by form, false positives removed by a random forest."""

from __future__ import annotations

import math
from string import ascii_uppercase, digits
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A candidate: at least 16 letters, digits and signs of the usual encodings, with a digit among them.
CANDIDATE = r"([A-Za-z0-9+/_-]{16,}={0,2})"
#: Words that name a credential, and words that name other long identifiers.
CREDENTIAL = r"(?i)token|secret|passw|pwd|api.?key|auth|credential|private|access|bearer"
IDENTIFIER = r"(?i)sha|md5|hash|commit|revision|uuid|guid|digest|checksum|card|order|isbn|etag"
#: A value assigned to a name with such a word, of any length and signs, in quotes also with spaces; or a password in an address.
ASSIGNED = r"""(?i)(?:://[^\s/:@]*:[^\s/@]++(?=@)|(?:token|secret|passw|passphrase|pwd|api.?key|auth|credential|private.?key|access.?key)[\w.-]{0,40}["'`\]]{0,2}\s{0,3}(?:=>|:=|=|:)\s{0,3}(?:"[^"\n]++(?=")|'[^'\n]++(?=')|`[^`\n]++(?=`)|["'`]?[^\s"'`,;]++))"""
#: What stands before the value in such an assignment or address.
NAME = r"""^(?:://[^:]*:|[^=:]*(?:=>|:=|=|:)\s*["'`]?)"""
#: Values that stand for another one or for none.
REFERENCE = r"(?i)^(?:[$<{(%*\[]|none|null|nil|true|false|required|optional|string|str$|undefined|x+$)|[(\[{]"
#: Words of which readable identifiers are made.
DICTIONARY = r"(?i)access|account|api|auth|config|data|default|demo|dummy|example|file|image|index|key|name|page|password|sample|secret|test|token|user|value|version|your"
#: Paths under which credentials are mostly made up.
PRACTICE = r"(?i)test|example|sample|fixture|mock|docs?/"

#: Values that people write until they have a real one, and code that fetches the value.
PLACEHOLDER = r"(?i)^(?:change.?me|todo|tbd|fixme|your[-_ ]|dummy|example|sample|placeholder|redacted|\*+$|x+$|\.+$)|[-_]here$"
FETCHED = r"\)\s*;?$|^(?:process\.env|os\.|env\.)"

#: Names of other long encoded values.
CONTENT = r"(?i)image|icon|font|thumbnail|avatar|payload|blob|data"

#: Characters whose transitions are told apart: each small letter, capitals (A), digits (0) and others.
LETTERS = "abcdefghijklmnopqrstuvwxyzA0"
CLASSES = len(LETTERS) + 1
#: Findings of each pair of characters that credentials and others are taken to have besides their own.
PRIOR = 5

FEATURES = (
    "length", "runs", "digits", "capitals", "distinct", "dictionary", "practice", "credential", "identifier", "assigned", "quoted", "reference",
    "transitions", "words", "placeholder", "fetched", "hex", "uuid", "public", "content", "address",
)


class SecretModel(NamedTuple):
    """How much more often each character follows another in credentials (a logarithm), and the forest."""

    transitions: list[float]
    forest: RandomForestClassificationModel


def _steps(candidate: Column) -> Column:
    """The number of each pair of neighbouring characters' classes."""
    grouped = F.translate(candidate, ascii_uppercase + digits, "A" * 26 + "0" * 10)
    kinds = F.transform(F.split(grouped, ""), lambda c: F.when(c == "", CLASSES - 1).otherwise(F.pmod(F.instr(F.lit(LETTERS), c) - 1, F.lit(CLASSES))))
    pairs = lambda k: F.zip_with(F.slice(k, F.lit(1), F.size(k) - 1), F.slice(k, F.lit(2), F.size(k) - 1), lambda a, b: a * CLASSES + b)
    return F.transform(F.array(kinds), lambda k: F.when(F.size(k) > 1, pairs(k)).otherwise(F.array().cast("array<int>")))[0]


def learn_transitions(findings: DataFrame) -> list[float]:
    """The logarithm of how much likelier each pair of characters is in credentials (label 1) than in others."""
    steps = findings.select("label", F.explode("steps" if "steps" in findings.columns else _steps(F.col("candidate"))).alias("step"))
    counts = {(r.label, r.step): r["count"] for r in steps.groupBy("label", "step").count().collect()}
    size = CLASSES * CLASSES
    totals = [sum(n for (y, _), n in counts.items() if y == label) + PRIOR * size for label in (0, 1)]
    return [math.log((counts.get((1, i), 0) + PRIOR) / totals[1] / (counts.get((0, i), 0) + PRIOR) * totals[0]) for i in range(size)]


def described(findings: DataFrame) -> DataFrame:
    """Adds the features that a finding (path, before, candidate, after) has by itself, whatever was learned.

    Models that learn from or judge the same findings can share them stored.
    """
    c, n = F.col("candidate"), F.greatest(F.length("candidate"), F.lit(1))
    line = lambda column, place: F.coalesce(F.element_at(F.split(column, "\n"), place), F.lit(""))
    around = F.concat_ws(" ", line("before", -1), line("after", 1))
    share = lambda pattern: (n - F.length(F.regexp_replace(c, pattern, ""))) / n
    columns = {
        "length": n,
        "runs": F.size(F.regexp_extract_all(c, F.lit("([a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+)"))) / n,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / n,
        "dictionary": share(DICTIONARY),
        "practice": F.coalesce(F.col("path"), F.lit("")).rlike(PRACTICE),
        "credential": around.rlike(CREDENTIAL),
        "identifier": around.rlike(IDENTIFIER),
        "assigned": F.coalesce(F.col("before"), F.lit("")).rlike(r"[=:]\s*[\"'`]?$"),
        "quoted": F.coalesce(F.col("before"), F.lit("")).rlike(r"[\"'`]$"),
        "reference": c.rlike(REFERENCE),
        "words": F.size(F.split(F.trim(c), r"\s+")),
        "placeholder": c.rlike(PLACEHOLDER),
        "fetched": c.rlike(FETCHED),
        "hex": c.rlike("^[0-9a-fA-F]+$"),
        "uuid": c.rlike("^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"),
        "public": around.rlike("(?i)public"),
        "content": line("before", -1).rlike(CONTENT),
        "address": F.coalesce(F.col("before"), F.lit("")).rlike(r"://[^\s/@]*:$"),
    }
    return findings.withColumns({"steps": _steps(c)} | {k: v.cast("double") for k, v in columns.items()})


def with_features(findings: DataFrame, transitions: list[float]) -> DataFrame:
    """Adds the forest's features to findings, which may be described already."""
    rows = findings if "steps" in findings.columns else described(findings)
    likelier = F.array(*map(F.lit, transitions))
    followed = F.aggregate("steps", F.lit(0.0), lambda total, step: total + F.get(likelier, step))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.withColumn("transitions", followed / F.col("length")))


def starter_findings(spark: SparkSession, n: int = 8000) -> DataFrame:
    """Labelled findings (path, before, candidate, after, label) to begin with, made by rule.

    Credentials are random strings in the usual encodings, passwords, short keys and passphrases next to
    a word that names them. The others are digests, numbers, readable names, references, prose and
    placeholders, or random strings in practice files.
    """
    i, bits = F.col("id"), F.sha2(F.col("id").cast("string"), 256)
    pick = lambda values, salt: F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))
    encoded = F.regexp_replace(F.base64(F.unhex(bits)), "=", "")
    random = F.element_at(F.array(F.substring(bits, 1, 40), F.substring(bits, 1, 32), encoded, F.substring(encoded, 1, 24), F.concat(F.lit("AK"), F.upper(F.substring(F.regexp_replace(encoded, "[+/]", "x"), 1, 18)))), (i / 8 % 5 + 1).cast("int"))
    named = pick(["token = \"", "secret: ", "password=", "API_KEY = '", "Authorization: Bearer ", "access_token: \"", "private key = "], 1)
    other = pick(["commit ", "sha256: ", "checksum = ", "revision ", "uuid=", "order ", "card ", "md5: \""], 2)
    plain = pick(["see ", "the ", "", "of ", "url = ", "file: "], 3)
    number = F.substring(F.translate(bits, "abcdef", "012345"), 1, 16)
    name = F.concat(pick(["example_user_", "default-config-", "sample_data_", "test_image_version_"], 4), pick(["file_name", "page_index", "account_key"], 5), i % 100)
    plain_words = ["maple", "Harbor", "violet", "tundra", "Copper", "lantern", "orbit", "Walnut"]
    word = lambda salt: pick(plain_words, salt)
    password = F.concat(word(6), pick(["&", "!", "#", "", "_", "$"], 7), i % 997)
    short_key = F.substring(F.regexp_replace(encoded, "[+/]", "x"), 1, 8 + (i / 16 % 8).cast("int"))
    phrase = F.concat_ws(" ", word(8), word(9), word(10), word(11))
    quoted = pick(["password=\"", "pwd = '", "passphrase: \"", "api_key = \"", "secret='"], 12)
    bare = pick(["password: ", "token: ", "auth: ", "secret: "], 13)
    prose = pick(["the", "is", "a", "required", "see", "when", "must", "this"], 14)
    reference = pick(["${PASSWORD}", "<password>", "os.environ[", "None", "null", "getpass()", "{{ secret }}", "****"], 15)
    kinds = [
        (quoted, password, "src/main.conf", 1), (F.regexp_replace(quoted, "[\"']$", ""), password, "", 1), (quoted, short_key, "app/settings", 1), (quoted, phrase, "", 1),
        (bare, prose, "", 0), (quoted, reference, "src/main.conf", 0), (bare, reference, "", 0), (quoted, password, "tests/fixtures/keys", 0),
        (named, random, "src/main.conf", 1), (named, random, "app/settings", 1), (named, random, "", 1), (other, random, "src/build.lock", 0),
        (plain, number, "", 0), (F.when(i % 2 == 0, plain).otherwise(named), name, "src/main.conf", 0), (named, random, "tests/fixtures/keys", 0), (other, number, "", 0),
    ]
    made = F.array(*(F.struct(F.lit(p).alias("path"), b.alias("before"), c.alias("candidate"), F.lit("").alias("after"), F.lit(y).alias("label")) for b, c, p, y in kinds))
    return spark.range(n).select(F.element_at(made, (i % len(kinds) + 1).cast("int")).alias("f")).select("f.*")


def train(findings: DataFrame, trees: int = 40, depth: int = 6, seed: int = 7) -> SecretModel:
    """The model of labelled findings (path, before, candidate, after, label); label 1 is a credential."""
    transitions = learn_transitions(findings)
    rows = with_features(findings, transitions).select("features", F.col("label").cast("double"))
    return SecretModel(transitions, RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=seed).fit(rows))


def judge(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Adds `probability`, that a finding's candidate is a credential."""
    judged = model.forest.transform(with_features(findings, model.transitions))
    return judged.withColumn("probability", vector_to_array("probability")[1]).select(*findings.columns, "probability")


def judge_apart(findings: DataFrame, folds: int = 5) -> DataFrame:
    """Adds `probability` to findings (path, before, candidate, after, label), from models that haven't seen the candidate.

    Findings are dealt into folds by their candidate; each fold is judged by a model of the others.
    Those without a label teach nothing. Without labels of both kinds every probability is 0.5.
    All models share the findings' own features, which are stored once.
    """
    columns, findings = findings.columns, described(findings).checkpoint()
    fold = F.pmod(F.xxhash64("candidate"), F.lit(folds))
    found = None
    for own in range(folds):
        others = findings.where((fold != own) & F.col("label").isNotNull())
        part = findings.where(fold == own)
        both = others.select("label").distinct().count() == 2
        part = judge(part, train(others)) if both else part.withColumn("probability", F.lit(0.5))
        part = part.select(*columns, "probability")
        found = part if found is None else found.union(part)
    return found


def save_model(spark: SparkSession, model: SecretModel, path: str) -> None:
    """Writes a model into a new folder."""
    model.forest.save(f"{path}/forest")
    spark.createDataFrame([(model.transitions,)], "transitions array<double>").write.parquet(f"{path}/transitions")


def load_model(spark: SparkSession, path: str) -> SecretModel:
    return SecretModel(spark.read.parquet(f"{path}/transitions").first()[0], RandomForestClassificationModel.load(f"{path}/forest"))


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """(id, path, word_no, before, candidate, after): long random-looking words, values assigned to names of credentials, and the words around them."""
    words = F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), r"\s+")
    path = F.lit(None) if path_col is None else F.col(path_col)
    rows = docs.select(F.col(id_col).alias("id"), path.cast("string").alias("path"), words.alias("words"))
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (F.length(F.get("words", i)) >= 16) & F.get("words", i).rlike(CANDIDATE) & F.get("words", i).rlike("[0-9]"))
    word = F.get("words", F.col("word_no"))
    parts = F.filter(F.regexp_extract_all(word, F.lit(CANDIDATE)), lambda c: c.rlike("[0-9]"))
    long = F.transform(parts, lambda c: F.struct(c.alias("candidate"), F.split_part(word, c, F.lit(1)).alias("inside")))
    near = lambda step: F.coalesce(F.get("words", F.col("word_no") + step), F.lit(""))
    found = rows.select("*", F.explode(at).alias("word_no")).select("*", F.explode(F.array_distinct(long)).alias("c"))
    text = F.col(text_col).cast("string")
    values = docs.where(text.rlike(ASSIGNED)).select(F.col(id_col).alias("id"), path.cast("string").alias("path"), words.alias("words"), text.alias("text"))
    values = values.select("*", F.explode(_places(F.col("text"))).alias("m")).withColumn("candidate", F.regexp_replace("m.match", NAME, ""))
    values = values.where((F.col("candidate") != "") & ~(F.col("candidate").rlike(f"^{CANDIDATE}$") & F.col("candidate").rlike("[0-9]")))
    start = F.col("m.at") + F.length("m.match") - F.length("candidate")
    ahead = F.substring(F.col("text"), F.lit(1), start - 1)
    values = values.select("id", "path", "words", (F.size(F.split(ahead, r"\s+")) - 1).alias("word_no"), F.struct("candidate", F.regexp_extract(ahead, r"(\S*)$", 1).alias("inside")).alias("c"))
    return found.unionByName(values).select(
        "id", "path", "word_no", F.concat_ws(" ", near(-2), near(-1), "c.inside").alias("before"), "c.candidate", near(1).alias("after")
    )


def _places(text: Column) -> Column:
    """Every assignment to a name of a credential as (match, at), its text and its 1-based place."""
    kind = "array<struct<match:string,at:int>>"
    end = lambda found: F.when(F.size(found) > 0, F.element_at(found, -1)["at"] + F.length(F.element_at(found, -1)["match"])).otherwise(1)
    add = lambda found, m: F.concat(found, F.array(F.struct(m.alias("match"), F.call_function("locate", m, text, end(found)).alias("at")))).cast(kind)
    return F.aggregate(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(0)), F.array().cast(kind), add)


def scan_secrets(
    docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text",
    path_col: str | None = "source", least: float = 0.5,
) -> DataFrame:
    """(id, word_no, candidate, probability, secret): every candidate and whether the forest takes it for a credential.

    Null and empty texts have no candidates; null paths are unknown ones. A word may hold several
    candidates; repeated rows are scanned one by one. Other columns are ignored.
    """
    judged = judge(candidates(docs, id_col, text_col, path_col), model)
    return judged.select("id", "word_no", "candidate", "probability", (F.col("probability") >= least).alias("secret"))


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with each found secret replaced by the mark; all columns stay as they are otherwise.

    Secrets of fewer than 16 characters are replaced where they aren't part of a longer word.
    """
    own = found.where("secret").groupBy("id").agg(F.collect_set("candidate").alias("secrets")).alias("found")
    text, secrets = F.col(f"docs.`{text_col}`"), F.col("found.secrets")
    longest_first = F.array_sort(secrets, lambda a, b: F.length(b) - F.length(a))
    whole = lambda s: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), s, F.lit(r"\E(?![\p{L}\p{N}])"))
    replaced = lambda text, s: F.when(F.length(s) < 16, F.regexp_replace(text, whole(s), F.lit(mark))).otherwise(F.replace(text, s, F.lit(mark)))
    clean = F.when(secrets.isNull(), text).otherwise(F.aggregate(longest_first, text, replaced)).alias(text_col)
    joined = docs.alias("docs").join(own, F.col(f"docs.`{id_col}`") == F.col("found.id"), "left")
    return joined.select(*(clean if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns))
