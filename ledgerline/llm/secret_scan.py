"""Secrets in documents: keys, tokens and passwords that must not be published.

Candidates are private key blocks, keys in the form of a known issuer, what an
authorization header or a URL carries, values of at least four characters given
to the name of a credential, and long runs of key-like characters with a digit
among them. Most long runs are harmless (card and order numbers, checksums,
identifiers), so a random forest sorts them by length, changes of character
class, how much of them dictionary words cover, the document's path and the
neighbouring words. It is trained on labelled findings: invented ones, and those
that somebody has reviewed. Only credentials of a known form need no opinion.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.secret_examples import invented_findings
from ledgerline.llm.tables import sample_per_label
from ledgerline.session import ensure_checkpoint_dir

# A private key with its armour; if the end is missing, all lines that look like its content.
PRIVATE_KEY = (r"-----BEGIN [A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z0-9 ]{0,30}PRIVATE KEY"
               r"(?: BLOCK)?-----|(?:(?:\\[nr]|\s){0,4}[A-Za-z0-9+/]{16,}+={0,2})*+)")

# Forms that issuers give their keys, and signed web tokens.
ISSUED = (r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[opsur]_[A-Za-z0-9]{30,}|github_pat_\w{30,}|glpat-[\w-]{20,}|xox[a-z]-[\w-]{10,}"
          r"|sk-[\w-]{20,}|[sr]k_(?:live|test)_\w{16,}|whsec_[\w+/]{16,}|AIza[\w-]{35}|ya29\.[\w-]{20,}|SG\.[\w-]{16,}\.[\w-]{16,}|hf_[A-Za-z0-9]{30,}"
          r"|npm_[A-Za-z0-9]{30,}|pypi-[\w-]{40,}|shp(?:at|ca|pa|ss)_[0-9a-fA-F]{32}|eyJ[\w-]{8,}\.[\w-]{8,}(?:\.[\w-]*)?)")

# The scheme in front of what an authorization header carries, and the user in front of a URL's password.
SCHEME = r"(?i:\bbearer|\bauthorization[\"']?\s{0,3}[:=]\s{0,3}[\"']?(?:basic|token|apikey))\s{1,3}"
URL_USER = r"://[^\s:/@]{0,64}:"

# Looking back needs a limit, so a longer user name is hidden together with its password.
LONG_USER = r"(?<=://)[^\s:/@]{65,}+:[^\s/@]++(?=@)"

# Names whose value is a credential, however short, but not those of its size, kind or place.
SECRET_NAME = (r"(?i:(?<![a-z])pass|passw(?:or)?ds?|passphrase|passcode|pwd|secrets?|token|credentials?|(?:api|access|private|secret)[_ .-]?key)\d{0,3}"
               r"(?i:key|id|value|[_-](?!count|len|size|limit|type|name|file|path|url|uri|field|policy|expir|ttl|min|max)\w{1,24})?")
GIVEN = SECRET_NAME + r"\\?[\"']?\s{0,3}[:=]{1,2}>?\s{0,3}"
TOLD = SECRET_NAME + r"\s{1,3}(?i:is|was):?\s{1,3}"

# Not values but placeholders, calls, types and the like, and a plain word after a colon, as in "The secret: patience".
NO_VALUE = (r"(?!\$?\{|\$\(|<[\w -]+>|%[sd(]|(?i:none|null|true|false|undefined|str|string|optional|required)(?!\w)"
            r"|(?<=(?i:secrets?|token|credentials?):\s{1,3})\p{L}+(?:[\s.,;!?]|$))")
BARE = r"[^\s\"'`,;&<>()\[\]{}]{4,}+(?![(\[])"

RUN = r"(?<![+/_-])(?=[A-Za-z+/_-]*[0-9])(?![\w-]{0,64}" + GIVEN + r"\S)[A-Za-z0-9+/_-]{16,}={0,2}"

# Short looks at the neighbouring characters come first, as long looks back at every word take several times as long.
CANDIDATE = PRIVATE_KEY + r"|(?<![A-Za-z0-9])(?=\S)(?:" + "|".join([
    r"(?<=[:=>\"']\s{0,3})(?:" + "|".join([
        r"(?<=\")(?<=" + GIVEN + r"\\?\")" + NO_VALUE + r"[^\"\r\n]{4,}+(?=\")",
        r"(?<=')(?<=" + GIVEN + r"\\?')" + NO_VALUE + r"[^'\r\n]{4,}+(?=')",
        r"(?<=" + GIVEN + ")" + NO_VALUE + BARE,
        r"(?<=:)(?<=" + URL_USER + r")[^\s/@]++(?=@)"]) + ")",
    LONG_USER,
    r"(?<=[SRCNYsrcny:]\s{1,3})(?=\S*?(?:[0-9=]|[a-z][A-Z]))(?:" + "|".join([
        r"(?<=" + TOLD + r")(?=\S*[0-9])" + BARE,
        r"(?<=" + SCHEME + r")[A-Za-z0-9._~+/-]{8,}+={0,2}"]) + ")",
    r"(?=[\w.+/-]{16})(?:" + ISSUED + "|" + RUN + ")"]) + ")"

# Words around secrets, and words that announce harmless runs.
CREDENTIAL_NAME = r"(?i)(token|secret|passw|pwd|credential|auth(?!or(?!i))|api.?key|access.?key|private.?key)"
ANNOUNCED = CREDENTIAL_NAME + r"\w*[\"']?(\s+(is|was|of|reads))?\W*$"
HARMLESS_NAME = (r"(?i)(?<![a-z0-9])(commit|revision|checksum|digest|sha\d*|md5|isbn|order|invoice|card|account|uuid|id)\W*$")
EXAMPLE_PATH = r"(?i)(test|example|sample|mock|fixture|doc)"

MASK = "[secret]"

# Characters looked at on either side of a candidate.
BEFORE, AFTER = 64, 32

# Words next to candidates count as dictionary words if they are seen this often.
DICTIONARY_COUNT = 3

FEATURES = ["length", "digits", "capitals", "changes", "distinct", "hexadecimal", "covered", "named", "announced", "harmless", "assigned",
            "quoted", "known_before", "example_path", "path_depth"]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(doc_id, mark, number, candidate, path, before, after): every candidate
    of every document, numbered from 1. ``mark`` is a hash of key and text."""
    found = docs.select(F.col(key).alias("doc_id"), F.xxhash64(key, text).alias("mark"), F.col(path).cast("string").alias("path"),
                        F.col(text).alias("text")).filter(F.col("text").rlike(CANDIDATE))
    found = found.select("doc_id", "mark", "path", F.split("text", CANDIDATE, -1).alias("between"), F.posexplode(
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("at", "candidate"))
    return found.select(
        "doc_id", "mark", (F.col("at") + 1).alias("number"), "candidate", "path",
        F.right(F.get("between", F.col("at")), F.lit(BEFORE)).alias("before"),
        F.left(F.get("between", F.col("at") + 1), F.lit(AFTER)).alias("after"))


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0))


def describe(found: DataFrame) -> DataFrame:
    """Adds the forest's features to candidates."""
    # Words from the surroundings of all candidates, and what of them the candidates hold.
    dictionary = found.select(F.explode(F.concat(_words("before"), _words("after"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") >= DICTIONARY_COUNT).select("word")
    last = F.try_element_at(_words("before"), F.lit(-1))
    words = found.select("mark", "number", F.explode(F.concat(
        F.transform(_words("candidate"), lambda w: F.struct(w.alias("word"), F.length(w).alias("letters"))),
        F.when(last.isNotNull(), F.array(F.struct(last.alias("word"), F.lit(0).alias("letters")))).otherwise(F.array()))).alias("w"))
    known = words.select("mark", "number", "w.*").join(dictionary, "word").groupBy("mark", "number").agg(
        F.sum("letters").alias("letters"), F.max((F.col("letters") == 0).cast("double")).alias("known_before"))
    c, length = F.col("candidate"), F.length("candidate").cast("double")
    count = lambda pattern: F.regexp_count(c, F.lit(pattern)) / length
    holds = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    return found.join(known, ["mark", "number"], "left").select(
        *found.columns, length.alias("length"), count("[0-9]").alias("digits"), count("[A-Z]").alias("capitals"),
        count("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])").alias("changes"),
        (F.size(F.array_distinct(F.split(c, ""))) / length).alias("distinct"), holds("candidate", r"^([0-9a-f]+|[0-9A-F]+)$").alias("hexadecimal"),
        (F.coalesce("letters", F.lit(0)) / length).alias("covered"), holds("before", CREDENTIAL_NAME).alias("named"),
        holds("before", ANNOUNCED).alias("announced"),
        holds("before", HARMLESS_NAME).alias("harmless"), holds("before", r"[:=]\s*[\"']?$").alias("assigned"),
        (holds("before", r"[\"']$") * holds("after", r"^[\"']")).alias("quoted"), F.coalesce("known_before", F.lit(0.0)).alias("known_before"),
        holds("path", EXAMPLE_PATH).alias("example_path"),
        F.coalesce(F.size(F.split("path", "/")), F.lit(0)).cast("double").alias("path_depth"))


def known_form() -> Column:
    """Whether a candidate is a credential by its own form, or by what carries it."""
    before = F.coalesce("before", F.lit(""))
    return (F.col("candidate").rlike(f"^(?:-----BEGIN |{ISSUED})") | before.rlike(f"(?:{SCHEME}|{URL_USER})$")
            | (before.endswith("://") & F.col("after").startswith("@")))


def train_forest(labelled: DataFrame, trees: int = 20) -> PipelineModel:
    """A forest from a bounded number of findings with their features and a
    ``label`` (1 secret, 0 harmless)."""
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # Trees draw their rows by place, so one order makes every run and cluster grow the same forest.
    ordered = labelled.select("label", *FEATURES).coalesce(1).sortWithinPartitions("label", *FEATURES)
    return Pipeline(stages=[features, RandomForestClassifier(numTrees=trees, maxDepth=8, seed=5)]).fit(ordered)


def invented_examples(spark: SparkSession) -> DataFrame:
    """The candidates in invented texts, with their features and labels."""
    texts = invented_findings(spark)
    return describe(candidates(texts)).join(texts.select("doc_id", "label"), "doc_id")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source", labelled: DataFrame | None = None,
                 findings_per_label: int = 5000) -> DataFrame:
    """The candidates of all documents with ``score`` (0 to 1) and ``is_secret``.
    NULL and empty texts have none. ``labelled`` has reviewed findings, as
    ``candidates`` returns them, with a ``label`` (1 secret, 0 harmless); about
    ``findings_per_label`` of each label are trained on beside the invented ones,
    chosen by hash. The forest decides, save for credentials of a known form."""
    ensure_checkpoint_dir(docs.sparkSession)
    # Texts are read once: all that follows looks at the stored candidates.
    found = describe(candidates(docs, key, text, path).checkpoint())
    known = invented_examples(docs.sparkSession).withColumn("place", F.col("doc_id")).select("label", "place", *FEATURES)
    if labelled is not None:
        reviewed = describe(labelled).withColumn("place", F.xxhash64("mark", "number")).select("label", "place", *FEATURES)
        known = known.unionByName(sample_per_label(reviewed, "label", "place", findings_per_label))
    forest = train_forest(known.checkpoint())
    scored = forest.transform(found).withColumn("score", F.when(known_form(), 1.0).otherwise(vector_to_array("probability")[1]))
    return scored.select("doc_id", "mark", "number", "candidate", "score", (F.col("score") >= 0.5).alias("is_secret"))


def mask_secrets(docs: DataFrame, secrets: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every secret in ``secrets`` (from ``find_secrets`` on
    the same documents) replaced by a mask; all columns and rows stay, NULL and
    empty texts as they are, and a column n_chars follows the new text."""
    by_document = secrets.filter("is_secret").groupBy("mark").agg(F.collect_set("candidate").alias("_secrets"))
    suspect = F.coalesce(F.col(text).rlike(CANDIDATE), F.lit(False))
    # Only documents with candidates are shuffled to meet their findings.
    hit = docs.filter(suspect).withColumn("mark_", F.xxhash64(key, text)).join(
        by_document.withColumnRenamed("mark", "mark_"), "mark_", "left")
    masked = F.array_join(F.zip_with(
        F.split(text, CANDIDATE, -1), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)),
        lambda between, found: F.concat(between, F.when(F.array_contains("_secrets", found), F.lit(MASK)).otherwise(
            F.coalesce(found, F.lit(""))))), "")
    hit = hit.withColumn(text, F.when(F.col("_secrets").isNotNull(), masked).otherwise(F.col(text)))
    if "n_chars" in docs.columns:
        hit = hit.withColumn("n_chars", F.when(F.col("_secrets").isNotNull(), F.length(text)).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType))
    return docs.filter(~suspect).unionByName(hit.select(*docs.columns))
