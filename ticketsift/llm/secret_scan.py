"""Leaked credentials: a wide pattern finds candidates, a random forest removes false alarms.

Everything runs as Spark SQL expressions and MLlib transformers. Candidates are keys of known issuers, web
tokens, passwords in addresses, quoted values assigned to a credential's name, and any long run of letters,
digits and ``+ / _ -`` with a digit in it. The forest sees its length, how its
characters alternate, how much of it is made of dictionary words, whether it is part of a path
and which words stand beside it. It learns from labelled findings: a table that the caller
has, or the findings of the corpus itself whose surroundings leave no doubt.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketsift.llm.places import add_place, store_rows
from ticketsift.session import shared_dir
from ticketsift.sources.tables import read_table

FINDING_ROWS = 20_000  # labelled findings that the forest learns from, chosen by hash
DICTIONARY_WORDS = 400
MASK = "[SECRET]"
BEFORE, AFTER = 64, 32  # characters of context

# Beginnings of keys that well-known services issue.
ISSUER = r"(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abeoprs]-|sk[-_]|pk_live_|rk_live_|npm_|dop_v1_)"
WEB_TOKEN = r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)?+"
ISSUED = f"^(?:{ISSUER}|eyJ)"
# Names that credentials are assigned to, and names of harmless long values.
CREDENTIAL_NAMES = r"(?i:token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer|signature)"
HARMLESS_NAMES = r"(?i:commit|revision|checksum|digest|sha-?\d*|md5|uuid|guid|isbn|etag|version|build|order|invoice|phone|tracking)"
ASSIGNED = r"[:=]\s*[\"']?$"
IN_PATH = r"(://\S*|[/\\.?&#])$"
IN_LOGIN = r"://[^\s:/@]*:$"  # the password of an address such as scheme://user:password@host

CANDIDATE = "|".join([
    rf"(?<![A-Za-z0-9]){WEB_TOKEN}",
    rf"(?<![A-Za-z0-9]){ISSUER}[A-Za-z0-9_-]{{12,}}+",
    # A quoted value assigned to the name of a credential, whatever its length and characters.
    rf"(?<=[\"'])(?<={CREDENTIAL_NAMES}[\w.-]{{0,24}}[\"']?\s{{0,4}}[:=]\s{{0,4}}[\"'])[^\"'\s]{{4,}}+(?=[\"'])",
    r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]{3,}+(?=@)",
    # Any long run of letters, digits and + / _ - with a digit.
    r"(?<![A-Za-z0-9+/_-])(?!//)(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"])


def common_words(docs: DataFrame, text_col: str = "text", count: int = DICTIONARY_WORDS) -> list[str]:
    """The corpus's most frequent words of 4 to 12 letters a to z; a value made of them isn't random."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(docs[text_col]), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0))).alias("word"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(count).collect()]


def finding_features(dictionary: list[str]) -> dict[str, Column]:
    """What the forest sees of a finding, from the columns ``candidate``, ``before`` and ``after``."""
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or r"\b\B"
    return {
        "length": F.least(F.length("candidate"), F.lit(512)),
        "digit_share": F.regexp_count("candidate", F.lit("[0-9]")) / F.length("candidate"),
        "upper_share": F.regexp_count("candidate", F.lit("[A-Z]")) / F.length("candidate"),
        "distinct_characters": F.size(F.array_distinct(F.split(F.substring("candidate", 1, 512), ""))),
        "kind_changes": F.regexp_count("candidate", F.lit(
            "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])")) / F.length("candidate"),
        "usual_pairs": F.regexp_count(F.lower("candidate"), F.lit(
            "(?=th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|de|la|ch|ei|ie|qu)")) / F.length("candidate"),
        "repeated_pairs": F.regexp_count("candidate", F.lit(r"(?=(.)\1)")) / F.length("candidate"),
        "dictionary_share": 1 - F.length(F.regexp_replace(F.lower("candidate"), words, ""))
        / F.length("candidate"),
        "separators": F.regexp_count("candidate", F.lit("[+/_-]")) / F.length("candidate"),
        "in_path": F.col("before").rlike(IN_PATH).cast("int"),
        "in_login": F.col("before").rlike(IN_LOGIN).cast("int"),
        "issued": F.col("candidate").rlike(ISSUED).cast("int"),
        "assigned": F.col("before").rlike(ASSIGNED).cast("int"),
        "quoted": (F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")).cast("int"),
        "credential_near": F.col("before").rlike(CREDENTIAL_NAMES).cast("int"),
        "harmless_near": F.col("before").rlike(HARMLESS_NAMES).cast("int"),
    }


def _find_candidates(placed: DataFrame, text_col: str) -> DataFrame:
    """For each text with candidates its place, the ``candidates`` and the ``parts`` of the text between them.

    The pattern costs far more than anything else here, so its matches are stored and every later step reads those.
    """
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    found = placed.select("file", "at", text.alias("text"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("candidates"))
    parts = F.when(F.size("candidates") > 0, F.split("text", CANDIDATE, -1))
    return store_rows(found.select("file", "at", "candidates", parts.alias("parts")).where("parts IS NOT NULL"), "candidates")


def _findings(found: DataFrame) -> DataFrame:
    """One row for each candidate, with its number in the text and the characters around it."""
    each = found.select("file", "at", "parts", F.posexplode("candidates").alias("number", "candidate"))
    part, following = F.get("parts", F.col("number")), F.get("parts", F.col("number") + 1)
    return each.select("file", "at", "number", "candidate", F.length(part).alias("gap"), F.right(part, F.lit(BEFORE)).alias("before"),
                       F.left(following, F.lit(AFTER)).alias("after"))


def label_findings(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Findings whose surroundings leave no doubt, with ``is_secret``.

    Secrets are keys of a known issuer, passwords in addresses, and random-looking values assigned to the name of a
    credential, wherever they stand. False alarms are plain words, numbers, paths and values with a harmless name.
    """
    features = finding_features(dictionary)
    named = F.col("before").rlike(CREDENTIAL_NAMES + r"[\w.-]*[\"']?\s*" + ASSIGNED) | F.col("before").rlike(IN_LOGIN)
    plain = F.col("candidate").rlike("^[0-9+/_-]+$") | (features["dictionary_share"] > 0.5) | (features["distinct_characters"] < 4)
    harmless = F.col("before").rlike(IN_PATH) | F.col("before").rlike(HARMLESS_NAMES + r"\W*$")
    secret = F.when(features["issued"] == 1, 1).when(plain, 0).when(named, 1).when(harmless, 0)
    return findings.withColumn("is_secret", secret).where("is_secret is not null")


class SecretFilter:
    """A fitted forest; without findings of both kinds, the rules that label findings."""

    def __init__(self, dictionary: list[str], forest=None):
        self.dictionary, self.forest = dictionary, forest

    def score(self, findings: DataFrame) -> DataFrame:
        """Append ``score``, the forest's share of votes for a secret."""
        if self.forest is None:
            named = F.col("before").rlike(CREDENTIAL_NAMES) | F.col("candidate").rlike(ISSUED)
            return findings.withColumn("score", named.cast("double"))
        return self.forest.transform(_assemble(findings, self.dictionary)).withColumn("score", vector_to_array("probability")[1])


def _assemble(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    features = {f"feature_{k}": F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in finding_features(dictionary).items()}
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(findings.withColumns(features))


def fit_filter(labelled: DataFrame, dictionary: list[str], finding_rows: int = FINDING_ROWS) -> SecretFilter:
    """Train on findings with the columns ``candidate, before, after, is_secret`` (0 or 1) and words of the corpus.

    Of each kind, at most ``finding_rows`` are used, chosen by a hash. Repeated findings count once.
    """
    shared_dir(labelled.sparkSession)
    usable = labelled.select("candidate", "before", "after", F.col("is_secret").cast("int").alias("is_secret")).dropna().distinct()
    order = F.xxhash64("candidate", "before", "after")
    known = (usable.where("is_secret = 1").orderBy(order).limit(finding_rows)
             .unionByName(usable.where("is_secret = 0").orderBy(order).limit(finding_rows))).checkpoint()
    if known.select("is_secret").distinct().count() < 2:
        return SecretFilter(dictionary)
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=30, maxDepth=6, seed=5)
    return SecretFilter(dictionary, forest.fit(_assemble(known, dictionary).select("features", "is_secret")))


def _learn(found: DataFrame, docs: DataFrame, text_col: str) -> SecretFilter:
    dictionary = common_words(docs, text_col)
    return fit_filter(label_findings(_findings(found), dictionary), dictionary)


def filter_from_corpus(docs: DataFrame, text_col: str = "text") -> SecretFilter:
    """A filter that learned from the corpus's own findings (see ``label_findings``)."""
    return _learn(_find_candidates(add_place(docs), text_col), docs, text_col)


def scan(docs: DataFrame, secret_filter: SecretFilter | None = None, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``row`` (all columns as a struct), ``n_candidates``, ``secrets`` and ``masked_text`` for each row.

    Without a filter, one learns from the findings of ``docs``. ``secrets`` lists ``start`` (from 0) and ``length``
    in characters and the ``score``, in order; in ``masked_text`` they are replaced by a mask. A null text has no
    findings and stays null. Repeated rows are scanned like any other.
    """
    placed = add_place(docs)
    found = _find_candidates(placed, text_col)
    secret_filter = secret_filter or _learn(found, docs, text_col)
    so_far = Window.partitionBy("file", "at").orderBy("number")
    scored = secret_filter.score(_findings(found)).select(
        "file", "at", "number", "score", F.length("candidate").alias("length"),
        (F.sum(F.col("gap") + F.length("candidate")).over(so_far) - F.length("candidate")).alias("start"))
    verdicts = scored.groupBy("file", "at").agg(F.sort_array(F.collect_list(F.struct("number", "start", "length", "score"))).alias("verdicts"))
    secret = F.filter("verdicts", lambda v: v["score"] >= threshold)
    pieces = F.transform("parts", lambda part, i: F.concat(part, F.when(
        F.get(F.col("verdicts"), i)["score"] >= threshold, F.lit(MASK)).otherwise(F.coalesce(F.get(F.col("candidates"), i), F.lit("")))))
    spans = F.transform(secret, lambda v: F.struct(v["start"].alias("start"), v["length"].alias("length"), v["score"].alias("score")))
    # Texts without secrets stay as they are, so only changed ones are stored.
    masks = store_rows(found.join(verdicts, ["file", "at"]).select(
        "file", "at", F.size("candidates").alias("n_candidates"), spans.alias("secrets"),
        F.when(F.size(secret) > 0, F.array_join(pieces, "")).alias("masked_text")), "masks")
    none = F.array().cast("array<struct<start: bigint, length: int, score: double>>")
    return placed.join(masks, ["file", "at"], "left").select(
        "row", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), F.coalesce("secrets", none).alias("secrets"),
        F.coalesce("masked_text", F.col("row")[text_col]).alias("masked_text"))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all secrets in the text masked; all rows and other columns stay as they are."""
    scanned = scan(docs, text_col=text_col)
    return scanned.select(*[(F.col("masked_text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many candidates it has, which are secrets, and the digest of the masked text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return scan(docs).select(
        "row.doc_id", "n_candidates", F.size("secrets").alias("n_secrets"), "secrets",
        F.sha2(F.coalesce("masked_text", F.lit("")), 256).alias("masked_sha256"))
