"""Secret scan: a pattern proposes candidates, a random forest removes false positives.

The forest judges a candidate by its length, the changes between kinds of
characters, how far dictionary words cover it, the path of its document and the
words beside it. It learns from labelled findings, as does the dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A candidate with the word before it and what separates them.
CANDIDATE = (r"(?:(?<![A-Za-z0-9_])[A-Za-z_]{1,40}+[^A-Za-z0-9_\n]{1,6}+)?"
             r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
_VALUE = r"([A-Za-z0-9+/_=-]{16,})$"
_BEFORE = r"^([A-Za-z_]{1,40})[^A-Za-z0-9_\n]{1,6}[A-Za-z0-9+/_=-]{16,}$"
_CHANGES = (r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Za-z])|(?<=[0-9])(?=[^0-9])"
            r"|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])")
#: Words before a secret, and before other random-looking text.
NAMES_SECRET = r"(?i)token|secret|passw|pwd|api_?key|apikey|auth|credential|private|access"
NAMES_PUBLIC = r"(?i)commit|sha|md5|hash|checksum|digest|uuid|revision|etag|build"
SAMPLE_PATH = r"(?i)test|example|sample|fixture|mock|doc"

LEARNED_FINDINGS = 20_000
DICTIONARY_WORDS = 300
TREES = 30
FEATURES = ["length", "changes", "digits", "covered", "named_secret", "named_public", "assigned", "sample_path"]


@dataclass
class SecretModel:
    """A fitted forest and the dictionary that its features use."""

    forest: RandomForestClassificationModel
    words: list[str]


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate in ``docs`` (doc_id, text, path): doc_id, path, found, value and number in its text."""
    found = docs.select("doc_id", F.coalesce("path", F.lit("")).alias("path"), F.posexplode(
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("number", "found"))
    return found.withColumn("value", F.regexp_extract("found", _VALUE, 1)).where("value != ''")


def _features(found: DataFrame, words: list[str]) -> DataFrame:
    value, before = F.col("value"), F.regexp_extract("found", _BEFORE, 1)
    length = F.length(value)

    def share(text: Column) -> Column:
        return F.length(text) / length

    known = "|".join(words) or "(?!)"
    columns = {
        "length": length.cast("double"),
        "changes": F.regexp_count(value, F.lit(_CHANGES)) / length,
        "digits": share(F.regexp_replace(value, "[^0-9]", "")),
        "covered": 1 - share(F.regexp_replace(F.lower(value), known, "")),
        "named_secret": before.rlike(NAMES_SECRET).cast("double"),
        "named_public": before.rlike(NAMES_PUBLIC).cast("double"),
        "assigned": F.col("found").rlike(r"[=:]\s*[\"']?[A-Za-z0-9+/_=-]{16,}$").cast("double"),
        "sample_path": F.col("path").rlike(SAMPLE_PATH).cast("double"),
    }
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found.withColumns(columns))


def _dictionary(texts: DataFrame) -> list[str]:
    """The most frequent words of three letters or more, longest first."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    rows = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    return sorted((r.word for r in rows), key=lambda w: (-len(w), w))


def learn_secrets(labelled: DataFrame, findings: int = LEARNED_FINDINGS) -> SecretModel:
    """Fit the forest to labelled findings: text (a passage with the candidate), path and secret (true or false).

    At most about ``findings`` rows are used, chosen by a hash of the text. The
    dictionary comes from the passages that hold no secret.
    """
    labelled = labelled.where("text is not null and secret is not null")
    share = min(1.0, findings / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    words = _dictionary(chosen.where("not secret"))
    rows = _features(candidates(chosen.withColumn("doc_id", F.col("secret").cast("double"))), words)
    forest = RandomForestClassifier(labelCol="doc_id", featuresCol="features", numTrees=TREES, maxDepth=6,
                                    seed=7).fit(rows.select("doc_id", "features"))
    return SecretModel(forest, words)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """The candidates in ``docs`` (doc_id, text, path) that the forest takes for secrets.

    Returns doc_id, number (of the candidate in its text), secret and probability.
    Null and empty texts have none; a null path is an empty one; repeated rows
    are searched each; other columns are ignored.
    """
    rows = model.forest.transform(_features(candidates(docs), model.words))
    return (rows.withColumn("probability", vector_to_array("probability")[1]).where("probability >= 0.5")
            .select("doc_id", "number", F.col("value").alias("secret"), "probability"))
