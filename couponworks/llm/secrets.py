"""Secret detection in documents, using only DataFrame operations.

A high-recall regex extracts candidates. Most are checksums, identifiers, numbers or placeholders,
so a random forest trained on labelled findings filters out the false positives. The forest is
fitted with MLlib, and each tree is compiled to a ``CASE`` expression.

A candidate consists of a ``value``, its ``before`` and ``after`` context, and its ``path``.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from couponworks.functions.reuse import prevent_filter_pushdown
from couponworks.llm.tables import bounded_sample, prepare_lookup, row_key, materialize
from couponworks.workspace import make_scratch_path

CANDIDATE_COLUMNS = ("value", "before", "after", "path")
CONTEXT_CHARS = 48

# Match an assigned value of 8+ characters, or a token of 16+ characters that isn't a plain word.
# In the combined regex, group 1 is the assignment operator and groups 2 and 3 are the candidate.
_ASSIGNMENT_PATTERN = r"""([=:](?!//) {0,3}["']?)([!#-%(-+\--:<-~]{8,}+)"""
_LONG_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-])|[A-Z]++(?![\w+/-]))"
    r"([\w+/-]++(?:==?(?![\w\"']))?)"
)

# Keywords in a candidate's context or path that suggest a real credential or a false positive.
_SECRET_WORDS = "token|secret|passw|pwd|key|credential|auth|bearer"
_HARMLESS_WORDS = (
    r"sha\d|md5|hash|checksum|digest|commit|revision|etag|uuid|(\b|_)id\b|public"
)
_PLACEHOLDER_WORDS = (
    r"example(?!\.\w)|sample|dummy|fake|placeholder|changeme|your_|xxxx|\$\{|\*{4}"
)
_SAMPLE_PATHS = r"test|fixture|example|sample|(^|/)docs?/|\.md$|lock"
_CONFIG_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.(ya?ml|ini|properties|tf)$"
)

# Publicly documented key prefixes of some common issuers.
_ISSUER_PREFIXES = r"^(AKIA|ASIA|AIza|gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_|sk-|eyJ)"


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest. Each tree is a SQL expression for the probability of a secret."""

    trees: tuple[str, ...]

    def score(self) -> Column:
        """Average the tree probabilities. Requires the columns added by ``with_features``."""
        return sum(map(F.expr, self.trees)) / len(self.trees)


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Extract candidate secrets with their ``doc_id`` and 0-based character offset ``start``.

    Duplicate rows count once, and distinct rows with null or duplicate ids are scanned separately.
    Null or empty texts yield no candidates, and long texts are not truncated.
    """
    # Delimit each candidate with NUL, so that splitting puts the candidates at odd indices.
    text = F.replace(F.col("text"), F.lit("\0"), F.lit(" "))
    parts = F.split(
        F.regexp_replace(
            text, f"{_ASSIGNMENT_PATTERN}|{_LONG_TOKEN_PATTERN}", "$1\0$2$3\0"
        ),
        "\0",
    )
    split_docs = docs.select(
        row_key("text").alias("key"),
        docs[path_column].alias("path"),
        parts.alias("parts"),
    )
    n_parts, index = F.size("parts"), F.col("place")
    odd_indices = F.when(n_parts > 1, F.sequence(F.lit(1), n_parts - 1, F.lit(2)))
    preceding_text = F.get("parts", index - 1)
    value = F.get("parts", index)
    candidates = split_docs.withColumn("place", F.explode(odd_indices)).select(
        "key",
        "path",
        "place",
        value.alias("value"),
        F.right(preceding_text, F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get("parts", index + 1), F.lit(CONTEXT_CHARS)).alias("after"),
        (F.length(preceding_text) + F.length(value)).alias("advance"),
    )
    end = F.sum("advance").over(Window.partitionBy("key", "path").orderBy("place"))
    start = (end - F.length("value")).alias("start")
    return candidates.distinct().select("key.doc_id", start, *CANDIDATE_COLUMNS)


def build_corpus_dictionary(docs: DataFrame, max_words: int = 250_000) -> DataFrame:
    """Return the corpus's frequent words of 3 to 24 ASCII letters, lowercased, as ``word``.

    A word must occur at least twice and have a relative frequency of at least ``1 / max_words``,
    which caps the dictionary at ``max_words`` entries.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/-])[A-Za-z]{3,24}+(?![\w+/-])"), 0
    )
    words = docs.select(F.explode(matches).alias("word"))
    counts = materialize(words.groupBy(F.lower("word").alias("word")).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return prepare_lookup(
        counts.filter(F.col("count") >= max(2, total / max_words)).select("word")
    )


def with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deduplicate the candidates and add the feature columns. Null strings are treated as empty."""
    deduped = materialize(candidates.fillna("", CANDIDATE_COLUMNS).distinct())
    # Join on a hash of the value, so a large blob isn't copied for each of its many subwords.
    keyed = deduped.withColumn("digest", F.xxhash64("value"))
    subwords = F.regexp_extract_all("value", F.lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0)
    values = keyed.select("digest", "value").distinct()
    coverage = (
        values.select("digest", F.explode(subwords).alias("piece"))
        .join(dictionary, F.lower("piece") == F.col("word"))
        .groupBy("digest")
        .agg(F.sum(F.length("word")).alias("covered"))
    )
    features = (
        column.cast("double").alias(name) for name, column in _feature_columns().items()
    )
    return keyed.join(prepare_lookup(coverage), "digest", "left").select(
        *deduped.columns, *features
    )


def fit_secret_forest(
    findings: DataFrame,
    dictionary: DataFrame,
    *,
    max_findings: int = 20_000,
    n_trees: int = 24,
    max_depth: int = 8,
    seed: int = 42,
    folder: str | None = None,
) -> SecretForest:
    """Train on a hash-based sample of up to ``max_findings`` candidates labelled ``is_secret``.

    Duplicate and unlabelled findings are dropped. If none remain, there are no known false
    positives, so the forest scores every candidate 1. Otherwise the trained forest is saved to
    ``folder``, if given, for ``load_secret_forest``. The folder must not exist yet.
    """
    labelled = findings.select(
        *CANDIDATE_COLUMNS, F.col("is_secret").cast("double").alias("label")
    )
    labelled = materialize(labelled.dropna(subset="label").distinct())
    sample = bounded_sample(labelled, max_findings, *labelled.columns)
    examples = materialize(with_features(sample, dictionary))
    if examples.isEmpty():
        return SecretForest(("1D",))
    # Bootstrap sampling depends on row order, so sort to keep training deterministic.
    ordered = examples.orderBy(*labelled.columns).limit(max_findings)
    vectors = ordered.select(
        "label", array_to_vector(F.array(*_feature_columns())).alias("features")
    )
    model = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed).fit(
        vectors
    )
    folder = folder or make_scratch_path(findings.sparkSession, "forest")
    model.save(folder)
    return load_secret_forest(findings.sparkSession, folder)


def load_secret_forest(spark: SparkSession, folder: str) -> SecretForest:
    """Load an MLlib forest trained on the ``with_features`` columns and compile it to SQL."""
    nodes = (
        spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect()
    )
    by_id = {(node.treeID, node.id): node for node in nodes}
    features = list(_feature_columns())

    def to_sql(node: Row) -> str:
        if node.leftChild < 0:
            return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)}D"
        left, right = (
            by_id[node.treeID, child] for child in (node.leftChild, node.rightChild)
        )
        cond = f"{features[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]}D"
        return f"CASE WHEN {cond} THEN {to_sql(left)} ELSE {to_sql(right)} END"

    return SecretForest(
        tuple(to_sql(by_id[key]) for key in sorted(by_id) if key[1] == 0)
    )


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    dictionary: DataFrame,
    *,
    threshold: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Return the ``find_candidates`` rows that score at least ``threshold``; 0 keeps them all.

    The columns are ``doc_id``, ``path``, ``start``, ``end`` (exclusive), ``score`` and ``hint``,
    which has only the first four characters so that reports don't leak secrets. Null paths become
    empty strings, empty input returns no rows, and other input columns are ignored.
    """
    scored = with_features(find_candidates(docs, path_column), dictionary).select(
        "doc_id",
        "path",
        "start",
        (F.col("start") + F.length("value")).alias("end"),
        prevent_filter_pushdown(forest.score()).alias("score"),
        F.left("value", F.lit(4)).alias("hint"),
    )
    return scored.filter(F.col("score") >= threshold)


def _feature_columns() -> dict[str, Column]:
    value, path = F.col("value"), F.lower("path")
    length = F.greatest(F.length(value), F.lit(1))
    preceding_words = F.lower(F.regexp_extract("before", r"(\w+\W+)?\w+\W*\z", 0))
    context = F.lower(F.concat("before", F.lit(" "), "after"))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    return {
        "value_length": length,
        "class_transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")
        - 1 / length,
        "repeat_transitions": match_rate(r"(.)(?=\1)"),
        "digit_share": match_rate("[0-9]"),
        "upper_share": match_rate("[A-Z]"),
        "symbol_share": match_rate("[^A-Za-z0-9]"),
        "dictionary_coverage": F.zeroifnull("covered") / length,
        "has_issuer_prefix": value.rlike(_ISSUER_PREFIXES),
        "is_placeholder": F.lower(value).rlike(_PLACEHOLDER_WORDS),
        "in_sample_path": path.rlike(_SAMPLE_PATHS),
        "in_settings_path": path.rlike(_CONFIG_PATHS),
        "is_assigned": F.col("before").rlike(r"""[=:] *["']?\z"""),
        "after_secret_word": preceding_words.rlike(_SECRET_WORDS),
        "after_harmless_word": preceding_words.rlike(_HARMLESS_WORDS),
        "near_placeholder_word": context.rlike(_PLACEHOLDER_WORDS),
    }
