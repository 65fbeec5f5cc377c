"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts every long token and assigned value as a candidate. The forest scores each
one on its length, character class transitions, dictionary word coverage, document path and surrounding
keywords. The forest is trained with Spark ML and compiled to a single SQL expression, so the scan is
one pass of built-in functions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LONG_TOKEN_PATTERN = r"[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}(?:==?(?!\w))?(?!\p{L})"
_CONTEXT_CHARACTERS = 40
_SECRET_KEYWORD_PATTERN = "pass|pwd|secret|token|key|credential|auth|bearer"

# Matches include the prefix before the value, because a lookbehind cannot match unbounded whitespace.
_ASSIGNMENT_PATTERN = r"""["']?[ \t]*+(?:=>|:=|[=:])"""
_VALUE_PREFIX_PATTERN = rf"""^(?:{_ASSIGNMENT_PATTERN})?[ \t]*+["'`]?"""
_SECRET_NAME_PATTERN = rf"(?i:{_SECRET_KEYWORD_PATTERN})\w{{0,{_CONTEXT_CHARACTERS}}}"
# A long name also matches as a token, and that match may have consumed the = as base64 padding.
_AFTER_SECRET_NAME_PATTERN = rf"(?>(?<=\w)(?={_ASSIGNMENT_PATTERN})(?<={_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}|(?<==)(?<={_SECRET_NAME_PATTERN}=))[ \t]*+"
_AFTER_ANY_NAME_PATTERN = r"(?<=[=:])[ \t]*+"
_UNQUOTED_CHAR_PATTERN = r"""[^\s"'`,;@&=]"""


def _build_quoted_value_pattern(min_length: int, nested_pattern: str) -> str:
    """Build a regex that matches a value up to its closing quote, unless ``nested_pattern`` matches inside it."""
    lookahead = rf"(?!{nested_pattern})"
    return "|".join(
        rf"{quote}(?:{lookahead}(?:\\.|[^{quote}\r\n])){{{min_length},}}+(?={quote})"
        for quote in "\"'`"
    )


# Quoted headers, URLs and lists of settings are not secrets themselves, but may contain secrets.
_NESTED_SECRET_PATTERN = (
    rf"[ \t,][\w+/-]{{20}}|://|[=:](?<={_SECRET_NAME_PATTERN}[\\\"' ]{{0,3}}.)"
)
_NESTED_VALUE_PATTERN = rf"""{_NESTED_SECRET_PATTERN}|[\w+/-]{{20}}|[=:][ \t]*+["'`]?{_UNQUOTED_CHAR_PATTERN}{{8}}"""
_URL_PREFIX_PATTERN = rf"//|[\w+]++://[^\s/@:]*+:{_UNQUOTED_CHAR_PATTERN}{{8,}}+@"
# A separator ends an unquoted value only when followed by whitespace, a quote or the next setting.
_UNQUOTED_SECRET_PATTERN = rf"""(?<!:)(?!{_URL_PREFIX_PATTERN}|=)(?:{_UNQUOTED_CHAR_PATTERN}|[@=]|[,;&](?=[^\s"'`])(?![\w.-]++[=:]))++"""
_CANDIDATE_PATTERN = "|".join(
    (
        rf"""{_AFTER_SECRET_NAME_PATTERN}(?:{_build_quoted_value_pattern(1, _NESTED_SECRET_PATTERN)}|["'`]?{_LONG_TOKEN_PATTERN}|{_UNQUOTED_SECRET_PATTERN}"""
        rf"|(?!{_URL_PREFIX_PATTERN}|:){_UNQUOTED_CHAR_PATTERN}++)",
        rf"""{_AFTER_ANY_NAME_PATTERN}(?:{_build_quoted_value_pattern(8, _NESTED_VALUE_PATTERN)}|["']?(?:{_LONG_TOKEN_PATTERN}|(?!{_URL_PREFIX_PATTERN}){_UNQUOTED_CHAR_PATTERN}{{8,}}+))""",
        rf"(?<![\w+/\p{{L}}-]){_LONG_TOKEN_PATTERN}",
    )
)

# Token prefixes of widely used services.
_TOKEN_PREFIX_PATTERNS = {
    "cloud_access_key": "A[KS]IA|AIza",
    "source_control_token": "gh[opsu]_|github_pat_|glpat-",
    "chat_token": "xox[abpr]-",
    "api_key": "[rs]k_live_|sk-",
    "json_web_token": "eyJ",
}

_SECRET_CONTEXT_PATTERN = rf"{_SECRET_KEYWORD_PATTERN}|://\w+:"
_BENIGN_CONTEXT_PATTERN = (
    "commit|sha\\d|md5|hash|checksum|digest|etag|uuid|_id|build|revision|integrity"
)
_EXAMPLE_KEYWORD_PATTERN = "example|sample|dummy|fake|mock|placeholder"
_TEST_PATH_PATTERN = "test|spec|example|sample|fixture|mock|docs?/"
_CONFIG_PATH_PATTERN = (
    r"config|secret|credential|\.(env|ini|pem|properties|toml|ya?ml)$"
)

# Common English and programming words. Identifiers and placeholders consist of these; real keys do not.
DICTIONARY = """
    access account admin and api app application auth base bin bucket build cache change check class client code
    config connect content context create data database default delete dev dummy env environ error event example
    factory fake field file for format from function get group handler here host http image index insert internal
    item key lib list load local login manager message method model module name new none not null number object
    options page pass password path placeholder private process project provider public query read redacted remote
    replace request resource response result return sample secret server service session set settings share source
    state storage string system table temp test text the this time todo token type update url user usr util value
    version with word write your
""".split()


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose trees are SQL expressions mapping the ``features`` array to a probability."""

    trees: tuple[str, ...]

    def probability(self) -> Column:
        predictions = F.expr(f"array({', '.join(self.trees)})")
        return F.aggregate(predictions, F.lit(0.0), lambda acc, x: acc + x) / len(
            self.trees
        )


def train_forest(
    findings: DataFrame,
    n_trees: int = 40,
    max_depth: int = 9,
    max_findings: int = 200_000,
) -> SecretForest:
    """Train a random forest on at most ``max_findings`` labelled findings, sampled by hash.

    ``findings`` is the output of ``find_candidates`` plus a boolean ``is_secret`` label. Rows with a
    null label are ignored, and null strings are treated as empty. If there are no labelled rows, the
    forest classifies every candidate as a secret.
    """
    labelled = findings.filter(F.col("is_secret").isNotNull()).select(
        *(
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("path", "before", "value", "after")
        ),
        F.col("is_secret").cast("double").alias("label"),
    )
    if labelled.isEmpty():
        return SecretForest(("1D",))
    sample = labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    training_data = sample.select(
        array_to_vector(_build_feature_array()).alias("features"), "label"
    ).persist()
    try:
        # With 0/1 labels, variance gives the same splits as Gini impurity, and a leaf's mean is its probability.
        regressor = RandomForestRegressor(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
        )
        debug_string = regressor.fit(training_data).toDebugString
    finally:
        training_data.unpersist()
    lines = (line.strip() for line in debug_string.splitlines())
    return SecretForest(
        tuple(_tree_to_sql(lines) for line in lines if line.startswith("Tree "))
    )


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Extract all candidate secrets for scoring or review.

    Returns ``doc_id``, ``path``, ``start`` and ``end`` (code points, end exclusive), the ``value``, and
    the text ``before`` and ``after`` it. Runs of spaces and tabs in ``before`` are collapsed to one
    space. Null texts and paths are treated as empty. Each row is scanned independently, regardless of
    its id, and other columns are ignored.
    """
    with_matches = docs.select(
        "doc_id",
        F.coalesce(F.col(path_column), F.lit("")).alias("path"),
        "text",
        F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0).alias("values"),
    )
    values, gaps = F.col("values"), F.col("gaps")
    with_gaps = with_matches.withColumn(
        "gaps", F.when(F.size(values) > 0, F.split("text", _CANDIDATE_PATTERN))
    )
    offset_deltas = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    with_offsets = with_gaps.withColumn("steps", offset_deltas).withColumn(
        "ends", _prefix_sums(F.col("steps"))
    )

    def build_candidate(end: Column, i: Column) -> Column:
        prefix = F.regexp_extract(values[i], _VALUE_PREFIX_PATTERN, 0)
        value = F.regexp_replace(values[i], _VALUE_PREFIX_PATTERN, "")
        preceding_text = F.regexp_replace(
            F.concat_ws("", F.get(values, i - 1), gaps[i], prefix), r"[ \t]{2,}", " "
        )
        return F.struct(
            (end - F.length(value)).cast("long").alias("start"),
            end.cast("long").alias("end"),
            F.right(preceding_text, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            value.alias("value"),
            F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    return with_offsets.select(
        "doc_id", "path", F.inline(F.transform("ends", build_candidate))
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    min_probability: float = 0.5,
    path_column: str = "source",
) -> DataFrame:
    """Return the candidates that score at least ``min_probability``.

    Output columns: ``doc_id``, ``start``, ``end``, ``kind``, ``probability`` and ``value``.
    """
    candidates = find_candidates(docs, path_column).withColumn(
        "features", _build_feature_array()
    )
    # A plain filter would be pushed down below the feature projection, recomputing the features in every tree node.
    accepted = F.explode(
        F.filter(
            F.array(forest.probability()),
            lambda probability: probability >= min_probability,
        )
    )
    prefix_cases = [
        F.when(F.col("value").rlike(f"^(?:{prefixes})"), kind)
        for kind, prefixes in _TOKEN_PREFIX_PATTERNS.items()
    ]
    kind = F.coalesce(
        *prefix_cases,
        F.when(F.col("before").rlike("(?i)pass|pwd"), "password"),
        F.lit("generic"),
    )
    return candidates.select(
        "doc_id",
        "start",
        "end",
        kind.alias("kind"),
        accepted.alias("probability"),
        "value",
    )


def _build_feature_array() -> Column:
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    path = F.col("path")
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    features = {
        "length": length,
        "class_transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "letter_digit_transitions": match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "digits": match_ratio("[0-9]"),
        "vowels": match_ratio("[aeiouAEIOU]"),
        "separators": match_ratio("[^a-zA-Z0-9]"),
        "variety": F.size(F.array_distinct(F.split(value, "")))
        / F.least(length, F.lit(16)),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")) / length,
        "known_issuer": value.rlike(
            f"^(?:{'|'.join(_TOKEN_PREFIX_PATTERNS.values())})"
        ),
        "test_path": path.rlike(f"(?i){_TEST_PATH_PATTERN}"),
        "settings_path": path.rlike(f"(?i){_CONFIG_PATH_PATTERN}"),
        "assigned": before.rlike("""[=:]\\s*["']?$"""),
        "secret_word_before": before.rlike(
            f"(?i)(?:{_SECRET_CONTEXT_PATTERN})\\w*\\W*$"
        ),
        "harmless_word_before": before.rlike(
            f"(?i)(?:{_BENIGN_CONTEXT_PATTERN})\\w*\\W*$"
        ),
        "example_word_nearby": F.concat_ws(" ", before, after).rlike(
            f"(?i)(?<!\\.)(?:{_EXAMPLE_KEYWORD_PATTERN})(?!\\.)"
        ),
    }
    return F.array(*(feature.cast("double") for feature in features.values()))


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums in O(log n) passes, doubling the stride each pass (Hillis-Steele scan)."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
        values,
        add_shifted,
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree of a model's ``toDebugString`` output to a SQL expression.

    The input consists of nested "If (feature 3 <= 0.5)", "Else" and "Predict: 1.0" lines.
    """
    line = next(lines)
    if line.startswith("Predict:"):
        return f"{line.split()[1]}D"
    _, _, feature_index, _, threshold = line.removesuffix(")").split()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features[{feature_index}] <= {threshold}D, {left_sql}, {right_sql})"
