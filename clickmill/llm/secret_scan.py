"""Find and redact credentials, using a random forest to filter out false positives.

Broad regexes extract candidates: assigned values, long mixed-character tokens, passwords in URLs
and private keys. A forest trained on labelled findings scores each by its length, character
transitions, dictionary word coverage, file path and surrounding words. The scan is a projection
of built-in Spark functions, so it needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from clickmill.llm.columns import (
    count_matching_chars,
    bind_once,
    null_as_empty,
    restore_columns,
    alias_columns_by_position,
    exclusive_prefix_sums,
)
from clickmill.llm.forest import Forest, train_forest

REDACTION = "[REDACTED]"
CONTEXT_CHARS = 40

# Key prefixes of well-known services.
KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|eyJ)"

# Context keywords that indicate a credential or a harmless identifier, respectively.
SECRET_WORDS = (
    "secret|token|passw(?:or)?d|passphrase|pwd|pass|key|credentials?|auth|bearer"
)
NON_SECRET_WORDS = r"sha-?\d*|md5|checksum|digest|hash|commit|revision|integrity|etag|[gu]uid|id|version|serial"

# Path patterns for sample or generated files, and for live configuration files.
SAMPLE_PATHS = r"test|example|sample|mock|fixture|docs?/|readme|lock|vendor"
SETTINGS_PATHS = r"\.env|config|settings|secret|credential|deploy|\.pem|\.properties"

# Words commonly found in placeholders and identifiers.
DICTIONARY = """
    access account admin api application args auth base build cache change class client code config
    connection content context count create data database default delete dummy element enter environ
    error event example factory fake false field file first form from function get goes handler
    header here hidden host http image index info input insert item java key last lib list load
    local main manager message method model module name none null number object option page param
    pass password path placeholder private provider public read redacted replace request required
    response result sample secret self server service session set settings source src store string
    system test text the this time todo token true type undefined update user util value version
    view word write xxx your
""".split()

_TOKEN_CHAR = r"[\w+/.-]"
_ASSIGNMENT = r"""[=:]>?[ \t]{0,4}["'`]?"""
_PADDING = r"""(?:={1,2}(?!["']?[^\s"',;.)}\]]))?"""
_CANDIDATE = "|".join(
    [
        r":(?<=://[^\s:/@]{1,64}:)[^\s:/@]{3,}+(?=@)",
        rf"""{_ASSIGNMENT}(?!//|-----)[^\s"'`,;&]{{6,}}(?<!\.)""",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w+/=\s\\]++-----END [A-Z ]{0,31}-----"
        r"|(?:\s++[A-Za-z0-9+/=]{16,}+)++)",
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})"
        rf"(?={KEY_PREFIX}|{_TOKEN_CHAR}*?(?:\d|[a-z][A-Z])){_TOKEN_CHAR}+(?<!\.){_PADDING}",
    ]
)


def extract_finding_features(finding: Column, path: Column) -> Column:
    """Build the feature vector for a struct of ``candidate``, ``before`` and ``after``."""
    candidate = finding["candidate"]
    length = greatest(F.length(finding["candidate"]), lit(1))
    before = lower(finding["before"])
    after = lower(finding["after"])
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    char_class_runs = regexp_count(
        candidate, lit(r"[a-z]++|[A-Z]++|\d++|[^a-zA-Z\d]++")
    )
    features = [
        length,
        (char_class_runs - 1) / length,
        regexp_count(candidate, lit(r"[a-zA-Z](?=\d)|\d(?=[a-zA-Z])")) / length,
        regexp_count(candidate, lit(r"(.)(?=\1)")) / length,
        count_matching_chars(candidate, r"\d") / length,
        count_matching_chars(candidate, r"[^a-zA-Z\d]") / length,
        candidate.rlike(r"[<{(\[].*[>})\]]$"),
        candidate.rlike(f"^(?:{KEY_PREFIX}|-----BEGIN)"),
        1 - F.length(regexp_replace(lower(candidate), dictionary_pattern, "")) / length,
        lower(path).rlike(SAMPLE_PATHS),
        lower(path).rlike(SETTINGS_PATHS),
        before.rlike(rf"(?:{SECRET_WORDS})(?: is)?\W*$|://[^\s:/@]+:$"),
        before.rlike(rf"(?<![a-z])(?:{NON_SECRET_WORDS})\W*$"),
        concat_ws(" ", before, after).rlike(rf"(?<![a-z])(?:{SECRET_WORDS})(?![a-z])"),
    ]
    return array(*(feature.cast("double") for feature in features))


def train_secret_forest(
    findings: DataFrame,
    num_trees: int = 15,
    max_depth: int = 8,
    max_rows: int = 100_000,
) -> Forest:
    """Train a forest on rows of ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``.

    Uses at most ``max_rows`` rows. Null strings are treated as empty, and unlabelled rows are
    skipped. Raises ``ValueError`` unless both classes are present.
    """
    finding_struct = struct(
        *(null_as_empty(name).alias(name) for name in ("candidate", "before", "after"))
    )
    features = bind_once(
        finding_struct,
        lambda finding: extract_finding_features(finding, null_as_empty("path")),
    )
    label = col("is_secret").cast("boolean")
    examples = findings.select(features.alias("features"), label.alias("label"))
    return train_forest(examples, num_trees, max_depth, max_rows)


def scan_secrets(
    docs: DataFrame, forest: Forest, path: Column | None = None, threshold: float = 0.5
) -> DataFrame:
    """Scan each ``text`` in full and add the ``findings`` and ``redacted`` columns.

    A finding holds its ``candidate``, the text ``before`` and ``after`` it, its zero-based ``start``
    in code points, the forest's ``score``, and ``is_secret`` (score at or above ``threshold``).
    Manually reviewed findings can be used to retrain the forest.

    Null text has no findings and stays null. A null or omitted ``path`` is treated as empty. Rows
    are scanned independently, so duplicates are preserved and empty input produces empty output.
    Other columns are preserved unless they share a name with an added column.
    """
    path = lit("") if path is None else coalesce(path, lit(""))
    text = col("text")
    matches = col("matches")
    gaps = col("gaps")
    df = docs.select(*alias_columns_by_position(docs), "text", path.alias("path"))

    def build_finding(match: Column, i: Column) -> Column:
        prefix = regexp_extract(match, f"^{_ASSIGNMENT}", 0)
        preceding_text = concat_ws("", get(matches, i - 1), gaps[i], prefix)
        return struct(
            substr(match, F.length(prefix) + 1).alias("candidate"),
            right(preceding_text, lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            (col("offsets")[i] + F.length(gaps[i]) + F.length(prefix)).alias("start"),
        )

    def add_prediction(finding: Column, score: Column) -> Column:
        return finding.withField("score", score).withField(
            "is_secret", score >= threshold
        )

    def redact_match(match: Column, finding: Column) -> Column:
        prefix = left(match, F.length(match) - F.length(finding["candidate"]))
        return when(finding["is_secret"], concat(prefix, lit(REDACTION))).otherwise(
            match
        )

    def prepend_gaps(segments: Column) -> Column:
        return zip_with(
            gaps, segments, lambda gap, segment: concat_ws("", gap, segment)
        )

    redacted = concat_ws("", prepend_gaps(zip_with(matches, "findings", redact_match)))
    steps = {
        "matches": regexp_extract_all(null_as_empty("text"), lit(_CANDIDATE), 0),
        "gaps": when(size(matches) > 0, split(text, _CANDIDATE)).otherwise(array()),
        "offsets": exclusive_prefix_sums(
            transform(prepend_gaps(matches), lambda segment: F.length(segment))
        ),
        "found": transform(matches, build_finding),
        "features": transform(
            "found", lambda finding: extract_finding_features(finding, col("path"))
        ),
        "findings": zip_with("found", forest.votes("features"), add_prediction),
        "redacted": when(size(matches) > 0, redacted).otherwise(text),
    }
    # Exploding a one-element array stops Spark from inlining each step into later steps' lambdas.
    for name, expr in steps.items():
        df = df.withColumn(name, explode(array(expr)))
    return df.select(*restore_columns(docs, ["findings", "redacted"]))
