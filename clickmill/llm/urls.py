"""Filter URLs by rule, falling back to a language model trained on the rule-matched URLs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
)

from clickmill.llm.columns import ascii_lower, null_as_empty
from clickmill.llm.url_model import train_url_model
from clickmill.workspace import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path``, on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5
) -> DataFrame:
    """Classify each row of ``page_id`` and ``url`` as allowed or blocked.

    Returns ``page_id``, ``host`` (ASCII-lowercased), ``path``, the longest matching ``rule`` (the
    first on ties), the ``verdict``, and the model's ``log_ratio`` and ``block_probability``. A URL
    that matches no rule is blocked if its probability exceeds ``threshold``. The model is trained
    on the host and path of every rule-matched URL. Unless those include both classes, no model is
    trained: its columns are null, and unmatched URLs are allowed.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows are each counted
    and classified, other columns are ignored, and empty input produces empty output.
    """
    host, path = (
        regexp_extract(null_as_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    rule_matches = (
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    longest_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    rule_results = materialize(
        pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path"))
        .withColumn("ruling", longest_match)
        .select("page_id", "host", "path", "ruling.*")
    )

    text = concat("host", "path")
    is_rejected = col("verdict") == "block"
    examples = rule_results.filter("rule IS NOT NULL").select(
        text.alias("text"), is_rejected.alias("rejected")
    )
    log_ratio = probability = lit(None).cast("double")
    if model := train_url_model(examples):
        log_ratio = model.pair.log_ratio(pages.sparkSession, text)
        probability = model.probability(col("log_ratio"))
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        rule_results.withColumn("log_ratio", log_ratio)
        .withColumn("block_probability", probability)
        .withColumn("verdict", coalesce("verdict", model_verdict))
    )
