"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df, get_physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ne su ra ti vo be da fu gé hi jo".split()

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two\u00a0words  ÄÖ\n",
    "😀 中文字 \x00 \x1f\x85 İ ſ K \\ $1",
    "x" * 20_000,
]


def prose(rng: Random, word_count: int) -> str:
    """Generate text from random pseudo-words, with punctuation and line breaks."""

    def generate_word() -> str:
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]

    text = "".join(generate_word() for _ in range(word_count)).strip()
    return re.sub(r"(^|\.\s)\w", lambda match: match[0].upper(), text)


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    """Create a multi-partition DataFrame with one document per text and IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: lit("mine") for name in names})


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|Arrow", get_physical_plan(df))
