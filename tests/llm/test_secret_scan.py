"""Tests that only secrets are redacted, not look-alikes. All credentials are randomly generated."""

import string
from random import Random

import pytest
from pyspark.sql.functions import col
from clickmill.llm.secret_scan import scan_secrets, train_secret_forest
from tests.builders import make_df, values
from tests.llm.corpus import documents

FINDING_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def generate_secrets_in_context(rng: Random) -> list[tuple[str, str]]:
    key_lines = "\n".join(random_string(rng, MIXED + "+/", 64) for _ in range(6))
    return [
        ('access_token = "{}"', random_string(rng, HEX, 40)),
        ("DB_PASSWORD={} and more", random_string(rng, HEX, 18)),
        ("{{'apiKey': '{}'}}", random_string(rng, MIXED, 32)),
        ('backupServerPassword="{}"', random_string(rng, MIXED, 12)),
        ("use {}.", "AKIA" + random_string(rng, string.ascii_uppercase + "234567", 16)),
        ("({})", "ghp_" + random_string(rng, MIXED, 36)),
        ("mysql://root:{}@db.test/shop", random_string(rng, MIXED, 14)),
        (
            "key: {}\n",
            f"-----BEGIN EC PRIVATE KEY-----\n{key_lines}\n-----END EC PRIVATE KEY-----",
        ),
    ]


def generate_non_secrets(rng: Random) -> list[str]:
    return [
        f"fixed in commit {random_string(rng, HEX, 40)}",
        f"sha256: {random_string(rng, HEX, 64)}",
        f"order {random_string(rng, string.digits, 16)} has left",
        "password = ${ADMIN_PASSWORD}",
        'api_key = "your_key_here"',
        "see https://shop.test/catalogue/2024/spring-offers.html",
        "an AbstractRequestHandlerFactory builds it",
        "Warning: something happened",
    ]


def test_forest_learns_from_custom_labels(spark):
    rng = Random(3)
    labels_by_path = {"tests/a.py": False, "src/a.py": True, None: None}
    rows = [
        (random_string(rng, HEX, 32), "key=", None, *path_and_label)
        for path_and_label in [*labels_by_path.items()] * 50
    ]
    model = train_secret_forest(make_df(spark, rows, FINDING_SCHEMA))
    text = f"key={random_string(rng, HEX, 32)}"
    docs = documents(spark, [text], "src/b.py").union(
        documents(spark, [text], "tests/b.py")
    )
    scanned_df = scan_secrets(docs, model, col("source"))
    assert values(scanned_df.filter("redacted != text"), "source") == ["src/b.py"]
    with pytest.raises(ValueError, match="both labels"):
        train_secret_forest(make_df(spark, rows[:1], FINDING_SCHEMA))
