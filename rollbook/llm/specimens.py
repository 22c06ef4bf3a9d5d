"""Synthetic credentials and non-secret look-alikes, for training when no labelled data is available.

All values come from a seeded random generator; none is a real credential.
"""

from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

HEX = digits + "abcdef"
BASE62 = ascii_letters + digits

# Publicly documented key formats, as (prefixes, body alphabet, body lengths).
KEY_FORMATS = {
    "aws_key_id": (("AKIA", "ASIA"), ascii_uppercase + "234567", (16,)),
    "github_token": (("ghp_", "gho_", "ghu_", "ghs_"), BASE62, (36,)),
    "gitlab_token": (("glpat-",), BASE62 + "_-", (20,)),
    "google_api_key": (("AIza",), BASE62 + "_-", (35,)),
    "npm_token": (("npm_",), BASE62, (36,)),
    "stripe_key": (("sk_live_", "sk_test_", "rk_live_"), BASE62, (24, 34, 99)),
    "lower_hex_key": (("",), HEX, (32, 40, 64)),
    "upper_hex_key": (("",), HEX.upper(), (32, 40, 64, 128)),
    "base62_key": (("",), BASE62, (24, 32, 48, 64)),
    "base64_key": (("",), BASE62 + "+/", (32, 40, 43, 86, 171)),
    "url_safe_key": (("",), BASE62 + "_-", (32, 43, 64, 86, 171)),
}

# Common source code words, used to build non-secret identifiers and paths.
CODE_WORDS = """
    abstract account adapter application backup buffer check client column configuration context
    create data default document error example execute export factory file format get handler image
    index international job json key library manager maximum network number object of project query
    queue read request response service set size string system to update user value view window with
""".split()

# Each letter is repeated by its approximate frequency per 200 letters of English text.
WEIGHTED_LETTERS = (
    "e" * 22
    + "taion" * 14
    + "srh" * 11
    + "dlu" * 7
    + "cmfgp" * 4
    + "wybvk" * 3
    + "jqxz"
)


def generate_synthetic_examples(
    spark: SparkSession, per_format: int = 500
) -> DataFrame:
    """Generate a deterministic set of labelled examples ``(format, secret, value)``."""
    rng = Random(0)
    rows = [row for _ in range(per_format) for row in _generate_example_per_format(rng)]
    return spark.createDataFrame(rows, "format string, secret boolean, value string")


def _generate_example_per_format(rng: Random) -> Iterator[tuple[str, bool, str]]:
    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    for name, (prefixes, alphabet, lengths) in KEY_FORMATS.items():
        yield name, True, rng.choice(prefixes) + random_string(
            alphabet, rng.choice(lengths)
        )

    words = [
        (
            rng.choice(CODE_WORDS)
            if rng.random() < 0.5
            else random_string(WEIGHTED_LETTERS, rng.randint(2, 10))
        )
        for _ in range(rng.randint(3, 6))
    ]
    if rng.random() < 0.4:
        words.insert(
            rng.randint(1, len(words)), random_string(digits, rng.randint(1, 4))
        )
    mixed_case_words = [
        rng.choice((word.title(),) * 5 + (word.upper(),)) for word in words
    ]
    yield "lower_case_name", False, rng.choice(("", "_", "-", ".", "/")).join(words)
    yield "upper_case_name", False, rng.choice(("", "_", "-")).join(words).upper()
    yield "mixed_case_name", False, rng.choice(("", "", ".", "/", "_")).join(
        mixed_case_words
    )
    yield "number", False, rng.choice(("", "-", ".")).join(
        random_string(digits, 4) for _ in words
    )
    uuid = "-".join(random_string(HEX, length) for length in (8, 4, 4, 4, 12))
    yield "uuid", False, rng.choice((uuid, uuid, uuid.upper(), f"{words[0]}-{uuid}"))
