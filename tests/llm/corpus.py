"""Small synthetic corpora for tests."""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = (
    "an ble ch do eau er ing keit lo mi on que re sh st th tion un wh é ß".split()
)
EDGE_CASE_TEXT = "d'été \u00a0 \u2003日本語 🎬\x00\x1c we'll <|endoftext|> 12 \u0085 x "
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "before content counts draw held_out kept line node piece progress rank row row_key score"
    " sequence shard size slot split start stretch target weight"
).split()


def generate_text(num_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ".\n"]) for word in words
    ).strip()


def edge_case_rows(long_text_size: int = 20_000) -> list[tuple[int | None, str | None]]:
    """Return null, empty and long texts, unusual whitespace, null IDs, and duplicate IDs and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "one"),
        (6, f"ÉCOLE {EDGE_CASE_TEXT}"),
        (7, f"école {EDGE_CASE_TEXT}"),
        (8, generate_text(80, seed=1)),
        (8, generate_text(80, seed=1)),
        (8, generate_text(70, seed=2)),
        (None, generate_text(80, seed=1).upper()),
        (None, generate_text(60, seed=3)),
        (None, None),
        (-(2**63), generate_text(long_text_size, seed=4)),
        (2**63 - 1, "a" * long_text_size),
        (9, "again and again\n" * 40),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ID, text and ``extra_schema``, plus columns with conflicting names."""
    df = spark.createDataFrame(
        rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    )
    return df.withColumns(dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("extra")))


def lowered(text: str | None) -> str:
    return (text or "").translate(TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
