"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.frames import make_dataframe

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "12 34 !!",
    "no\u00a0break\u2003em\u3000wide \u0085next \x1c\x00 controls",
    "e\u0301 \u00e9 \u0130stanbul \u039f\u0394\u039f\u03a3 \u0301alone \u1100\u1161\u11a8",
    "\U0001f600\U0001f600 \u4e2d\u6587\u6587\u672c \ufdd0 \ufffd",
    "it's  <|endoftext|> \n\n<|startoftext|>x 'll\n\n\nend  ",
    "x" * 20_000,
    "again " * 3_000,
]


def random_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po an el"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a long text, a duplicate row, and duplicate, null and extreme ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, random_text(50, 70_000))]
    text = random_text(60, 40)
    other_text = random_text(61, 40)
    ids = (60, 60, None, None, -(2**63), 2**63 - 2)
    return [
        *rows,
        *((doc_id, text) for doc_id in ids),
        (60, other_text),
        (None, None),
        (61, ""),
    ]


def documents(spark: SparkSession, rows, *extra_column_names: str) -> DataFrame:
    """Create a `doc_id, text` DataFrame with an extra constant column for each given name."""
    extra_columns = (lit("extra").alias(name) for name in extra_column_names)
    return make_dataframe(spark, rows, DOCS_SCHEMA).select("*", *extra_columns)
