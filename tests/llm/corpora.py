"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their own intermediate and output columns.
CLASHING_NAMES = (
    "bytes certain component copies count cut draw fingerprint found keeper offset order phrase piece place plan "
    "planned_source rank row scale score size spans start target text_hash toxic variant weight words"
).split()


def prose(num_words: int, seed: int) -> str:
    """Generate random lowercase words of one to four syllables."""
    rng = random.Random(seed)
    syllables = "an bel cor du en fa gi ho il ju ka lo mé nu or pa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def malformed_text() -> Column:
    """Return a deliberately invalid UTF-8 string with a Latin-1 byte inside and a truncated character at the end."""
    return F.lit(b"caf\xe9 for a@example.com \xe2").cast("string")


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)


def with_clashing_columns(documents: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(f"my {name}") for name in CLASHING_NAMES}
    return documents.withColumns(
        {
            **extra_columns,
            "dotted.name": F.expr("int(NULL)"),
            "tags": F.expr("map(1, 2)"),
        }
    )


def preserves_clashing_columns(rows: list) -> bool:
    return all(row[name] == f"my {name}" for row in rows for name in CLASHING_NAMES)
