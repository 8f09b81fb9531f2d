"""Small sample corpora. All text is synthetic test data."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc row data key kept score runs spans edited host size node slot ids n_tokens n_words "
    "cluster count leads start at rank salt _salt"
).split()


def random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to ve zu"
) -> str:
    """Generate ``num_words`` words of one to four random syllables each."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null and duplicate IDs; null, empty and very long text; and a duplicate row."""
    duplicate_text = random_text(901, 90) + "\n" + random_text(902, 20)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, random_text(903, 70)),
        (9005, random_text(904, 80)),
        (None, random_text(905, 60)),
        (None, None),
        (-7, "naïve 日本語 \U0001f600 ÉCOLE\x00 " + random_text(906, 60)),
        (9006, "\n".join(random_text(1000 + n, 100) for n in range(400))),
    ]


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a documents DataFrame, adding missing columns as nulls plus ``COLLIDING_COLUMNS``."""
    docs_df = spark.createDataFrame(rows, schema).coalesce(3)
    metadata_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in metadata_types.items()
        if name not in docs_df.columns
    }
    return docs_df.withColumns(
        missing_columns | dict.fromkeys(COLLIDING_COLUMNS, lit("extra"))
    )


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
