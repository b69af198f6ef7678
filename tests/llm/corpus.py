"""Test helpers for generating synthetic text and small DataFrames."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ ß".split()
# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = "row node document text_hash lines dropped size lot repeats _lookup_doc_id a.b".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def prose(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset, converting arrays to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \n\t\r\n"),
    (903, "x" * 300_000),
    (904, prose(904, 120_000)),
    (None, prose(905, 40)),
    (906, prose(906, 40)),
    (906, prose(906, 40)),
    (907, prose(907, 40)),
    (907, prose(908, 40)),
    (-5, "\x00 🙂 İK \x7f"),
]
