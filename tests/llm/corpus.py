"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = "row lines kept text_hash own_hash keep_edges verdict found member node lot lane unit branch page".split()

_SYLLABLES = {
    "en": "th the ing er wh sh ly tion ea nd".split(),
    "de": "sch ung keit ü ß ge pf tz ein lich".split(),
    "fr": "eau é è aux oi ment que ç ier elle".split(),
    "ru": "ов ст ни пр ый ка ль ще го то".split(),
}


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, each with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
