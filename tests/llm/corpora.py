"""Small synthetic text corpora for the tests."""

import random
import re
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.sources.workspace import create_small_dataframe

_SYLLABLES = (
    "th er an re in on ou st ing ed ble tion ha wh ly mo ca pe vi du ga fo lu".split()
)
_SYNTHETIC_WORDS = [
    "".join(parts) for count in (2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_WORDS = "the of and to in is that it for with".split() + random.Random(0).sample(
    _SYNTHETIC_WORDS, 4000
)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(_WORDS) + 3)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï çödé 😀 中文\x0bword\x00",
    "x" * 5000,
]


class TextGenerator(random.Random):
    """A reproducible text generator with Zipf-distributed word frequencies."""

    def words(self, count: int) -> list[str]:
        return self.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)

    def prose(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with `num_edits` words replaced at random."""
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.choice(_WORDS)
        return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of document ids and texts with the given number of partitions."""
    return create_small_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).repartition(partitions)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' internal columns, each set to its own name."""
    internal_names = (
        "key",
        "row",
        "count",
        "all",
        "set",
        "_",
        "__",
        "holder",
        "summary",
        "dotted.name",
    )
    return docs.withColumns({name: F.lit(name) for name in (*internal_names, *names)})
