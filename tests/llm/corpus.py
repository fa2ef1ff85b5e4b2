"""Helpers for generating small test corpora. All texts, words and languages are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = {
    "aa": "ta ro mi ne ka su lo ha ni po".split(),
    "bb": "sch ein ung ber keit zu ver ach pf öl".split(),
    "cc": "ра но ми сто ве ль ко да зи ую".split(),
}


def create_df(spark, schema_ddl: str, rows, partitions: int = 3):
    """Create a DataFrame from tuples with the given DDL schema and partition count."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def generate_words(lots: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(lots.choices(SYLLABLES[lang], k=lots.randint(1, 5)))
        for _ in range(count)
    ]


def prose(lots: random.Random, count: int = 80, lang: str = "aa") -> str:
    punctuation = lots.choices(["", ",", "."], [10, 1, 1], k=count)
    return " ".join(
        word + mark
        for word, mark in zip(generate_words(lots, count, lang), punctuation)
    )


def junk(lots: random.Random, count: int = 80, lang: str = "aa") -> str:
    words = generate_words(lots, count, lang)
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:3] * (count // 3))),
    ]
    return lots.choice(variants)


def replace_words(lots: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with unique tokens."""
    words = text.split()
    for index in lots.sample(range(len(words)), num_replacements):
        words[index] = f"x{lots.getrandbits(40)}"
    return " ".join(words)
