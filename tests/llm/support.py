"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "  padded\tand\n\nbroken \r\n",
    "Été naïve ÉTÉ straße 日本語のテキスト 🙂🙂 é a  b  c",
    "nul\0inside and <|endoftext|> <s> it's 3.14, isn't it?!",
    "x" * 3000,
    "again " * 700,
]

# Column names that the operators use internally.
_CLASHING_NAMES = (
    "id size count band cell shard start end copies load label vector score ids spans tile doc "
    "copy row facts views own directory digest epoch target n_tokens component_id"
).split()


def make_prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words. All seeds share the same vocabulary."""
    rng = Random(seed)
    syllables = "ba ke li mo nu pra sto the ver win zo é".split()

    def sample_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(syllables[int(digit)] for digit in str(word_id))

    return "".join(
        sample_word() + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    )


def make_fuzz_texts(count: int) -> list[str]:
    """Generate short strings of characters that normalizers and pre-tokenizers treat specially."""
    rng = Random(0)
    fragments = [
        *"    \n\n\t\r.,;!?'#*-_7aeSs",
        *"\x00\x1c\x85\xa0  　‍﻿̣́̈́क़▁",
        *"İßẞΣǅﬁÅ한日🙂àÅé",
        *("한", "'ll", "'S", "word", "<|endoftext|>", "<s>"),
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Build a documents DataFrame in up to three partitions, using each text's index as its ID."""
    rows = [
        (doc_id, text, "en" if doc_id % 7 else None, sources[doc_id % len(sources)])
        + (None if text is None else len(text),)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows[::-1], DOCUMENT_SCHEMA).coalesce(3)


def make_embeddings_df(
    spark: SparkSession, vectors: Sequence, element_type: str = "double"
) -> DataFrame:
    rows = list(enumerate(vectors))[::-1]
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CLASHING_NAMES, F.lit("other")))


def with_edge_cases(df: DataFrame) -> DataFrame:
    """Add clashing columns, a duplicate of the row with ID 3, and a copy of it with a null ID."""
    id_col = df.columns[0]
    duplicate_df = df.filter(F.col(id_col) == 3)
    return with_clashing_columns(
        df.union(duplicate_df).union(duplicate_df.withColumn(id_col, F.lit(None)))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
