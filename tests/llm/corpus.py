"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output or intermediate columns, or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "kept",
        "count",
        "size",
        "label",
        "node",
        "digest",
        "row",
        "host",
        "rule",
        "n_words",
        "token_ids",
    ),
    *(
        "features",
        "block",
        "copies",
        "CLEAN_TEXT",
        "_fields",
        "_word",
        "_lines",
        "_lot",
        "_tree",
        "_class",
        "a.b",
    ),
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | None | dict]
) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column overrides. IDs default to the zero-based row index."""
    overrides = (row if isinstance(row, dict) else {"text": row} for row in rows)
    records = [
        {"doc_id": doc_id, "lang": "en", "source": "web"} | row
        for doc_id, row in enumerate(overrides)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        )
    )


def generate_words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    syllables = (
        "ba",
        "den",
        "fi",
        "gor",
        "hu",
        "ke",
        "lan",
        "mo",
        "nes",
        "pra",
        "ri",
        "sto",
        "ta",
        "vel",
        "wi",
    )
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int = 40) -> str:
    return " ".join(generate_words(seed, num_words)) + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows_of(result: DataFrame, *order: str) -> list[dict]:
    table = result.toArrow()
    return table.sort_by(
        [(column, "ascending") for column in order or ["doc_id"]]
    ).to_pylist()


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()
