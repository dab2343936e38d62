"""Small test corpora and unoptimized reference implementations of the operators' steps."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df
from tiffin.llm.settings import END_ID, TRAINING_VOCABULARY
from tiffin.llm.tokens import TOKENIZER_DIR_ENV_VAR, TOKEN_ID_DTYPE

# Names that operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key block bit bytes hash shard start length offset fingerprint root path epoch uses spans candidates verdict "
    "score signature token_ids segment position count a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "th on er an ing ed st ou"
) -> str:
    """Generate synthetic words deterministically from the seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) pairs covering nulls, blanks, duplicate rows and IDs, non-Latin scripts and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "two  WORDS"),
        (6, generate_text(6, 80)),
        (6, generate_text(6, 80)),
        (7, generate_text(7, 50)),
        (7, generate_text(8, 60)),
        (None, generate_text(9, 40)),
        (None, None),
        (
            -3,
            "ÉTÉ été İstanbul ΟΔΟΣ 漢字かな 😀\xa0no break\x00nul\x1fend it's <|endoftext|> x",
        ),
        (2**62, generate_text(10, 30_000)),
        (11, "x" * 5_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, with extra columns that collide with operator columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def plain_tokenizer(file: str = TRAINING_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], file)))


def reference_token_ids(text: str | None, file: str = TRAINING_VOCABULARY) -> list[int]:
    """Tokenize the full text in a single call and return its token IDs, followed by ``END_ID``."""
    return [
        *plain_tokenizer(file).encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def deserialize_token_ids(payload: bytes) -> list[int]:
    return np.frombuffer(payload, TOKEN_ID_DTYPE).tolist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
