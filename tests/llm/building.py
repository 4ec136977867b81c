"""Builders for small test corpora and embeddings. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareloom.sources.tables import literal_table

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    row key unit digest block bit node size count word score copies masked spans ids held_out
    content known rank shard tile list lists query_id
""".split()

# Edge cases for tokenization and character counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "  two  spaces\n\n\nand lines \n",
    "It's THEY'LL we'd 'S, e.g. 3.14,15 a.b,c.",
    "no break   em    　 \x85 \x1c ᠎ end",
    "İstanbul ΟΔΟΣ. Straße é ́ K ǅ",
    "😀 👩‍👩‍👧 \U0001d4b3.",
    "日本語の文章には空白がありません。" * 90,
    "\x00 nul \x00\x00",
    "a<|endoftext|> b <|endoftext|><|startoftext|>. <|endof text|>",
    "z" * 3000,
]


def generate_prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sta vé tho ing er ö pa".split()
    words = []
    for _ in range(n_words):
        word_id = int(vocabulary ** rng.random())
        word = "".join(syllables[int(digit, 12)] for digit in np.base_repr(word_id, 12))
        words.append(word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]))
    return "".join(words).strip()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition (``doc_id``, ``text``) DataFrame; ``extra_schema`` adds columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return literal_table(spark, rows, schema).coalesce(3)


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Build rows from ``texts``, the edge cases and a very long text, with null and duplicate IDs."""
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, " ".join([generate_prose(0, 40_000), *texts])]
        )
    )
    first_text = rows[0][1]
    extra_text = generate_prose(1, 30)
    return [
        *rows,
        rows[0],
        (0, extra_text),
        (None, first_text),
        (None, None),
        (-5, extra_text),
        (2**63 - 1, first_text),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of (``vec_id``, ``embedding``) rows."""
    return literal_table(spark, rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))
