"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_arrow_table, make_df

SYLLABLES = ["ka", "to", "mi", "ré", "shu", "an", "öl", "ber", "ni", "que", "st", "vo"]

# Column names that the operators also use internally.
CLASHING_COLUMNS = [
    "row",
    "doc_hash",
    "lookup_doc_order",
    "spans",
    "score",
    "line",
    "ids",
    "set_id",
    "removed_lines",
]

SCHEMAS = {
    "documents": "doc_id bigint, text string, n_chars bigint, source string, row string, doc_hash string",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Return the text with ``n_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n \n"),
    (9004, "x"),
    (9005, "ÄÖ 日本語 😀   \x00 <s> ▁ <|endoftext|>  Tab\tEND  "),
    (9006, generate_text(9006, 15_000)),
    (9007, "a" * 3000),
    (9008, generate_text(9008, 90)),
    (9008, generate_text(9008, 90)),
    (9008, generate_text(9009, 90)),
    (None, generate_text(9010, 90)),
    (None, None),
    (-5, generate_text(9011, 90)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns to expose column name collisions."""
    df = make_df(spark, "doc_id bigint, text string", rows).coalesce(3)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def write_corpus(folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_ids_and_texts(filtered_df: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` pairs from a filter's output, asserting that the other columns are unchanged."""
    assert filtered_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    rows = filtered_df.collect()
    assert {value for row in rows for value in row[2:]} <= {"extra"}
    return [row[:2] for row in rows]


def runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
