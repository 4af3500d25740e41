"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ke mi no pu ra se ti vo ward ing lich eux ñe ß".split()

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "doc_order text_hash carried_0 key_0 count ids length start offset sequence_id spans score "
    "kept node value first leaf group others col dropped n_lines n_words signature toxic"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic word sequence that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, duplicates, and empty, unusual and very long texts."""
    shared_text = generate_text(1, 80)
    duplicate_text = generate_text(2, 70)
    return [
        (0, shared_text),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c \n"),
        (4, "one"),
        (5, shared_text.upper()),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, generate_text(3, 60)),
        (7, generate_text(4, 65)),
        (None, f"{shared_text} {generate_text(5, 30)}"),
        (None, None),
        (-3, "Ünï cödé 　 字字 😀😀 é K \x00\x1f \u0085 x y ՘a ٣4"),
        (
            2**62,
            "It's  we'll 'LL  <|endoftext|> a<|endoftext|><|endoftext|>  \n\n b   ",
        ),
        (8, generate_text(6, 30_000)),
        (9, "a" * 5000 + " " * 3000 + "é" * 400),
        (10, "tick tock " * 400),
        (11, shared_text),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows; the last two default to null."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES}
    )


def sort_in_corpus_order(df: DataFrame) -> list[tuple]:
    """Collect (doc_id, text) rows sorted by ID with nulls last, breaking ties by text hash."""
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64(F.coalesce("text", F.lit("")))
    return [
        tuple(row) for row in df.orderBy(*sort_keys).select("doc_id", "text").collect()
    ]
