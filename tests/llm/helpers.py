"""DataFrame builders and synthetic text generation for the corpus operator tests."""

import os
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "data bucket row rank name symbol position score kept spans count _salt fingerprint start"
    " payload address ids queue unique rejected_id item_id quality"
).split()


def table(spark, rows, schema: str):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_documents_df(spark, texts, partitions: int = 3):
    """Create a documents DataFrame from a dict of texts by ID, or a sequence numbered from 0."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [(doc_id, text, f"source{doc_id % 3}") for doc_id, text in id_text_pairs]
    return table(spark, rows, "doc_id long, text string, source string").repartition(
        partitions
    )


def with_clashing_columns(rows):
    return rows.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in rows.columns}
    )


def collect_by_id(df) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences from random pseudo-words and English stop words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na re si to vu é ß".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice("the of and to in a is that".split())
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return word + rng.choice(["."] + [""] * 9)

    return " ".join(generate_word() for _ in range(num_words))


def get_tokenizer_path(filename: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / filename
