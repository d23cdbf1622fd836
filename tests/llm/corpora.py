"""Builders for small synthetic corpora used in tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wearwatch.sources.tables import small_table

SYLLABLES = {
    "north": ("sk", "tor", "vin", "hal", "brø", "gud", "en", "ek"),
    "south": ("la", "mi", "ño", "ra", "que", "so", "de", "tu"),
    "east": ("да", "ко", "ни", "пре", "жу", "ст", "ов", "ля"),
}

# Column names that the operators use internally. Their presence in the input must not affect results.
CLASHING_NAMES = (
    *(
        "score",
        "fingerprint",
        "component_id",
        "chunk",
        "hash",
        "position",
        "recipe",
        "keep_id",
    ),
    *(
        "segment",
        "start",
        "n_tokens",
        "held_out",
        "row",
        "token",
        "tokens",
        "label",
        "stratum",
    ),
    *(
        "host",
        "id",
        "rule",
        "domain",
        "budget",
        "times",
        "level_0",
        "carried_0",
        "_salt",
        "_key_0",
    ),
)


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Generate sentences of synthetic words from the language's syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [". ", ",\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    " one  TWO ",
    "!!! ... 123",
    "École ÉCOLE İstanbul ΟΔΟΣ ǅ e\u0301 \u0301x",
    "no\u00a0break\u2003space\u0085next\x1cfile nul\x00byte",
    "漢字だけの文。😀😀 it's <|endoftext|> ##x",
    "x" * 3_000,
    "ha " * 2_000,
    generate_text(1, 60_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], fields: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text``, ``fields`` and clashing columns."""
    df = small_table(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", fields]))
    )
    clashing_cols = [
        f"'other' AS {name}" for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.repartition(3).selectExpr("*", *clashing_cols)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the given rows as Parquet tables in ``data_dir``. Omitted tables are written empty."""
    long_type = pa.int64()
    string_type = pa.string()
    int_type = pa.int32()
    schemas = {
        "documents": {
            "doc_id": long_type,
            "text": string_type,
            "lang": string_type,
            "source": string_type,
        },
        "labels": {"doc_id": long_type, "quality": int_type, "toxic": int_type},
        "benchmark": {"item_id": long_type, "text": string_type},
        "pages": {"page_id": long_type, "url": string_type},
    }
    data_dir.mkdir(exist_ok=True)
    for name, fields in schemas.items():
        rows = [dict(zip(fields, row, strict=False)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
