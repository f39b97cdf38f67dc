"""Synthetic texts and tables for the corpus tests. All words are built from random syllables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from shelfscope.sources.small import create_local_dataframe

SYLLABLES = {
    "north": "ka ko ku ta to tu na no nu ra ro ru sk st".split(),
    "south": "li le lé mi me mé vi ve vé si se sé ou ai".split(),
    "east": "жа жо ша шо да до ба бо ны ми".split(),
}


def words(seed: int, num_words: int, lang: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def make_prose(seed: int, num_words: int = 80, lang: str = "north") -> str:
    return " ".join(words(seed, num_words, lang))


def make_paragraphs(seed: int, lines: int = 4) -> str:
    return "\n".join(make_prose(1000 * seed + line, 30) for line in range(lines))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["zig", "zag", "zög"])
    return " ".join(tokens)


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text by appending symbols to every word."""
    return " ".join(word + "#$%"[i % 3] * 3 for i, word in enumerate(words(seed, 80)))


def make_documents_df(spark, texts, num_partitions: int = 3):
    """Build a DataFrame from texts or (doc_id, text) tuples. Plain texts use their index as ID."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(
        num_partitions
    )


def with_dummy_columns(df, *column_names: str):
    """Add literal columns, each with its own name as the value."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in column_names])


def collect_as_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(output_dir, docs=(), labels=(), benchmark=()) -> str:
    """Write the corpus as Parquet and return its directory. `docs` holds (doc_id, text) tuples."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (doc_id, text, "north", None, text and len(text) or 0)
                for doc_id, text in docs
            ],
        ),
        "labels": ({"doc_id": long_type, "quality": pa.int32()}, labels),
        "benchmark": ({"item_id": long_type, "text": string_type}, benchmark),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
