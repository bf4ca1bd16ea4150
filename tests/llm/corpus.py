"""Small test corpora. All names, numbers and addresses are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
FOOTER = "Subscribe to the Été newsletter for more stories like this"
BENCHMARK_QUESTION = (
    "Which of the twelve rivers named here does not reach the northern sea"
)


def generate_text(seed, n_words, syllables="ba re mi to lu sa ne ko"):
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(n_words)
    ]
    return " ".join(words).capitalize()


def make_edge_case_texts():
    """Return texts that exercise the operators' edge cases."""
    long_text = generate_text(1, 60_000)
    return [
        None,
        "",
        " \t\r\n\n",
        "x",
        "12345 !!!",
        "İSTANBUL \N{KELVIN SIGN} ΣΟΦΟΣ straße 😀😀 漢字 e\N{COMBINING ACUTE ACCENT}",
        "no\N{NO-BREAK SPACE}break\x1cfile\x85next\N{LINE SEPARATOR}line\0nul",
        "<|endoftext|> <|ENDOFTEXT|>it's a<|startoftext|>b",
        "😀 ana@example.org+bo@example.com, 0192.0.2.001 192.0.2.256 1.2.3.4.5.6.7.8",
        "\N{BOM}4111 1111 1111 1111, 4111-1111-1111-1112 +1 (202) 555-0143 +12 34",
        "Under the MIT\nlicense; CC-BY-NC-SA; cc by nc cc by ncx Apache License, Version 2.0",
        f"é {BENCHMARK_QUESTION.upper()}? {BENCHMARK_QUESTION}",
        long_text,
        long_text + " " + BENCHMARK_QUESTION,
        "y" * 3_000 + " " + "7" * 4_000,
        *["one two three"] * 3,
        *[
            f"{generate_text(seed, 30)}\n  {FOOTER}\r\n\n{FOOTER.replace('S', 's')}"
            for seed in range(6)
        ],
        FOOTER.upper(),
        None,
    ]


def write_corpus(folder, texts):
    """Write ``documents``, with sparse negative and positive IDs, and a small ``benchmark`` table."""
    rows = [
        {
            "doc_id": (i - 7) * (2**55 + 1),
            "text": text,
            "lang": ("en", "fr", None)[i % 3],
            "n_chars": text and len(text) or None,
        }
        for i, text in enumerate(texts)
    ]
    benchmark_rows = [
        (10, BENCHMARK_QUESTION),
        (9, BENCHMARK_QUESTION),
        (9, "One, two"),
        (3, None),
        (4, "?!"),
    ]
    Path(folder).mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows[::-1], DOCUMENTS_SCHEMA),
        f"{folder}/documents.parquet",
    )
    pq.write_table(
        pa.table(list(map(list, zip(*benchmark_rows))), ["item_id", "text"]),
        f"{folder}/benchmark.parquet",
    )
    return str(folder)


def read_rows(folder, table_name, *columns):
    """Read the given columns of a table as row tuples, sorted by the first column."""
    table = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*table.to_pydict().values()))


def create_documents_df(spark, docs):
    """Create a multi-partition documents DataFrame from (doc_id, text) pairs."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in docs]
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA).select(["doc_id", "text"])
    return spark.createDataFrame(table).repartition(3)
