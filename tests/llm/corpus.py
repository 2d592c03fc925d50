"""Small test corpora and pure-Python reference implementations for the corpus operators."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

# Edge cases for word splitting, letter classification and line splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " ONE ",
    "12 34 !?",
    "a\N{NO-BREAK SPACE}b\x1cc\x85d e\0f",
    "ÉCOLE École ΟΔΟΣ İstanbul straße é K",
    "𝔘nicode 😀😀 日本語のテキスト",
    "line\nline\n\n \nline\r\nline",
    "x" * 5_000,
]
# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row identity kept score size key range origin document digest content salt node words stratum left taken "
    "target before terms toxic quality group scores tokens guess owner path _salt"
).split()


def make_document(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from `make_document` rows, or from plain texts that are assigned IDs starting at 0."""
    rows = [
        row if isinstance(row, dict) else make_document(doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(num_partitions)


def create_labels_df(spark, label_name, values):
    """Create a DataFrame with the given values for one label, assigning document IDs starting at 0."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{"doc_id": n, label_name: v} for n, v in enumerate(values)], LABELS_SCHEMA
        )
    )


def collect_records(rows):
    """Collect a DataFrame's rows as dictionaries, sorted by ``doc_id`` with nulls last."""
    return rows.toArrow().sort_by("doc_id").to_pylist()


def column(rows, name):
    return [row[name] for row in collect_records(rows)]


def random_text(random: Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{random.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def make_edge_case_documents():
    """Build documents with nulls in every column, duplicate rows, a reused ID, ties and a multi-megabyte text."""
    random = Random(0)
    rows = [
        make_document(doc_id, text, source=f"s{doc_id % 3}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        make_document(doc_id, random_text(random, 60), ("en", "de")[doc_id % 2])
        for doc_id in range(20, 50)
    ]
    rows += [
        make_document(50, random_text(random, 400_000), None, None),
        make_document(-(2**63), random_text(random, 30), source=""),
    ]
    rows += [
        make_document(None, random_text(random, 30)),
        make_document(None, None, None, None),
        make_document(20, random_text(random, 25)),
    ]
    return [
        *rows,
        rows[1],
        rows[15],
        rows[15],
        make_document(2**63 - 1, rows[16]["text"]),
    ]


def write_corpus(folder, rows, labels):
    """Write documents and labels as Parquet, adding all `CONFLICTING_COLUMNS` to the documents."""
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(LABELS_SCHEMA.names, row)) for row in labels], LABELS_SCHEMA
        ),
        folder / "labels.parquet",
    )
    return str(folder)
