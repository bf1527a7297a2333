"""A small test corpus of edge cases. All data is synthetic, including the PII and insults."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

# Extra columns added to every table, named to collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "host",
    "path",
    "lines",
    "lists",
    "n_dropped",
    "pii",
    "n_tokens",
    "token_ids",
    "summary",
    "node",
    "digest",
    "vector",
    "terms",
    "words",
    "train",
    "score",
    "evidence",
    "junk",
    "block",
    "fingerprint",
    "_slice",
    "a.b",
)

INSULTS = ("blockhead", "nincompoop")
FOOTER = "Copyright of the office. All rights reserved."


def generate_prose(rng: random.Random, num_words: int) -> str:
    syllables = ("an", "er", "tho", "ré", "ßen", "ou", "ing", "li", "mar", "ко")
    stopwords, words = ("the", "of", "and", "The"), []
    for _ in range(num_words):
        word = (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        )
        words.append(word + rng.choices((" ", ", ", ". ", ".\n"), (30, 2, 2, 1))[0])
    return "".join(words).strip()


def documents() -> list[tuple]:
    """Generate (id, text, language, source) rows. About a third come from one source and share a passage."""
    rng = random.Random(3)
    passage = generate_prose(rng, 60)
    original = generate_prose(rng, 400)
    leaked_text = benchmark()[0][1]
    texts = [generate_prose(rng, rng.randint(1, 90)) for _ in range(25)]
    texts += [
        f"{generate_prose(rng, n)} {passage}\n{generate_prose(rng, 20 - n)}\n {FOOTER}\r\n\n{FOOTER}"
        for n in range(21)
    ]
    texts += [
        original,
        original,
        original.upper(),
        original.replace(" ", "\t "),
        original[40:],
        original[:-40],
    ]
    texts += [
        original[:900] + " changed " + original[900:],
        " ".join(passage.split()[5:18]),
        passage[:60],
    ]
    texts += [
        f"{generate_prose(rng, 9)} {leaked_text.upper()}!{leaked_text}",
        " ".join(leaked_text.split()[:9]),
        " ".join(leaked_text.split()[9:21]),
    ]
    texts += [
        None,
        "",
        " \n\t",
        "one",
        "Two  words ",
        "echo " * 40,
        "echo " * 13,
        "echo " * 12,
        "a b " * 30,
    ]
    texts += [
        "x" * 3000,
        " " * 700 + "漢字" * 300,
        generate_prose(rng, 6000),
        "▁ a▁ b ▁\n\n c  d  e \x00 <s> 😀'll it's",
    ]
    texts += [
        "😀 mail ann@example.org_bob@a.b or +1 (555) 010-9999, ip 10.0.0.256 1.2.3.4.5, 4111 1111 1111 1111"
    ]
    rows = [
        (n, text, rng.choice(("en", "fr")), "hot" if 20 < n < 46 else f"s{n % 5}")
        for n, text in enumerate(texts)
    ]
    edge_cases = [
        rows[30],
        rows[30],
        (3, original, None, None),
        (None, passage, "en", None),
        (None, None, None, "hot"),
    ]
    return rows + edge_cases + [(-7, "echo " * 14, "en", "s1")]


def benchmark() -> list[tuple]:
    rng = random.Random(4)
    base_text = generate_prose(rng, 30)
    edge_cases = [
        (2, " ".join(base_text.split()[5:17])),
        (3, "Two, WORDS"),
        (4, None),
        (5, "?!"),
        (None, "echo echo"),
    ]
    return [(10, base_text), (10, base_text), (9, generate_prose(rng, 40)), *edge_cases]


def generate_labelled_documents(
    count: int, seed: int
) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and their labels. Every fifth document is low quality and every seventh is toxic."""
    rng, docs, labels = random.Random(seed), [], []
    for doc_id in range(1000, 1000 + count):
        words = generate_prose(rng, rng.randint(30, 90)).split(" ")
        is_low_quality = doc_id % 5 == 0
        is_toxic = doc_id % 7 == 0
        words[3:3] = [rng.choice(INSULTS)] * is_toxic
        text = (
            rng.choice(("$$$ ", " | ")).join(words)
            if is_low_quality
            else " ".join(words)
        )
        docs.append((doc_id, text, "en", f"s{doc_id % 3}"))
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return docs, labels


def embeddings(count: int = 120, length: int = 24) -> list[tuple]:
    """Generate random vectors, a chain and a cluster of near-duplicates around the usual threshold, and edge cases."""
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((count, length))
    vectors[: count // 3] = (
        vectors[0]
        + rng.uniform(0.1, 0.4, (count // 3, 1)) * vectors[1 : count // 3 + 1]
    )
    for i in range(count - 12, count):
        vectors[i] = 0.95 * vectors[i - 1] + 0.25 * vectors[i]
    rows = [
        (n + 10, vector.tolist(), 1 if n % 7 else 2) for n, vector in enumerate(vectors)
    ]
    invalid_vectors = (
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    )
    rows += [
        (count + 10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)
    ]
    duplicates = [
        rows[1],
        rows[1],
        (None, rows[2][1], 1),
        (2, rows[3][1], None),
        (3, rows[3][1], None),
    ]
    return (
        rows
        + duplicates
        + [
            (4, [1.0, 2.0], 1),
            (5, [2e30, 4e30], 1),
            (6, [1.0, 2.0, 0.0], 1),
            (None, [5.0], 3),
        ]
    )


def write_corpus(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, fields in SCHEMAS.items():
        rows = [
            dict(zip(fields, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "own")
            for row in tables.get(name, ())
        ]
        if name == "documents":
            rows = [
                row | {"n_chars": row["text"] and len(row["text"]) or 0} for row in rows
            ]
        schema = pa.schema(fields | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(
        zip(*(table[column].to_pylist() for column in columns or SCHEMAS[table_name]))
    )
