"""Small synthetic corpora for tests."""

import random
import string

import pyarrow as pa

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row text_check key_id digest fingerprint score label overlap start bucket group repeats a.b".split()


def generate_text(
    num_words, seed, syllables=("ka", "lo", "mi", "su", "té", "ra", "no", "vi")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents():
    """Return (id, text) pairs covering nulls, empty and very long texts, duplicate rows, and an ID with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "one"),
        (5, "ONE"),
        (6, "Été İstanbul 🌿 \x00 ẞ\xa0x"),
        (7, "été İstanbul 🌿 \x00 ẞ\xa0x"),
        (8, generate_text(60, 1)),
        (8, generate_text(60, 1)),
        (9, generate_text(60, 2)),
        (9, generate_text(60, 3)),
        (None, generate_text(60, 4)),
        (None, generate_text(60, 2)),
        (0, generate_text(60, 5)),
        (-(2**63), generate_text(60, 6)),
        (2**63 - 1, generate_text(60, 6)),
        (10, generate_text(30_000, 7)),
    ]


def make_documents_df(spark, rows, columns=("doc_id", "text")):
    """Build a DataFrame whose first column is an ID, adding `CONFLICTING_COLUMNS` to expose name collisions."""
    dtypes = [pa.int64(), *[pa.string()] * (len(columns) - 1)]
    arrays = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(zip(columns, dtypes))
    }
    return spark.createDataFrame(
        pa.table(
            arrays
            | {
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            }
        )
    )


def assert_filtered_rows(df, expected, columns=("doc_id", "text")):
    """Assert that a filter returned exactly the expected rows and preserved all columns."""
    assert df.columns == [*columns, *CONFLICTING_COLUMNS]
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        ((*row, *CONFLICTING_COLUMNS) for row in expected), key=repr
    )


def split_ascii_words(text):
    return (text or "").encode().lower().split()
