"""Helpers for small test corpora. All text is synthetic, including the low-quality and malformed samples."""

import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterlake.llm.corpus import DOCUMENTS_SCHEMA
from quarterlake.llm.tokens import TOKEN_DTYPE, vocabulary_path
from quarterlake.operators.rows import create_literal_dataframe
from tests.support import assert_same_rows, collect_sorted_rows

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "row key row_key content stem range cut run leads position whole kept keep_id group_size text_sha256 fingerprint "
    "root shard component_id score held_out lang_pred turn label quality used groups group vector n_words base_failed "
    "block count token_ids start length offset sequence_id edits gaps entities kind value words _salt a.b "
    "names pieces _key _salts"
).split()


def generate_text(
    seed,
    words=120,
    syllables=("ta", "ne", "ri", "mo", "lu", "sa", "ke", "di", "on", "er"),
):
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    pseudo_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    text = " ".join(word + rng.choice([""] * 9 + ["."]) for word in pseudo_words)
    return "".join(
        sentence.capitalize() + rng.choice([". ", ". ", ".\n"])
        for sentence in text.split(". ")
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    " one  Two\tthree ",
    "ONE two three four five",
    "É é ß İ \xa0no\u2003break\x85 space \x1c\x00 \U0001f600\U0001f600 漢字 e\u0301",
    "it's <|endoftext|> we'll 12,345.6 don't!!  \n\n  x",
    "a b c a b c d\na b c d\r\na b c d\n\n\n#$% <b> a b c d\na b c d",
    "x" * 5000,
    generate_text(1),
    generate_text(1),
    generate_text(1).replace(" ", " \n"),
    generate_text(2, words=30_000),
]


def documents(spark, rows):
    """Create a documents DataFrame from tuples of ``doc_id, text`` and optionally ``lang, source``."""
    return create_literal_dataframe(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    )


def make_edge_case_rows():
    """Build rows with edge-case texts, a duplicate row, a duplicate id, null ids and int64 boundary ids."""
    rows = [(doc_id, text, "xx", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[10],
        (3, generate_text(3)),
        (None, generate_text(1)),
        (None, generate_text(4)),
        (None, None),
    ]
    return [*rows, (-(2**63), generate_text(5)), (2**63 - 1, generate_text(5))]


def make_edge_case_documents(spark):
    """Create a multi-partition DataFrame of edge-case rows, with extra columns to test for name collisions."""
    return with_clashing_columns(documents(spark, make_edge_case_rows()).repartition(3))


def with_clashing_columns(docs):
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def write_corpus(folder, texts):
    """Write the texts to ``documents.parquet`` with zero-based ids and return the folder."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    return str(folder)


def read_table(data_dir, name):
    """Read a table into a dict of rows keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }


def read_texts(data_dir):
    """Return texts keyed by ``doc_id`` in ascending order, replacing nulls with empty strings."""
    return {
        doc_id: row["text"] or ""
        for doc_id, row in sorted(read_table(data_dir, "documents").items())
    }


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def assert_columns_match_sql(df, sql, data_dir):
    """Assert that the DataFrame matches the DuckDB query result on the columns the query returns."""
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(sql)
    assert_same_rows(
        collect_sorted_rows(df.select(*expected.columns)), expected.fetchall()
    )


def load_reference_encoder(file_name):
    """Return a function that encodes a whole text to token ids in a single ``tokenizers`` call."""
    tokenizer = Tokenizer.from_file(str(vocabulary_path(file_name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(token_ids):
    return np.array(token_ids, TOKEN_DTYPE).tobytes()


def unpack_tokens(buffer):
    return np.frombuffer(buffer, TOKEN_DTYPE).tolist()
