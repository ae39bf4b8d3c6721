"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, make_df, get_sample_dir

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "the and ing th er on re at wh ly ou sh",
    "de": "der und sch ein keit ung ü ö ß zu ge ich",
    "fr": "le eau oi é è ç que ment aux ou ier ai",
    "ru": "про ни ка сто ль ве ж ую да чт ы ем",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "two  WORDS\n",
    "!!! ... ???",
    "\x00 nul \x00\x1f",
    "ÄÖÜ äöü İstanbul \u212a ſ",
    "😀 😀😀 漢字漢字 \U0010ffff",
    "no\u00a0break\u2003em \u0085next \u3000 \u2028\n\n\nline  ",
    "it's 'tis they'll don't!'s  \n 12,345.6 <|endoftext|> x",
    "x" * 3000,
    "ab " * 1500,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest keep_id group_size kept row place block value weight key count seed language keep shard start end "
    "length offset ids score spans matches fingerprint component_id n_words n_tokens host declared votes _salt"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate pseudo-words from a language's syllables, biased towards short words."""
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(num_words)
    )


def make_document_rows(
    texts: Iterable[str | None], lang: str | None = "en"
) -> list[tuple]:
    """Build document rows with ascending ids that include negative, positive and 64-bit values."""
    return [((i - 3) * 2**31, text, lang, None, None) for i, text in enumerate(texts)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions."""
    return make_df(spark, DOCUMENT_COLUMNS, rows).repartition(3)


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null document id to its text, replacing null text with an empty string."""
    return {row[0]: row[1] or "" for row in rows if row[0] is not None}


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[tuple]:
    """Read a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{get_sample_dir(scale)}/{table}.parquet").to_pylist()
    ]


def write_corpus(
    output_dir: object, docs: list[tuple], benchmark: list[tuple] = ()
) -> str:
    """Write the input tables for the corpus jobs, labelling every document as high-quality and non-toxic."""
    doc_ids = sorted(texts_by_id(docs))
    tables = {
        "documents": make_arrow_table(DOCUMENT_COLUMNS, docs),
        "benchmark": make_arrow_table("item_id bigint, text string", benchmark),
        "labels": make_arrow_table(
            "doc_id bigint, quality int, toxic int",
            [(doc_id, 1, 0) for doc_id in doc_ids],
        ),
        "pages": make_arrow_table(
            "page_id bigint, url string, html string",
            [(row[0], row[3], row[1]) for row in docs],
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)
