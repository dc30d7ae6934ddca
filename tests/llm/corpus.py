"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {
    "aa": "ka lo mi ta ru ne so vi".split(),
    "bb": "sch ber üng eit ach zw pf ö".split(),
    "cc": "eau qué oi ç aux ien è gn".split(),
}
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "id version document line lines dropped draw rank group root shard row prediction a.b".split()
BOILERPLATE = "This made-up notice is repeated at the foot of many, many documents."


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows for ordinary documents and edge cases.

    Covers exact, near and partial duplicates, nulls in each column, duplicate rows and IDs, and a very long text.
    """
    languages = list(SYLLABLES)
    rows = [
        (
            n,
            generate_text(n, 20 + 3 * n, languages[n % 3]),
            languages[n % 3],
            f"s{n % 4}",
        )
        for n in range(60)
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(100 + n, 40)}\n{BOILERPLATE}\n{generate_text(7, 30)}",
            "aa",
            "s0",
        )
        for n in range(7)
    ]
    original = generate_text(200, 900)
    rows += [
        (110, f"\t {BOILERPLATE.upper()} \r\n\n{BOILERPLATE}", "aa", "s1"),
        (111, f"{BOILERPLATE}\n{generate_text(111, 40)}\n{BOILERPLATE}", "aa", "s1"),
        (203, original, "aa", "s2"),
        (201, original.replace(" ", " \t\x0b\x0c\r\n"), "aa", "s2"),
        (202, original + " kalo", "aa", "s3"),
        (204, original.upper(), None, "s3"),
        (300, None, "aa", "s0"),
        (301, "", "bb", None),
        (302, " \n ", None, None),
        (303, "12 34 !?", "cc", "É"),
        (304, "ka lo 😀 <|endoftext|> \x00", "aa", "É"),
        (305, "ab" * 400, None, "s1"),
        (
            306,
            "\n".join(generate_text(1000 + n, 100, "bb") for n in range(300)),
            "bb",
            "s1",
        ),
        (-5, generate_text(5, 35, "cc"), "cc", None),
        (None, generate_text(400, 50), "aa", "s2"),
        (None, generate_text(3, 29), "aa", "s2"),
        (400, generate_text(401, 50), "aa", "s3"),
        (400, generate_text(402, 50), "aa", "s3"),
        *[(500, f"{generate_text(500, 60)} {generate_text(9, 40)}", "aa", "s0")] * 3,
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), SCHEMA)


def documents_from_texts(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create one document per text, with sequential IDs starting at 0."""
    return make_documents(
        spark, [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
