"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabflow.workspace import create_local_dataframe

SYLLABLES = {
    "north": ["kar", "ven", "sk", "ul", "dø", "hj", "rik", "tt"],
    "south": ["mi", "lo", "ña", "ra", "ció", "be", "so", "que"],
    "east": ["ка", "ми", "ро", "зд", "ну", "ле", "щи", "то"],
}


def words(rng: random.Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_sentence(
    rng: random.Random, num_words: int, language: str = "north"
) -> str:
    """Generate a line of ``num_words`` random words ending in a period."""
    return " ".join(words(rng, num_words, language)) + "."


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{rng.getrandbits(32)}"
    return " ".join(tokens)


def generate_overlapping_documents(
    seed: int, num_docs: int = 60
) -> list[tuple[int, str]]:
    """Generate documents from overlapping passage excerpts, random words, repeated words and irregular whitespace."""
    rng = random.Random(seed)
    passages = [words(rng, 150, language) for language in SYLLABLES]

    def generate_segment() -> list[str]:
        start = rng.randrange(90)
        excerpt = rng.choice(passages)[start : start + rng.randrange(100)]
        return rng.choice(
            [
                excerpt,
                excerpt,
                words(rng, rng.randrange(40)),
                ["ha"] * rng.randrange(90),
            ]
        )

    texts = [
        "\n".join(
            rng.choice([" ", " ", " ", "\t "]).join(generate_segment())
            for _ in range(rng.randrange(5))
        )
        for _ in range(num_docs)
    ]
    texts += [*rng.choices(texts, k=num_docs // 5), None]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def create_corpus_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` (default: all except the ID) into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *(columns or df.drop("doc_id").columns)).collect()
    result = {row[0]: tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = [
    "text_hash",
    "key",
    "spans",
    "start",
    "end",
    "root",
    "leader",
    "line_nos",
    "draw",
    "length",
    "bands",
]
# The token is a fake credential.
SHARED_TEXT = f"token=made-up-for-tests {generate_sentence(random.Random(0), 70)}"


def create_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Create a corpus where ``source`` names each edge case, with ``CONFLICTING_COLUMN_NAMES`` as extra columns."""
    rng = random.Random(1)
    rows = [
        (1, SHARED_TEXT, "north", "first", 1),
        (1, SHARED_TEXT, "north", "first again", 1),
        (2, SHARED_TEXT, None, "copy", None),
        (2, SHARED_TEXT, None, "copy again", None),
        (2, generate_sentence(rng, 70), "north", "same id", 1),
        (None, SHARED_TEXT, "north", "no id", 1),
        (3, None, "north", "null", 1),
        (4, "", "north", "empty", 0),
        (5, " \n\t", None, "blank", 3),
        (None, None, None, "nothing", None),
        (
            6,
            "\n".join(generate_sentence(rng, 60, "south") for _ in range(2000)),
            "south",
            None,
            1,
        ),
    ]
    docs = create_local_dataframe(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return docs.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash"))
    )
