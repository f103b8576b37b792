"""Small test corpora for the text operators. All text is synthetic."""

import random

from pyspark.sql.functions import create_map, lit

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that the operators use for temporary columns, and some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "size",
        "start",
        "order",
        "draw",
        "counts",
        "fingerprint",
        "first",
        "position",
        "bundle",
        "part",
    ),
    *("origin", "good", "_slice", "_origin", "_place", "a.b", "odd `name`"),
)


def generate_text(seed, num_words):
    """Generate deterministic random words. Different seeds are very unlikely to share a phrase."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ko",
        "ri",
        "mu",
        "sen",
        "é",
        "lo",
        "vi",
        "dra",
        "ß",
        "ne",
        "pu",
        "or",
        "wi",
        "zed",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text, *positions):
    """Return the text with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two  WORDS"),
    (6, "naïve 🙂 ÄÖ ü 中文 x\x00y \x1c é İ ΑΣ it's 12345 <|endoftext|> #*$%&|<>"),
    (7, generate_text(7, 80)),
    (7, generate_text(7, 80)),
    (7, generate_text(8, 60)),
    (None, generate_text(7, 80)),
    (None, generate_text(9, 70)),
    (None, None),
    (-3, "a b c a b c a b c\nline\nline\n \n \nline \n"),
    (2**63 - 2, generate_text(10, 55)),
    (8, generate_text(11, 180_000)),
    (9, "z" * 70_000),
]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    full_rows = [
        (id_, text, None, source[0] if source else None, text and len(text) or None)
        for id_, text, *source in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMA).coalesce(partitions)


def with_conflicting_columns(df):
    """Add columns that test how operators handle name collisions, quoting and map types."""
    extra_columns = [lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def id_order(doc_id):
    return (doc_id is None, doc_id)


def split_words(text):
    return (text or "").encode().split()
