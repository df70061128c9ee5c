"""Small test corpora. All texts, including malformed and adversarial ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.texts import Texts
from tests.samples import make_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    doc row count score kept start length ids size block owner fingerprint suspect word bits rule
    value held_out n_words n_tokens component_id set_id part rank offset shard host template
    lang_pred found statistics place rendered n_chars
""".split()

# Characters that expose differences in splitting, casing and normalisation rules.
EDGE_CASE_TEXT_STRATEGY = strategies.text(
    "aeqstAZ019 \t\n\r\v\0'.,#<|>éßÉ×÷Σİ\x1c\x85\xa0̸́ 　漢😀", max_size=40
)


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words with tokens unique to the seed and position."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Covers nulls, blanks, a multi-chunk text, a very long word, ties and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Two Words"),
    (5, "two   words"),
    (6, generate_text(6, 200_000)),
    (7, "x" * 5_000 + " 12345 <|endoftext|> it's\n\n  naïve Straße 漢字😀\xa0 é\0"),
    (8, generate_text(8, 60)),
    (8, generate_text(8, 60)),
    (9, generate_text(8, 60)),
    (-10, "12 + 34 = 46"),
    (None, generate_text(11, 40)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from rows of ID, text and optional language and source."""
    return make_df(
        spark, "doc_id long, text string, lang string, source string", rows
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name that could collide with an operator's own columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_documents_df(
    spark: SparkSession, *extra_rows: Sequence
) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` and ``extra_rows`` with conflicting columns."""
    return with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows])
    )


def make_text_batch(strings: Iterable[str]) -> Texts:
    """Wrap strings in the ``Texts`` batch format used inside Spark tasks."""
    return Texts.of(pa.array(strings, pa.string()))


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
