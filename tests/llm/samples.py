"""Small test corpora. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    a band block bucket cell class_0 clique component_id count doc fingerprint host kept key length
    node offset original path rows rule rules sampled score start template tokens topic toxic
    training with.dot words
""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = ("ta", "ne", "ri", "mo", "lu", "se", "ké", "do", "va", "ü")

    def generate_word() -> str:
        return "".join(
            syllables[int(digit)] for digit in str(int(vocabulary ** rng.random()))
        )

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(num_words)
    )


def make_edge_case_texts() -> list[str | None]:
    """Return texts that are null, empty, very short, very long or full of unusual characters."""
    return [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "x",
        "Two Words",
        "one two THREE four",
        "ONE  two\tthree\nfour ",
        "É é İ ΣΑΣ e\u0301 \u0301 ǅ ß\u00a0no\u2003break\u3000 \u0085 \x1c\x00 日本語 🙂🙂",
        "it's  I'LL   we've\n\n\n 12345 3.14 <|endoftext|>x <|ENDOFTEXT|> a<|startoftext|>",
        "a" * 5000,
        "again " * 3000,
        generate_text(99, 120_000),
    ]


def documents(spark, texts, ids=None, partitions=3):
    """Create a documents DataFrame in which some sources and languages are null."""
    ids = list(range(len(texts))) if ids is None else ids
    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": [("en", "de", "en", None)[(doc_id or 0) % 4] for doc_id in ids],
        "source": [("web", "books", None)[(doc_id or 0) % 3] for doc_id in ids],
        "n_chars": [text if text is None else len(text) for text in texts],
    }
    return spark.createDataFrame(pa.table(columns, DOCUMENT_SCHEMA)).repartition(
        partitions
    )


def with_conflicting_columns(df):
    """Add columns whose names may collide with those used by an operator."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def label_connected_components(nodes, edges) -> dict:
    """Label connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels


def uses_python_workers(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
