"""Small test corpora. All text is synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "  Leading, trailing.  and\n\n\ninner\x0b\x0c space \n",
    "no break     em　 wide\u0085 next  ogham  math\x1c \x00 nul",
    "it's 'tis l'été é ́accent ΟΔΟΣ. İstanbul ß 3.14,15 a.b.c x..y é., 🙂 漢字かな",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "x" * 3_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=5_000):
    """Generate ``num_words`` random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, texts, num_partitions=3):
    return make_documents_df(spark, list(enumerate(texts)), num_partitions)


def make_documents_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(num_partitions)


def with_conflicting_columns(df, *column_names):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
