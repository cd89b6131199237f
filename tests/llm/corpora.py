"""Small test corpora. All text is synthetic."""

import random

SYLLABLES = {
    "en": "th er an in ing ble nd st wh ou ea ly the of".split(),
    "de": "ein keit ung sch ver be ü ä lich pf der und".split(),
    "es": "os as ción ñ ado mente ue ja rr que los el".split(),
}
DOCUMENT_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "12 34 !!", "ÀB İ ΑΣ 漢字 🙂\x00 é z"]


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def create_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
